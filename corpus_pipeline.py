"""Prepares a training corpus: good documents, each once, without personal data, mixed by source and tokenized.

Every stage takes (spark, docs, root) and returns the documents for the next
one, which reads them from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.llm.chunk_encoding import encode_and_decode
from folio.llm.jaccard_join import keep_one_each
from folio.llm.mixing import repeat_documents
from folio.llm.personal_data import mask_personal_data
from folio.llm.quality import keep_good, train_quality
from folio.llm.queries import table, tokenizer_file
from folio.plans.storage import materialize


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifiers reject."""
    return keep_good(docs, train_quality(docs, table(spark, root, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of each group of near duplicates: 80 percent of their five-word shingles in common."""
    return keep_one_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return mask_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their target weights."""
    return repeat_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    return encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", masked_documents),
    ("mix", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, over the documents in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs
