"""The corpus operators applied to landed tables, one function of (spark, root) each.

``root`` holds documents, labels, embeddings and benchmark items as Parquet. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.chunk_encoding import encode_and_decode
from folio.llm.host_rules import host_quality
from folio.llm.jaccard_join import near_duplicates
from folio.llm.mixing import mix_sources
from folio.llm.personal_data import CERTAIN, find_personal_data
from folio.llm.pivot_index import near_vectors
from folio.llm.quality import score_quality, train_quality
from folio.llm.ranked_search import search
from folio.llm.repeats import remove_repeats
from folio.llm.token_cache import count_tokens
from folio.llm.token_files import read_tokens, write_tokens
from folio.llm.toxicity import score_toxicity, train_toxicity
from folio.plans.storage import new_location

#: A document is called toxic from this score on.
TOXIC_SCORE = 0.3
#: Tokens that a training sequence holds.
TOKEN_LIMIT = 1024
#: Folder of the token count cache. Unset, every run starts with an empty one.
CACHE_KEY = "spark.folio.token.cache"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: str) -> Column:
    """A quarter of the documents, whose labels are left for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each document to be good, by two classifiers that taught each other."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(~_held_out("doc_id"))
    return score_quality(docs, train_quality(docs, labels))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), words=3, similarity=90)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as binary token files, reads them back and lists place, length and checksum of each."""
    path = new_location(spark, "token-files")
    write_tokens(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document and the places of its toxic words, learned from three quarters of the labels."""
    docs = table(spark, root, "documents")
    model = train_toxicity(docs, table(spark, root, "labels").where(~_held_out("doc_id")))
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", predicted, "spans")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each document that bring the sources to weights of 5, 2 and 1."""
    return mix_sources(table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = encode_and_decode(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.98."""
    return near_vectors(table(spark, root, "embeddings"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of e-mail and IP addresses, card and phone numbers and other personal data."""
    found = find_personal_data(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = ((F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in CERTAIN)
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    cache = spark.conf.get(CACHE_KEY, None) or new_location(spark, "token-cache")
    counts = count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def rule_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures of each document and whether it and its source pass."""
    return host_quality(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that also occur elsewhere."""
    cut = remove_repeats(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), n_spans, F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item: the first place to look for leaked items."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=20)
