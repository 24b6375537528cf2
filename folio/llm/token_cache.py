"""Token counts through a cache of digests: no text is encoded twice, neither in one run nor in a later one.

The cache is a Parquet folder per tokenizer version with a digest and a count
per text. A run joins the digests of its texts to the cache, encodes one text
for each digest that is missing, and appends those counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.columns import id_of, text_of
from folio.llm.encoder import shared_definition, word_encoder
from folio.llm.words import in_parts, text_bytes
from folio.plans.storage import materialize

#: Ids of texts to encode are sent to all executors up to this number (16 MB), and joined by a shuffle beyond it.
BROADCAST_IDS = 1_000_000

_CACHED = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text, as the tokenizer file ``tokenizer`` gives them without added special tokens.

    Returns per input row ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. Null
    texts count as empty. ``cache`` is a folder all executors can reach. It may
    be new, and runs may share it: a digest stored twice counts once.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer)
    store = f"{cache.rstrip('/')}/{hashlib.sha256(definition.value.encode()).hexdigest()[:16]}"
    rows = docs.select(id_of(docs, id_col), text_of(docs, text_col))
    described = materialize(
        rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest")), "digests"
    )
    spark.createDataFrame([], _CACHED).write.mode("append").parquet(store)  # so that the folder exists
    known = spark.read.schema(_CACHED).parquet(store)
    missing = described.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(known, "digest", "left_anti")
    missing = materialize(missing.select("first_id").distinct(), "missing")
    few = missing.count() <= BROADCAST_IDS
    texts = rows.join(F.broadcast(missing) if few else missing, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in in_parts(batches):
            texts = text_bytes(batch["text"])
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, pa.array([len(encoder.encode(t)) // 4 for t in texts], pa.int64())], ["digest", "n_tokens"])

    texts.select("text").mapInArrow(count, _CACHED).write.mode("append").parquet(store)
    counts = spark.read.schema(_CACHED).parquet(store).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    return described.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
