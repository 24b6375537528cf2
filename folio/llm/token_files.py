"""Writes tokenized documents as compact binary files and reads them back.

Ids are ranked by how often the corpus uses them, so that frequent ones need a
single byte. A document has two byte strings: ``control`` with the length of each
rank in two bits, four to a byte, and ``data`` with the ranks themselves, one to
four bytes each, low byte first. Without the lengths in between, numpy decodes a
document with one table lookup and one masked copy.

A folder of such files has ``documents`` (Parquet; part files and their rows in
ascending order of ids) and ``ranks``, the token id of every rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.columns import id_of, text_of
from folio.llm.encoder import shared_definition, word_encoder
from folio.llm.words import in_parts, text_bytes
from folio.plans.storage import new_location

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
#: The four lengths that a control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3).astype(np.uint8) + 1
#: Which of four bytes a rank of a given length uses.
USED = np.arange(4) < np.arange(5)[:, None]

_ROWS = "part int, doc_id long, start_in_part long, n_tokens long, control binary, data binary"


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[USED[lengths]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[USED[lengths]] = np.frombuffer(data, np.uint8)
    return numbers.reshape(-1).view("<u4")


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each and write the new folder ``path``.

    Null texts are empty and hold only the end id. Documents without id come
    first; rows that repeat an id follow each other, ordered by their tokens.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer)
    rows = docs.select(id_of(docs, id_col), text_of(docs, text_col))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        width = _width(encoder.tokenizer.get_vocab_size(), end_id)
        end = np.array([end_id], width)
        for batch in in_parts(batches):
            ids = [np.append(np.frombuffer(encoder.encode(t), "<u4").astype(width), end).tobytes() for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    width = _width(word_encoder(definition.value).tokenizer.get_vocab_size(), end_id)
    held = new_location(spark, "encoded")
    rows.mapInArrow(encode, "doc_id long, ids binary").write.option("compression", "zstd").parquet(held)
    encoded = spark.read.parquet(held)
    _frequencies(encoded, width).orderBy(F.desc("uses"), "id").coalesce(1).write.parquet(f"{path}/ranks")
    ids = _ids_by_rank(spark, path)
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in in_parts(batches, "ids"):
            found = []
            for part, doc_id, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "ids")), strict=True):
                numbers = np.frombuffer(ids, width)
                found.append((part, doc_id, start, len(numbers), *pack(shared.value[numbers])))
                start += len(numbers)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            names = ["part", "doc_id", "start_in_part", "n_tokens", "control", "data"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds, strict=True)], names)

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    numbered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids")
    numbered.mapInArrow(write, _ROWS).write.parquet(f"{path}/documents")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (tokens of all before it), ``n_tokens`` and ``ids``.

    ``ids`` has the token ids as little-endian unsigned 32-bit integers.
    """
    ids = spark.sparkContext.broadcast(_ids_by_rank(spark, path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "data"):
            rows = zip(*(batch[c].to_pylist() for c in ("control", "data", "n_tokens")), strict=True)
            decoded = pa.array([ids.value[unpack(*row)].tobytes() for row in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("part", "doc_id", "start_in_part", "n_tokens")), decoded], ["part", "doc_id", "start_in_part", "n_tokens", "ids"])

    files = spark.read.schema(_ROWS).parquet(f"{path}/documents")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row for each part file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    decoded = files.mapInArrow(decode, "part int, doc_id long, start_in_part long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(offsets), F.col("part") == F.col("of")).select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def _width(vocabulary: int, end_id: int) -> str:
    return "<u2" if max(vocabulary - 1, end_id) < 1 << 16 else "<u4"


def _ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    """The token id of each rank; no more than the vocabulary has."""
    rows = spark.read.parquet(f"{path}/ranks").toPandas()
    return rows.sort_values(["uses", "id"], ascending=[False, True])["id"].to_numpy().astype("<u4")


def _frequencies(encoded: DataFrame, width: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(0, np.int64)
        for batch in in_parts(batches, "ids"):
            more = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), width), minlength=len(uses))
            more[: len(uses)] += uses
            uses = more
        ids = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(uses[ids], pa.int64())], ["id", "uses"])

    return encoded.select("ids").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
