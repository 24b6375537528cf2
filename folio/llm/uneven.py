"""Joins and numbering that hold when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.plans.storage import materialize

#: A key with more than this part of all rows is busy. There are at most as many busy keys.
BUSY = 1000
#: Rows of one key that a task can sort and count by itself.
SORTED = 1_000_000


def join_uneven(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row per key and in ``n`` the number of rows that bear it.

    Busy keys, at most ``BUSY`` of them, are sent to the rows. The others meet
    by a shuffle, where no task can get more than a small share of the rows.
    ``n`` is dropped. Read both sides from written tables: they are read more
    than once.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    busy = keys.where(F.col("n") > total / BUSY + BUSY)
    rest = keys.where(F.col("n") <= total / BUSY + BUSY).drop("n")
    if busy.isEmpty():
        return rows.join(rest, on)
    few = rows.join(F.broadcast(busy.select(*on)), on, "left_anti").join(rest, on)
    return few.unionByName(rows.join(F.broadcast(busy.drop("n")), on))


def numbered(rows: DataFrame, key: str, order: list) -> DataFrame:
    """Adds ``position``: 1, 2, ... within the rows of each ``key``, by ``order``.

    If a key has too many rows for one task, rows are sorted over the whole
    cluster and counted from there.
    """
    most = rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if most <= SORTED:
        return rows.withColumn("position", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long"))
    by = [F.col(key), *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(placed, "placed")
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    parts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # one row for each written part
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    counted = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_at", F.col("_offset") + within)
    counted = counted.drop("_part", "_offset", "_place")
    firsts = materialize(counted.groupBy(key).agg(F.min("_at").alias("_first"), F.count("*").alias("n")), "firsts")
    placed_in_key = join_uneven(counted, firsts, [key]).withColumn("position", F.col("_at") - F.col("_first") + 1)
    return placed_in_key.drop("_at", "_first")
