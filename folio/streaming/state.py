"""Replay-safe upsert state for ``foreachBatch`` sinks on plain Parquet.

Each micro-batch writes only its own rows, newest version per key, to a
delta folder named by its batch id, then appends one row to a commit log.
The current state is the newest version per key over the last base and the
deltas committed after it; every ``compact_every`` batches that union is
written once as a new base. So a batch costs work in proportion to its own
size, not the table's, and the table is rewritten only at compaction.

A replayed batch whose id is already committed is skipped; a batch that
died before committing is simply redone (its delta folder is overwritten).
Keeping the newest version per key makes applying the same rows twice a
no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.operators.ledger import latest_versions

LOG_SCHEMA = "batch_id long, path string, kind string"


class VersionedState:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self.keys = keys
        self.order = order
        self.compact_every = compact_every

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no commit yet

    def _live(self) -> list:
        """Commit rows from the last base on: at most ``compact_every`` + 1 small rows."""
        log = self._log()
        if log is None:
            return []
        last_base = log.filter(F.col("kind") == "base").agg(F.max("batch_id").alias("_b"))
        since = log.crossJoin(F.broadcast(last_base)).filter(F.col("_b").isNull() | (F.col("batch_id") >= F.col("_b")))
        return since.select("batch_id", "path", "kind").collect()

    def current(self) -> DataFrame | None:
        """Newest version per key over the last base and the deltas committed since."""
        live = self._live()
        if not live:
            return None
        union = None
        for r in live:
            part = self.spark.read.parquet(r["path"])
            union = part if union is None else union.unionByName(part)
        return latest_versions(union, self.keys, self.order)

    def _commit(self, batch_id: int, path: str, kind: str) -> None:
        self.spark.createDataFrame([(batch_id, path, kind)], LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        live = self._live()
        if live and max(r["batch_id"] for r in live) >= batch_id:
            return
        path = f"{self.root}/delta/batch={batch_id}"
        latest_versions(changes, self.keys, self.order).write.mode("overwrite").parquet(path)
        self._commit(batch_id, path, "delta")
        base_id = max((r["batch_id"] for r in live if r["kind"] == "base"), default=-1)
        if sum(1 for r in live if r["kind"] == "delta" and r["batch_id"] > base_id) + 1 >= self.compact_every:
            base = f"{self.root}/base/v={batch_id}"
            self.current().write.mode("overwrite").parquet(base)
            self._commit(batch_id, base, "base")


def run_upsert_stream(
    stream: DataFrame,
    state: VersionedState,
    prepare: Callable[[DataFrame], DataFrame],
    checkpoint: str,
) -> None:
    """Drain everything available into ``state`` and stop (restartable from ``checkpoint``)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch_id, prepare(batch))

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
