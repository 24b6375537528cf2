"""Upsert state replay and compaction; the streamed ledger equals the batch ledger."""

import datetime as dt
import os
import tempfile

from folio.operators import ledger as ledger_ops
from folio.plans.warehouse import Warehouse
from folio.streaming import loads
from folio.streaming.state import VersionedState

SCHEMA = "id bigint, v string, ts timestamp"
T = dt.datetime(2024, 1, 1)


def test_deltas_replay_and_compaction(spark):
    root = tempfile.mkdtemp(prefix="folio-state-")
    state = VersionedState(spark, root, ["id"], "ts", compact_every=2)
    batches = [
        [(1, "a", T), (2, "b", T)],
        [(1, "a2", T + dt.timedelta(1)), (1, "a1", T + dt.timedelta(hours=1))],
        [(3, "c", T), (2, "old", T - dt.timedelta(1))],
        [(2, "b2", T + dt.timedelta(2))],
    ]
    for i, rows in enumerate(batches):
        state.apply(i, spark.createDataFrame(rows, SCHEMA))
    state.apply(1, spark.createDataFrame([(1, "replayed", T + dt.timedelta(9))], SCHEMA))  # already committed: skipped
    got = {r.id: r.v for r in state.current().collect()}
    assert got == {1: "a2", 2: "b2", 3: "c"}
    kinds = [r.kind for r in spark.read.parquet(f"{root}/_commits").collect()]
    assert kinds.count("base") == 2 and kinds.count("delta") == 4


def test_stream_equals_batch_and_restart_adds_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    state_root = tempfile.mkdtemp(prefix="folio-stream-")
    streamed = loads.ledger_stream_load(spark, root, state_root)
    w = Warehouse(spark, root)
    batch = ledger_ops.ledger_fact(w.ledger)
    key = ["line_id", "write_date", "net", "move_id"]
    assert streamed.select(*key).exceptAll(batch.select(*key)).isEmpty()
    assert batch.select(*key).exceptAll(streamed.select(*key)).isEmpty()
    again = loads.ledger_stream_load(spark, root, state_root)
    assert again.count() == streamed.count() == batch.count()
