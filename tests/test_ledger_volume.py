"""The shared steps move no more data than their results need."""

import datetime as dt

from pyspark.sql import functions as F

from folio.operators.ledger import ledger_lines
from folio.plans import storage
from folio.plans.warehouse import Warehouse
from folio.sources.schemas import SCHEMAS


def _rows(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def _landed(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    moves = _rows(spark, "moves", [{"id": i, "state": s, "move_type": "entry", "write_date": early} for i, s in ((1, "posted"), (2, "posted"), (3, "draft"))])
    lines = _rows(spark, "move_lines", [
        {"id": 10, "move_id": 1, "write_date": early}, {"id": 10, "move_id": 2, "write_date": late},  # moved to entry 2
        {"id": 11, "move_id": 1, "write_date": late}, {"id": 11, "move_id": 3, "write_date": early},  # moved out of a draft
        {"id": 12, "move_id": 2, "write_date": early}, {"id": 12, "move_id": 3, "write_date": late},  # moved into a draft
        {"id": 13, "move_id": 1, "write_date": early}, {"id": 13, "move_id": 1, "write_date": late}, {"id": 13, "move_id": 1, "write_date": late},
    ])
    return lines, moves, _rows(spark, "ledger_accounts", [])


def test_a_line_counts_only_in_the_entry_of_its_newest_version(spark):
    rows = ledger_lines(*_landed(spark)).select("line_id", "move_id", "write_date").collect()
    assert sorted((r.line_id, r.move_id, r.write_date.month) for r in rows) == [(10, 2, 2), (11, 1, 2), (13, 1, 2)]


def _shuffles_with(plan, column):
    own = "Exchange" in plan.nodeName() and "Broadcast" not in plan.nodeName() and f"{column}#" in plan.output().mkString(",")
    children = plan.children()
    return own + sum(_shuffles_with(children.apply(i), column) for i in range(children.size()))


def test_whole_lines_are_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more entries than a broadcast holds
    try:
        lines, moves, accounts = _landed(spark)
        ledger = ledger_lines(lines, moves, F.broadcast(accounts)).select("line_id", "analytic_distribution", "number")
        plan = ledger._jdf.queryExecution().executedPlan().initialPlan()
        assert _shuffles_with(plan, "analytic_distribution") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_the_credit_bridge_does_not_write_the_closed_ledger(spark, sf001, monkeypatch):
    written = []
    monkeypatch.setattr("folio.plans.warehouse.materialize", lambda df, name, *rest: written.append(name) or storage.materialize(df, name, *rest))
    w = Warehouse(spark, sf001, materialized=True)
    assert not w.close.credit_bridge.isEmpty()
    assert sorted(written) == ["credit_note_bridge", "latest_moves", "ledger"]


def test_net_sales_do_not_write_the_ledger_again(spark, sf001, monkeypatch):
    wide = []
    monkeypatch.setattr("folio.plans.warehouse.materialize", lambda df, name, *rest: (
        "analytic_distribution" in df.columns and wide.append(name)) or storage.materialize(df, name, *rest))
    assert not Warehouse(spark, sf001, materialized=True).net_sales.isEmpty()
    assert wide == ["ledger"]
