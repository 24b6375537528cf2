"""Loads over tables that grow between runs, and rows whose keys are unknown."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from folio.operators import marts, statements
from folio.plans import jobs
from folio.plans.storage import new_location
from folio.streaming import loads

TABLES = ("moves", "move_lines", "ledger_accounts", "partners", "products")


@pytest.fixture
def landing(spark, data_dir):
    """A copy of the ledger tables in which move_lines is a folder that so far has half of its rows."""
    root = new_location(spark, "test-landing")
    source = os.path.join(data_dir, "sf0.001")
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        rows = table.where("id % 2 = 0").repartition(3) if name == "move_lines" else table
        rows.write.parquet(f"{root}/{name}.parquet")
    later = spark.read.parquet(f"{source}/move_lines.parquet").where("id % 2 = 1")
    return root, lambda: later.write.mode("append").parquet(f"{root}/move_lines.parquet")


def test_stream_and_batch_see_all_part_files_and_later_ones(spark, landing):
    root, land_more = landing
    state = new_location(spark, "test-stream")
    counts = []
    for _ in range(2):
        streamed, batch = loads.ledger_stream_load(spark, root, state), jobs.ledger_batch_load(spark, root)
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
        counts.append(batch.count())
        land_more()
    assert 0 < counts[0] < counts[1]


def test_restated_spend_is_dated_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("""SELECT timestamp'2024-03-10 02:00:00Z' AS loaded_at, day AS date, 'CO' AS country, 'p' AS platform, 'a' AS account,
        'COP' AS currency, '1;1;1;1' AS fields FROM VALUES ('2024-03-09'), ('2024-03-03'), ('2024-03-02'), ('2024-03-10') AS t(day)""")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        assert sorted(str(r.date) for r in loads.accepted_restatements(rows).collect()) == ["2024-03-03", "2024-03-09"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_undated_kit_sales_keep_their_share(spark):
    sales = spark.createDataFrame(
        [(None, 1, 5, Decimal(1), Decimal(25), 1), (None, 1, 6, Decimal(1), Decimal(75), 2)],
        "sale_date date, company_id long, product_id long, quantity decimal(18,4), net decimal(18,4), move_id long",
    )
    assert [r.kit_share for r in marts.kit_sales(sales, spark.createDataFrame([(5,)], "kit_id long")).collect()] == [0.25]


def test_every_account_has_a_cash_flow_row():
    prefixes = {rule[0] for rule in statements.CASH_FLOW_RULES}
    assert set("1234567") <= prefixes
