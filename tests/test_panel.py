"""Hand-built market panels: brand names, refused repeats, shares and growth."""

import datetime as dt
from decimal import Decimal

from folio.operators import panel
from folio.plans import jobs
from folio.plans.storage import new_location

ROW = "id bigint, market string, period string, item string, upc string, category string, maker string, brand string, pack string, type string, promotion string, value string, units string, distribution string"
ALIASES = "kind string, alias string, name string"


def row(key, item="Sol Serum 1", brand="Sol", maker="M", period="Semana fin 07/01/24", value="10", market="All"):
    return (key, market, period, item, "1", "Care", maker, brand, "1 L", None, " ", value, "1", "2.5")


def test_longest_brand_wins_and_aliases_unify(spark):
    rows = spark.createDataFrame(
        [row(1), row(2, "SOL PRO mask", "Sol Pro "), row(3, "Solar cream", None), row(4, "Zen tea", " "), row(5, None, "Luna", " old luna"),
         row(6, "luna bar", "Luna")], ROW)
    aliases = spark.createDataFrame([("a", " OLD LUNA ", "LUNA"), ("a", "luna", "LUNA"), ("a", None, "x")], ALIASES)
    got = {r.id: (r.brand, r.brand_original, r.maker) for r in panel.reclassify_brands(rows, aliases).collect()}
    assert got == {
        1: ("Sol", "Sol", "M"), 2: ("Sol Pro", "Sol Pro ", "M"), 3: ("Sol", None, "M"), 4: ("OTRAS MARCAS", " ", "M"),
        5: ("OTRAS MARCAS", "Luna", "LUNA"), 6: ("LUNA", "Luna", "M"),
    }


def test_items_are_typed_and_undated_rows_left_out(spark):
    rows = spark.createDataFrame(
        [row(1, value=" 3.5 "), row(2, value="n/a"), row(3, period="Acumulado 21"), row(4, period="Semana fin 31/02/24"), row(5, period=None)], ROW
    )
    items = {r.row_id: r for r in panel.panel_items(panel.reclassify_brands(rows, spark.createDataFrame([], ALIASES))).collect()}
    assert set(items) == {1, 2}
    assert items[1].week == dt.date(2024, 1, 7) and items[1].value == Decimal("3.5") and items[2].value is None
    assert (items[1].type, items[1].promotion) == ("(sin tipo)", "(sin dato)")


def test_load_refuses_repeated_rows_whatever_their_values(spark):
    sheets = spark.createDataFrame([("brand_aliases", "x", "y")], ALIASES)

    def load(rows):
        root = new_location(spark, "test-panel")
        spark.createDataFrame(rows, ROW).write.parquet(f"{root}/market_panel.parquet")
        sheets.write.parquet(f"{root}/rule_sheets.parquet")
        return jobs.market_panel_load(spark, root).count()

    assert load([row(1), row(2, market="Other")]) == 2
    assert load([row(1, value="1"), row(2, value="2"), row(3, market="Other")]) == 0


def test_shares_and_growth(spark):
    weekly = spark.createDataFrame(
        [("All", dt.date(2024, 12, 29), "a", 30), ("All", dt.date(2024, 12, 22), "b", 10), ("All", dt.date(2024, 12, 1), "c", 60),
         ("All", dt.date(2023, 12, 31), "a", 50), ("All", dt.date(2022, 12, 25), "a", 999), ("All", dt.date(2025, 1, 5), "a", None)],
        "market string, week date, brand string, value int",
    ).withColumn("value", panel.F.col("value").cast("decimal(18,4)"))
    peers = spark.createDataFrame([("a", "g"), ("b", "g")], "brand string, peer_group string")
    shares = {r.brand: (r.market_share, r.group_share, r.group_weight) for r in panel.market_share(weekly, peers).filter("month = '2024-12-01'").collect()}
    assert shares == {"a": (30, 75, 40), "b": (10, 25, 40), "c": (60, None, None)}
    # 52 weeks end with 2024-12-29; 2023-12-31 opens that year's predecessor, 2022-12-25 is older still.
    growth = panel.market_growth(weekly).first()
    assert (growth.value, growth.value_before, growth.growth) == (100, 50, 100.0)
