"""Market panel: weekly sales of a category's items across overlapping markets.

A market such as "all channels" contains others, so nothing here ever adds
markets together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from folio.functions.columns import blank_to_null, parse_decimal

OTHER_BRANDS = "OTRAS MARCAS"

# What a text column shows when the panel leaves it blank.
BLANK_LABELS = {
    "category": "(sin categoria)",
    "maker": "(sin fabricante)",
    "brand": "(sin marca)",
    "brand_original": "(sin marca)",
    "item": "(sin item)",
    "upc": "(sin upc)",
    "pack": "(sin presentacion)",
    "type": "(sin tipo)",
    "promotion": "(sin dato)",
}
# Two rows that agree in all of these are the same observation landed twice.
ROW_KEY = ["market", "period", "category", "maker", "brand", "item", "upc", "pack", "type", "promotion"]
WEEKLY_KEY = ["market", "week", "category", "maker", "brand", "pack", "type", "promotion"]
ITEM_COLUMNS = [
    "row_id", "market", "week", "category", "maker", "brand", "brand_original", "item", "upc", "pack", "type", "promotion",
    "value", "units", "distribution",
]


def reclassify_brands(panel: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``brand`` by the longest known brand that starts the item's name, keeping ``brand_original``.

    Known brands are those the panel itself names. Items that start with none
    get "OTRAS MARCAS". ``aliases`` (alias, name) then unify brands and makers,
    whatever their case and outer spaces; other values stay as they came.
    Each distinct item is cut into its prefixes, which meet brands by equality.
    """
    spelling = F.trim("brand")
    known = (
        panel.filter(spelling != "").groupBy(F.upper(spelling).alias("prefix")).agg(F.min(spelling).alias("known_brand"))
    )
    items = panel.select("item").filter("item IS NOT NULL").distinct()
    prefixes = items.filter("item <> ''").select(
        "item", F.explode(F.sequence(F.lit(1), F.length("item"))).alias("size")
    ).withColumn("prefix", F.upper(F.substring("item", F.lit(1), F.col("size"))))
    named = prefixes.join(known, "prefix").groupBy("item").agg(F.max_by("known_brand", "size").alias("known_brand"))
    unified = (
        aliases.filter("alias IS NOT NULL AND name IS NOT NULL")
        .groupBy(F.upper(F.trim("alias")).alias("alias")).agg(F.min("name").alias("name"))
    )

    def unify(df: DataFrame, column: str) -> DataFrame:
        names = unified.select(F.col("alias").alias("_alias"), F.col("name").alias("_name"))
        found = df.join(names, F.upper(F.trim(column)) == F.col("_alias"), "left")
        return found.withColumn(column, F.coalesce("_name", column)).drop("_alias", "_name")

    renamed = panel.withColumn("brand_original", F.col("brand")).join(named, "item", "left")
    branded = renamed.withColumn("brand", F.coalesce("known_brand", F.lit(OTHER_BRANDS))).drop("known_brand")
    return unify(unify(branded, "brand"), "maker").select(*panel.columns, "brand_original")


def repeated_rows(reclassified: DataFrame) -> DataFrame:
    """Panel rows landed more than once, with their number of copies; measures play no part."""
    return reclassified.groupBy(*ROW_KEY).agg(F.count("*").alias("copies")).filter("copies > 1")


def panel_items(reclassified: DataFrame) -> DataFrame:
    """Typed item weeks. Rows whose period names no week end ("fin dd/MM/yy") are totals and left out.

    Unreadable measures are NULL, never 0. ``distribution`` is a percentage of
    one item and can't be summed.
    """
    day = F.regexp_extract("period", r"fin (\d{2}/\d{2}/)\d{2}(?!\d)", 1)
    year = F.regexp_extract("period", r"fin \d{2}/\d{2}/(\d{2})(?!\d)", 1)
    typed = reclassified.withColumn("_day", F.concat(day, F.lit("20"), year)).withColumns({
        "week": F.expr("try_to_date(_day, 'dd/MM/yyyy')"),
        "row_id": F.col("id"),
        "market": F.trim("market"),
        **{c: F.coalesce(blank_to_null(c), F.lit(label)) for c, label in BLANK_LABELS.items()},
        **{c: parse_decimal(c) for c in ("value", "units", "distribution")},
    })
    return typed.filter("week IS NOT NULL").select(*ITEM_COLUMNS)


def panel_weekly(items: DataFrame) -> DataFrame:
    """Value, units and distinct items per week and product group."""
    return items.groupBy(*WEEKLY_KEY).agg(
        F.sum("value").cast("decimal(18,4)").alias("value"),
        F.sum("units").cast("decimal(18,4)").alias("units"),
        F.countDistinct("item").alias("items"),
    )


def _percent(part: str, whole: str):
    return F.round(F.try_divide(100 * F.col(part).cast("double"), F.col(whole).cast("double")), 4)


def main_category_peers(weekly: DataFrame) -> DataFrame:
    """Rivals by the category that earns each brand most within any market."""
    sold = weekly.groupBy("market", "brand", "category").agg(F.sum("value").alias("value"))
    return sold.filter("value IS NOT NULL").groupBy("brand").agg(F.max_by("category", F.struct("value", "category")).alias("peer_group"))


def market_share(weekly: DataFrame, peers: DataFrame) -> DataFrame:
    """A brand's share of its market per calendar month, and of its peer group.

    ``peers`` (brand, peer_group) names rival brands; a brand belongs to one
    group or none. ``group_weight`` is the group's own share of the market: a
    large share of a small group isn't a large share of the market.
    """
    monthly = weekly.groupBy("market", F.trunc("week", "month").alias("month"), "brand").agg(F.sum("value").alias("value"))
    market = Window.partitionBy("market", "month")
    group = Window.partitionBy("market", "month", "peer_group")
    one_group = peers.groupBy("brand").agg(F.min("peer_group").alias("peer_group"))
    totals = monthly.join(one_group, "brand", "left").withColumns({
        "market_value": F.sum("value").over(market),
        "group_value": F.when(F.col("peer_group").isNotNull(), F.sum("value").over(group)),
    })
    return totals.select(
        "market", "month", "brand", "peer_group", F.col("value").cast("decimal(18,4)").alias("value"),
        _percent("value", "market_value").alias("market_share"),
        _percent("value", "group_value").alias("group_share"),
        _percent("group_value", "market_value").alias("group_weight"),
    )


def market_growth(weekly: DataFrame) -> DataFrame:
    """Value of each market's last 52 weeks against the 52 before, counted from its latest week with a value."""
    by_week = weekly.groupBy("market", "week").agg(F.sum("value").alias("value"))
    latest = by_week.groupBy("market").agg(F.max(F.when(F.col("value").isNotNull(), F.col("week"))).alias("last_week"))
    age = F.datediff("last_week", "week")
    year = 52 * 7
    sums = by_week.join(latest, "market").groupBy("market", "last_week").agg(
        F.sum(F.when(age.between(0, year - 1), F.col("value"))).cast("decimal(18,4)").alias("value"),
        F.sum(F.when(age.between(year, 2 * year - 1), F.col("value"))).cast("decimal(18,4)").alias("value_before"),
    )
    change = F.try_divide(100 * (F.col("value") - F.col("value_before")).cast("double"), F.col("value_before").cast("double"))
    return sums.select("market", "last_week", "value", "value_before", F.round(change, 2).alias("growth"))
