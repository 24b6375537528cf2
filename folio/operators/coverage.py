"""Commercial coverage by zone: who bought in the history window and this month.

History is the six full months before the month of ``as_of``; the current
period runs from the first of that month to ``as_of``. Only rows with a
positive net and a known partner count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from folio.settings import DEFAULT, Settings


def windows(as_of: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    month = as_of.replace(day=1)
    y, m = month.year, month.month - 6
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1), month, as_of


def partner_zones(partners: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Zone (upper-cased, trimmed department) and customer type per partner."""
    return partners.select(F.col("id").alias("partner_id"), F.upper(F.trim("state")).alias("zone")).join(
        partner_dim.select("partner_id", "partner_type"), "partner_id", "left"
    )


def activity(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Per partner: history net, whether it is active, bought now, and current-row products."""
    start, month, end = windows(as_of)
    rows = sales.filter((F.col("net") > 0) & F.col("partner_id").isNotNull())
    in_hist = (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(month))
    in_now = (F.col("sale_date") >= F.lit(month)) & (F.col("sale_date") <= F.lit(end))
    return rows.filter(in_hist | in_now).select(
        "partner_id", "product_id", "net", in_hist.alias("in_hist"), in_now.alias("in_now")
    )


def customer_status(sales: DataFrame, products: DataFrame, as_of: dt.date, target_prefix: str = "KT") -> DataFrame:
    target = products.select(F.col("id").alias("product_id"), F.coalesce(F.col("code").startswith(target_prefix), F.lit(False)).alias("_target"))
    return (
        activity(sales, as_of)
        .join(target, "product_id", "left")
        .groupBy("partner_id")
        .agg(
            F.bool_or("in_hist").alias("is_active"),
            F.bool_or("in_now").alias("bought_now"),
            F.bool_or(F.col("in_now") & F.coalesce("_target", F.lit(False))).alias("bought_target"),
            F.sum(F.when(F.col("in_hist"), F.col("net"))).cast("decimal(18,4)").alias("history_net"),
        )
    )


def _pct(num: str, den: str):
    return F.when(F.col(den) > 0, F.round(F.lit(100.0) * F.col(num) / F.col(den), 1)).cast("decimal(10,1)")


def zone_coverage(status: DataFrame, zones: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    active = status.filter("is_active").join(zones, "partner_id", "left")
    bought = F.col("bought_now")
    per_zone = active.groupBy("zone").agg(F.count("*").alias("active"), F.count_if(bought).alias("bought"))
    total = (
        active.filter(~F.col("partner_type").eqNullSafe(settings.distributor_type))
        .agg(F.count("*").alias("active"), F.count_if(bought).alias("bought"))
        .withColumn("zone", F.lit("TOTAL"))
    )
    return per_zone.unionByName(total).select(
        "zone", "active", "bought", _pct("bought", "active").alias("pct"), (F.col("active") - F.col("bought")).alias("not_bought")
    )


def pareto_customers(status: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank within zone by history sales (ties share the lowest rank), cumulative share, A up to 80%."""
    active = status.filter("is_active").join(zones, "partner_id", "left").select("zone", "partner_id", "history_net")
    by_value = Window.partitionBy("zone").orderBy(F.col("history_net").desc())
    running = Window.partitionBy("zone").orderBy(F.col("history_net").desc(), "partner_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("history_net").over(Window.partitionBy("zone"))
    cum = F.sum("history_net").over(running).cast("double") / total.cast("double")
    return active.select(
        "zone", "partner_id", "history_net", F.rank().over(by_value).alias("rank"), cum.alias("cum_share")
    ).withColumn("abc_class", F.when(F.col("cum_share") <= 0.8, "A").otherwise("B"))


def top_lapsed(pareto: DataFrame, status: DataFrame, k: int) -> DataFrame:
    lapsed = pareto.join(status.filter(~F.col("bought_now")).select("partner_id"), "partner_id")
    w = Window.partitionBy("zone").orderBy(F.col("history_net").desc(), "partner_id")
    return lapsed.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= k).select("zone", "partner_id", "history_net", "rank")


def product_penetration(status: DataFrame, zones: DataFrame) -> DataFrame:
    z = status.join(zones, "partner_id", "left")
    out = z.groupBy("zone").agg(F.count_if("is_active").alias("active"), F.count_if("bought_target").alias("buyers"))
    return out.filter((F.col("active") > 0) | (F.col("buyers") > 0)).select(
        "zone", "active", "buyers", _pct("buyers", "active").alias("pct")
    )


def seller_call_list(status: DataFrame, zones: DataFrame, latest_moves: DataFrame) -> DataFrame:
    """Active or currently buying customers once each, with the seller of their newest sales entry."""
    seller = (
        latest_moves.filter(F.col("move_type").isin("out_invoice", "out_refund") & F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.max_by("seller_id", "id").alias("seller_id"))
    )
    return (
        status.filter(F.col("is_active") | F.col("bought_now"))
        .join(zones.select("partner_id", "zone"), "partner_id", "left")
        .join(seller, "partner_id", "left")
        .select("partner_id", "zone", "seller_id", "is_active", "bought_now", "bought_target")
    )


def zone_attainment(sales: DataFrame, zones: DataFrame, budget: DataFrame, holidays: DataFrame | None, as_of: dt.date) -> DataFrame:
    """Month-to-date sales per zone against the zone budget, now and at a cutoff.

    The cutoff is ``as_of`` minus two days, stepped back over weekends and
    holidays; the zone budget is the month's budget of that zone (upper-cased).
    """
    month = as_of.replace(day=1)
    days = sales.sparkSession.range(1).select(F.explode(F.sequence(F.lit(month), F.lit(as_of))).alias("d"))
    working = days.filter(F.weekday("d") < 5)
    if holidays is not None:
        working = working.join(holidays.select(F.col("date").alias("d")), "d", "left_anti")
    cutoff = working.filter(F.col("d") <= F.date_sub(F.lit(as_of), 2)).agg(F.max("d").alias("cutoff"))
    rows = sales.filter((F.col("sale_date") >= F.lit(month)) & (F.col("sale_date") <= F.lit(as_of))).join(zones, "partner_id", "left")
    per_zone = rows.crossJoin(F.broadcast(cutoff)).groupBy("zone").agg(
        F.sum("net").cast("decimal(18,4)").alias("sales_now"),
        F.coalesce(F.sum(F.when(F.col("sale_date") <= F.col("cutoff"), F.col("net"))), F.lit(0)).cast("decimal(18,4)").alias("sales_cutoff"),
        F.first("cutoff").alias("cutoff"),
    )
    b = budget.filter(F.col("month") == F.lit(month)).groupBy(F.upper(F.trim("zone")).alias("zone")).agg(F.sum("budget").alias("budget"))
    out = per_zone.join(b, "zone", "full")
    return out.select(
        "zone", "cutoff", "sales_now", "sales_cutoff", "budget",
        _pct("sales_now", "budget").alias("attainment_pct"), _pct("sales_cutoff", "budget").alias("attainment_cutoff_pct"),
    )
