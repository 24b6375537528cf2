"""Sales marts over the exploded sales table.

Marts replace NULL ids with -1 so they group like any other key; NULL text
stays NULL as its own group. Distinct counts are exact and computed at each
mart's own grain, never added across rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from folio.functions.columns import money, month_start, null_key, period


def with_headers(sales: DataFrame, latest_moves: DataFrame) -> DataFrame:
    """Add seller and team from the newest version of each row's entry."""
    heads = latest_moves.select(F.col("id").alias("move_id"), F.col("seller_id").alias("_seller"), F.col("team").alias("_team"))
    return sales.drop("seller_id", "team").join(heads, "move_id", "left").withColumnRenamed("_seller", "seller_id").withColumnRenamed("_team", "team")


def sales_daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        "sale_date", "invoice_date", null_key("company_id").alias("company_id"), null_key("partner_id").alias("partner_id"),
        null_key("seller_id").alias("seller_id"), "partner_type", "country", "team",
    ).agg(
        F.sum("net").cast("decimal(18,4)").alias("value"),
        F.sum("quantity").cast("decimal(18,4)").alias("units"),
        F.countDistinct("move_id").alias("documents"),
    )


def sales_monthly(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        month_start("sale_date").alias("sale_month"), month_start("invoice_date").alias("invoice_month"),
        null_key("company_id").alias("company_id"), "partner_type", "country", null_key("component_id").alias("component_id"),
    ).agg(
        F.sum("net").cast("decimal(18,4)").alias("value"),
        F.sum("quantity").cast("decimal(18,4)").alias("units"),
        F.countDistinct("move_id").alias("documents"),
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Several exact distinct counts per month pair, company and customer type.

    Each distinct count expands the rows once (Expand), so the grain is kept
    coarse: four keys, a few hundred groups per year.
    """
    return sales.groupBy(
        month_start("sale_date").alias("sale_month"), month_start("invoice_date").alias("invoice_month"),
        null_key("company_id").alias("company_id"), "partner_type",
    ).agg(
        F.sum("net").cast("decimal(18,4)").alias("value"),
        F.sum("quantity").cast("decimal(18,4)").alias("units"),
        F.countDistinct("move_id").alias("documents"),
        F.countDistinct("partner_id").alias("customers"),
        F.countDistinct("line_id").alias("source_lines"),
    )


def budget_monthly(budget_text: DataFrame) -> DataFrame:
    """Typed text budget per month and channel category (upper-cased, trimmed channel)."""
    day = F.expr("try_to_date(trim(date), 'yyyy-MM-dd')")
    zero = F.lit(0).cast("decimal(18,4)")

    def amount(c: str):
        return F.coalesce(F.trim(F.col(c)).try_cast("decimal(18,4)"), zero)

    return (
        budget_text.withColumn("_day", day)
        .filter("_day IS NOT NULL")
        .groupBy(month_start("_day").alias("month"), F.upper(F.trim("channel")).alias("category"))
        .agg(
            F.sum(amount("amount")).cast("decimal(18,4)").alias("budget"),
            F.sum(amount("amount_with_vat")).cast("decimal(18,4)").alias("budget_with_vat"),
        )
    )


def sales_vs_budget(sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Month x category, both sides kept; attainment and shortfall only where budget > 0."""
    actual = (
        sales.withColumn("category", F.upper(F.trim("partner_type")))
        .filter("category IS NOT NULL")
        .groupBy(month_start("sale_date").alias("month"), "category")
        .agg(F.sum("net").cast("decimal(18,4)").alias("sales"))
    )
    both = actual.join(budget.select("month", "category", "budget"), ["month", "category"], "full")
    s = F.coalesce("sales", F.lit(0).cast("decimal(18,4)"))
    ok = F.col("budget") > 0
    return both.select(
        "month", "category", s.alias("sales"), "budget",
        F.when(ok, F.round(F.lit(100) * s / F.col("budget"), 1)).cast("decimal(10,1)").alias("attainment_pct"),
        F.when(ok, F.col("budget") - s).cast("decimal(18,4)").alias("shortfall"),
    )


def kit_sales(net_sales: DataFrame, kits: DataFrame) -> DataFrame:
    """Kit units, value and documents from unexploded sales, with the kits' share of the month."""
    kit_ids = kits.select(F.col("kit_id").alias("product_id")).distinct()
    keyed = net_sales.withColumn("sale_month", month_start("sale_date"))
    totals = keyed.groupBy("sale_month", "company_id").agg(F.sum("net").alias("_all"))
    per_kit = keyed.join(kit_ids, "product_id", "left_semi").groupBy("sale_month", "company_id", "product_id").agg(
        F.sum("quantity").cast("decimal(18,4)").alias("units"),
        F.sum("net").cast("decimal(18,4)").alias("value"),
        F.countDistinct("move_id").alias("documents"),
    )
    share = F.when(F.col("_all") != 0, F.col("value").cast("double") / F.col("_all").cast("double"))
    totals = totals.withColumnsRenamed({"sale_month": "_month", "company_id": "_company"})
    same = F.col("sale_month").eqNullSafe(F.col("_month")) & F.col("company_id").eqNullSafe(F.col("_company"))
    return per_kit.join(totals, same, "left").select(
        "sale_month", "company_id", "product_id", "units", "value", "documents", share.alias("kit_share")
    )


def customer_first_last(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"), F.countDistinct("move_id").alias("documents"))
        .select("partner_id", "first_sale", "last_sale", period("first_sale").alias("first_period"),
                period("last_sale").alias("last_period"), "documents")
    )



def customer_cohorts(sales: DataFrame) -> DataFrame:
    """What the new customers of each month buy in every later month.

    A customer belongs to the month of their first sale. The rows of that month
    (``months_since`` 0) hold new customers, all others returning ones. Months
    in which nobody of a cohort buys have no row.
    """
    monthly = (
        sales.filter("partner_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("partner_id", month_start("sale_date").alias("month"))
        .agg(F.sum("net").alias("value"))
    )
    # A customer has at most one row a month here, so no window grows with their sales.
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("partner_id")))
    cohorts = joined.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("value").cast("decimal(18,4)").alias("value"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers", "cohort_size",
        money(F.col("customers") * 100.0 / F.col("cohort_size"), 1).alias("retention_pct"), "value",
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products on the same invoice, and how much more often than by chance (``lift`` above 1).

    ``sales`` are unexploded, so kits count as sold. Most invoices repeat the
    products of another one; they are counted first, and each distinct set of
    products is paired once. A set is never longer than the catalogue.
    """
    baskets = (
        sales.filter("doc_kind = 'invoice' AND quantity > 0 AND product_id IS NOT NULL")
        .groupBy("move_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .groupBy("products").agg(F.count("*").alias("baskets"))
    )
    single = baskets.select(F.explode("products").alias("product"), "baskets").groupBy("product").agg(F.sum("baskets").alias("baskets"))
    firsts = baskets.select(F.posexplode("products").alias("at", "product_a"), "products", "baskets")
    pairs = (
        firsts.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"), "baskets")
        .groupBy("product_a", "product_b").agg(F.sum("baskets").alias("together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    everything = baskets.agg(F.sum("baskets").cast("double")).scalar()
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b", (F.col("together") * everything / chance).alias("lift"))


def repurchase(sales: DataFrame) -> DataFrame:
    """Customers and repeat customers per year at four levels.

    A customer repeats if their first and last document differ, so documents
    aren't counted. Each level takes both from the finest one, then customers
    are counted per level group.
    """
    base = (
        sales.filter(F.col("partner_id").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), "partner_id", null_key("component_id").alias("component_id"), "partner_type")
        .agg(F.min("move_id").alias("lowest"), F.max("move_id").alias("highest"))
    )
    per_customer = base.groupingSets(
        [["year", "partner_id", "component_id", "partner_type"], ["year", "partner_id", "partner_type"],
         ["year", "partner_id", "component_id"], ["year", "partner_id"]],
        "year", "partner_id", "component_id", "partner_type",
    ).agg((F.min("lowest") < F.max("highest")).alias("repeats"), F.grouping_id().alias("gid"))
    level = (
        F.when(F.col("gid") == 0, "product_type").when(F.col("gid") == 2, "type")
        .when(F.col("gid") == 1, "product").otherwise("total")
    )
    return per_customer.groupBy("year", level.alias("level"), "component_id", "partner_type").agg(
        F.count("*").alias("customers"), F.count_if("repeats").alias("repeat_customers")
    )


def customer_product_history(sales: DataFrame) -> DataFrame:
    rows = sales.filter(F.col("partner_id").isNotNull())
    per_product = rows.groupBy("partner_id", "component_id").agg(
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"),
        F.countDistinct("move_id").alias("invoices"), F.sum("quantity").cast("decimal(18,4)").alias("units"),
    )
    overall = rows.groupBy("partner_id").agg(F.countDistinct("move_id").alias("all_invoices"))
    return per_product.join(overall, "partner_id")


def _in_month(date_col: str, year: int, month: int):
    start = dt.date(year, month, 1)
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.add_months(F.lit(start), 1))


def top_customers(net_sales: DataFrame, company_id: int, year: int, month: int, n: int) -> DataFrame:
    """Top n partners of one company by net sales on the accounting month (line date)."""
    per = (
        net_sales.filter((F.col("company_id") == company_id) & _in_month("date", year, month) & F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.sum("net").cast("decimal(18,4)").alias("net"))
    )
    order = [F.col("net").desc(), F.col("partner_id")]
    # Top-k: each task keeps its best n before the n-row merge; rank is taken over those n rows.
    top = per.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "partner_id", "net")


def sales_by_category(sales: DataFrame, company_id: int, year: int, month: int) -> DataFrame:
    return (
        sales.filter((F.col("company_id") == company_id) & _in_month("date", year, month))
        .groupBy("partner_type")
        .agg(F.sum("net").cast("decimal(18,4)").alias("net"))
        .orderBy(F.col("net").desc())
    )


def product_month_matrix(sales: DataFrame, measure: str = "units", by: str | None = None) -> DataFrame:
    """Units or value per component with one zero-filled column per sale month.

    Month columns come from the data's distinct months (a bounded calendar
    list), passed explicitly to ``pivot`` so Spark does not scan twice.
    """
    value = F.col("quantity") if measure == "units" else F.col("net")
    keyed = sales.withColumn("_m", F.date_format("sale_date", "yyyy-MM")).filter("_m IS NOT NULL")
    months = [r[0] for r in keyed.select("_m").distinct().orderBy("_m").collect()]
    keys = ["component_id"] + ([by] if by else [])
    out = keyed.groupBy(*keys).pivot("_m", months).agg(F.sum(value).cast("decimal(18,4)"))
    return out.fillna(0, subset=months)


def product_lifecycle(products: DataFrame, as_of: dt.date) -> DataFrame:
    """Stage and growth target from whole months since launch: <=18 launch, <=36 growth, else mature."""
    launch = F.col("launch_date")
    d = F.lit(as_of)
    months = (F.year(d) - F.year(launch)) * 12 + (F.month(d) - F.month(launch)) - F.when(F.dayofmonth(d) < F.dayofmonth(launch), 1).otherwise(0)
    age = months.cast("int")
    stage = F.when(age <= 18, "launch").when(age <= 36, "growth").when(age.isNotNull(), "mature")
    target = F.when(age <= 18, 20).when(age <= 36, 5).when(age.isNotNull(), 2)
    return products.select(F.col("id").alias("product_id"), age.alias("age_months"), stage.alias("stage"), target.alias("growth_target_pct"))


def promo_qualifiers(sales: DataFrame, types: list[str], threshold: float) -> DataFrame:
    monthly = (
        sales.filter(F.col("partner_type").isin(types) & F.col("partner_id").isNotNull())
        .groupBy("partner_id", month_start("sale_date").alias("month"))
        .agg(F.sum("net").cast("decimal(18,4)").alias("value"))
    )
    best = F.max("value").over(Window.partitionBy("partner_id"))
    return monthly.withColumn("_best", best).filter(F.col("_best") >= F.lit(threshold)).drop("_best")


def product_costing(net_sales: DataFrame, products: DataFrame, kits: DataFrame) -> DataFrame:
    """Line cost from standard cost; kits with zero cost are costed from their components."""
    cost = products.select(F.col("id").alias("product_id"), F.col("standard_cost"))
    comp_cost = (
        kits.join(cost.withColumnRenamed("product_id", "component_id"), "component_id", "left")
        .groupBy(F.col("kit_id").alias("product_id"))
        .agg(F.sum(F.coalesce("standard_cost", F.lit(0)) * F.col("quantity")).alias("_kit_cost"))
    )
    unit = (
        F.when(F.col("standard_cost") > 0, F.col("standard_cost"))
        .when((F.col("standard_cost") == 0) & F.col("_kit_cost").isNotNull(), F.col("_kit_cost"))
        .otherwise(F.lit(0))
    )
    return (
        net_sales.join(cost, "product_id", "left")
        .join(comp_cost, "product_id", "left")
        .withColumn("unit_cost", money(unit))
        .select("line_id", "linked_invoice_id", "product_id", "unit_cost", money(F.col("unit_cost") * F.col("quantity")).alias("line_cost"))
    )


def restated_months(before: DataFrame, now: DataFrame) -> DataFrame:
    """Net sales per sale month at an earlier close and today, with the documents that moved it.

    Sales without a sale date form a month of their own.
    """
    none = F.lit(0).cast("decimal(18,4)")

    def side(sales: DataFrame, name: str) -> DataFrame:
        other = "now" if name == "before" else "before"
        return sales.select(F.trunc("sale_date", "month").alias("month"), "move_id", F.col("net").alias(name), none.alias(other))

    documents = side(before, "before").unionByName(side(now, "now")).groupBy("month", "move_id").agg(
        *[F.coalesce(F.sum(c), none).cast("decimal(18,4)").alias(c) for c in ("before", "now")]
    )
    months = documents.groupBy("month").agg(
        *[F.sum(c).cast("decimal(18,4)").alias(c) for c in ("before", "now")], F.count_if(F.col("before") != F.col("now")).alias("documents_changed")
    ).withColumn("change", (F.col("now") - F.col("before")).cast("decimal(18,4)"))
    percent = F.when(F.col("before") != 0, F.round(100 * F.col("change") / F.col("before"), 1))
    return months.select("month", "before", "now", "change", percent.cast("decimal(18,1)").alias("change_pct"), "documents_changed")


# Reference SQL (DuckDB) for the tests.
BUDGET_MONTHLY_SQL = """
SELECT date_trunc('month', TRY_STRPTIME(trim(date), '%Y-%m-%d'))::DATE AS month, upper(trim(channel)) AS category,
       sum(coalesce(TRY_CAST(trim(amount) AS DECIMAL(18, 4)), 0)) AS budget,
       sum(coalesce(TRY_CAST(trim(amount_with_vat) AS DECIMAL(18, 4)), 0)) AS budget_with_vat
FROM budget_text WHERE TRY_STRPTIME(trim(date), '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
"""


def _sales_daily_sql() -> str:
    from folio.operators.sales import KITS_CTE, _sales_sql

    return _sales_sql(KITS_CTE + """
, sf AS (
  SELECT e.*, h.partner_type, h.seller_id, h.team, p.country
  FROM exploded e LEFT JOIN m h ON h.id = e.move_id LEFT JOIN partners p ON p.id = e.partner_id)
SELECT sale_date, invoice_date, coalesce(company_id, -1) AS company_id, coalesce(partner_id, -1) AS partner_id,
       coalesce(seller_id, -1) AS seller_id, partner_type, country, team,
       sum(net) AS value, sum(quantity) AS units, count(DISTINCT move_id) AS documents
FROM sf GROUP BY ALL
""")


SALES_DAILY_SQL = _sales_daily_sql()


def _sales_monthly_sql() -> str:
    from folio.operators.sales import KITS_CTE, _sales_sql

    return _sales_sql(KITS_CTE + """
, sf AS (
  SELECT e.*, h.partner_type, p.country
  FROM exploded e LEFT JOIN m h ON h.id = e.move_id LEFT JOIN partners p ON p.id = e.partner_id)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, date_trunc('month', invoice_date)::DATE AS invoice_month,
       coalesce(company_id, -1) AS company_id, partner_type, country, coalesce(component_id, -1) AS component_id,
       sum(net) AS value, sum(quantity) AS units, count(DISTINCT move_id) AS documents
FROM sf GROUP BY ALL
""")


SALES_MONTHLY_SQL = _sales_monthly_sql()
