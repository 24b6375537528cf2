"""Financial statements from the posted ledger.

Statements use the accounting date and keep voided documents. "Movement"
is debit - credit. Everything starts from the trial balance, a small
aggregate per company, account and month, so the monthly balance, P&L and
cash flow never rescan the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from folio.functions.columns import money, month_start
from folio.settings import DEFAULT, Settings

def _zero():
    return F.lit(0).cast("decimal(18,4)")


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Debit, credit, movement and line count per company, account and accounting month."""
    return (
        ledger.filter(F.col("account_class").between(1, 7) & F.col("company_id").isNotNull())
        .groupBy("company_id", "account_id", month_start("date").alias("month"))
        .agg(
            F.sum("debit").cast("decimal(18,4)").alias("debit"),
            F.sum("credit").cast("decimal(18,4)").alias("credit"),
            F.count("*").alias("lines"),
        )
        .withColumn("movement", (F.col("debit") - F.col("credit")).cast("decimal(18,4)"))
        .select("company_id", "account_id", "month", "debit", "credit", "movement", "lines")
    )


def _with_accounts(trial: DataFrame, accounts: DataFrame) -> DataFrame:
    acct = accounts.select(
        F.col("id").alias("account_id"), F.col("code").alias("account_code"), F.col("account_type"),
        F.substring("code", 1, 1).cast("int").alias("account_class"),
    )
    return trial.join(acct, "account_id", "left")


def balance_monthly(trial: DataFrame, accounts: DataFrame) -> DataFrame:
    """Running balance of every used class 1-3 account over every month with activity.

    Months come from the whole trial balance (a short list, broadcast); gaps
    are zero; classes 2 and 3 are shown negated.
    """
    tb = _with_accounts(trial, accounts)
    months = trial.select("month").distinct()
    pairs = tb.filter(F.col("account_class").between(1, 3)).select("company_id", "account_id", "account_class").distinct()
    grid = pairs.crossJoin(F.broadcast(months))
    moved = grid.join(trial.select("company_id", "account_id", "month", "movement"), ["company_id", "account_id", "month"], "left")
    sign = F.when(F.col("account_class").isin(2, 3), -1).otherwise(1)
    mv = F.coalesce("movement", _zero()) * sign
    w = Window.partitionBy("company_id", "account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moved.select(
        "company_id", "account_id", "month",
        mv.cast("decimal(18,4)").alias("movement"),
        F.sum(mv).over(w).cast("decimal(18,4)").alias("balance"),
    )


def pnl_monthly(trial: DataFrame, accounts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Classes 4-7 by company, month and 4-digit group; revenue shown positive."""
    tb = _with_accounts(trial, accounts).filter(F.col("account_class").between(4, 7))
    sign = F.when(F.col("account_class") == 4, -1).otherwise(1)
    return tb.groupBy("company_id", "month", F.substring("account_code", 1, 4).alias("group4")).agg(
        F.sum(F.col("movement") * sign).cast("decimal(18,4)").alias("amount"),
        F.bool_or(F.coalesce(F.col("account_type") == settings.depreciation_type, F.lit(False))).alias("is_depreciation"),
    )


def _prefix_sum(code: Column, value: Column, include: tuple[str, ...], exclude: tuple[str, ...] = ()) -> Column:
    cond = F.lit(False)
    for p in include:
        cond = cond | code.startswith(p)
    for p in exclude:
        cond = cond & ~code.startswith(p)
    return F.coalesce(F.sum(F.when(cond, value)), _zero())


def pnl_subtotals(trial: DataFrame, accounts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gross, operating, EBITDA, pre-tax, provision and net results per company and month.

    All results are NULL when revenue is not positive; margins are over revenue.
    """
    tb = _with_accounts(trial, accounts)
    code = F.col("account_code")
    mv = F.col("movement")
    sums = tb.groupBy("company_id", "month").agg(
        (-_prefix_sum(code, mv, ("41",))).alias("revenue"),
        (-_prefix_sum(code, mv, ("42",))).alias("other_income"),
        _prefix_sum(code, mv, ("61",)).alias("cost"),
        _prefix_sum(code, mv, ("51",), ("5160", "5165")).alias("g51"),
        _prefix_sum(code, mv, ("5160", "5165")).alias("dep5"),
        _prefix_sum(code, mv, ("52",)).alias("g52"),
        _prefix_sum(code, mv, ("5260", "5265")).alias("dep52"),
        _prefix_sum(code, mv, ("53",)).alias("g53"),
        _prefix_sum(code, mv, ("54",)).alias("g54"),
    )
    rate = F.lit(None).cast("double")
    for company, r in settings.tax_rates:
        rate = F.when(F.col("company_id") == company, F.lit(r)).otherwise(rate)
    ok = F.col("revenue") > 0
    gross = F.col("revenue") - F.col("cost")
    operating = gross - F.col("g51") - F.col("g52") - F.col("dep5")
    ebitda = operating + F.col("dep5") + F.col("dep52")
    pretax = operating + F.col("other_income") - F.col("g53")
    provision = money(rate * F.greatest(pretax, _zero()).cast("double"))
    out = sums.select(
        "company_id", "month", F.col("revenue").cast("decimal(18,4)").alias("revenue"),
        F.when(ok, gross).cast("decimal(18,4)").alias("gross"),
        F.when(ok, operating).cast("decimal(18,4)").alias("operating"),
        F.when(ok, ebitda).cast("decimal(18,4)").alias("ebitda"),
        F.when(ok, pretax).cast("decimal(18,4)").alias("pretax"),
        F.when(ok, provision).alias("provision"),
        F.when(ok, pretax - F.col("g54")).cast("decimal(18,4)").alias("net_booked"),
        F.when(ok, pretax - provision).cast("decimal(18,4)").alias("net"),
    )
    rev = F.col("revenue").cast("double")
    return out.select(
        "*",
        (F.col("gross").cast("double") / rev).alias("gross_margin"),
        (F.col("operating").cast("double") / rev).alias("operating_margin"),
        (F.col("ebitda").cast("double") / rev).alias("ebitda_margin"),
        (F.col("net").cast("double") / rev).alias("net_margin"),
    )


# Cash-flow rows by account code prefix, longest prefix first: (prefix, row, activity).
CASH_FLOW_RULES = (
    ("1", "other_assets", "operating"),
    ("2", "other_liabilities", "operating"),
    ("11", "cash", "cash"),
    ("13", "receivables", "operating"),
    ("14", "inventory", "operating"),
    ("15", "fixed_assets", "investing"),
    ("21", "borrowings", "financing"),
    ("22", "payables", "operating"),
    ("23", "payables", "operating"),
    ("24", "taxes", "operating"),
    ("25", "payroll", "operating"),
    ("3", "equity", "financing"),
    ("4", "result", "operating"),
    ("5", "result", "operating"),
    ("6", "result", "operating"),
    ("7", "result", "operating"),
)


def cash_flow_monthly(trial: DataFrame, accounts: DataFrame, rules: tuple = CASH_FLOW_RULES) -> DataFrame:
    """Movement by cash-flow row and activity per company and month.

    Every account has a row, by its longest prefix, so the rows add up to the
    trial balance. ``movement`` negates class 1 only (as the source report does);
    ``cash_effect`` negates classes 1 to 3, so new borrowing shows as cash in.
    """
    tb = _with_accounts(trial, accounts)
    code = F.col("account_code")
    row = F.lit(None).cast("string")
    activity = F.lit(None).cast("string")
    for prefix, r, a in sorted(rules, key=lambda x: len(x[0])):
        row = F.when(code.startswith(prefix), F.lit(r)).otherwise(row)
        activity = F.when(code.startswith(prefix), F.lit(a)).otherwise(activity)
    cls = F.col("account_class")
    tagged = tb.withColumn("cash_row", row).withColumn("activity", activity)
    return tagged.groupBy("company_id", "month", "cash_row", "activity").agg(
        F.sum(F.when(cls == 1, -F.col("movement")).otherwise(F.col("movement"))).cast("decimal(18,4)").alias("movement"),
        F.sum(F.when(cls.between(1, 3), -F.col("movement")).otherwise(F.col("movement"))).cast("decimal(18,4)").alias("cash_effect"),
    )


def pnl_detail(ledger: DataFrame, partners: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Classes 4-6 by month, account, partner, country and product line; class 4 negated."""
    country = partners.select(F.col("id").alias("partner_id"), "country")
    lines = product_dim.select("product_id", "product_line")
    sign = F.when(F.col("account_class") == 4, -1).otherwise(1)
    return (
        ledger.filter(F.col("account_class").between(4, 6))
        .join(country, "partner_id", "left")
        .join(lines, "product_id", "left")
        .groupBy("company_id", month_start("date").alias("month"), "account_id", "partner_id", "country", "product_line")
        .agg(F.sum((F.col("debit") - F.col("credit")) * sign).cast("decimal(18,4)").alias("amount"))
    )


def _result_columns(with_other_income: bool = True) -> list[Column]:
    code = F.col("account_code")
    cd = F.col("credit") - F.col("debit")
    dc = F.col("debit") - F.col("credit")
    cols = [
        _prefix_sum(code, cd, ("41",)).cast("decimal(18,4)").alias("revenue"),
        _prefix_sum(code, dc, ("61",)).cast("decimal(18,4)").alias("cost"),
        _prefix_sum(code, dc, ("51", "52")).cast("decimal(18,4)").alias("expense"),
    ]
    if with_other_income:
        cols.append(_prefix_sum(code, cd, ("42",)).cast("decimal(18,4)").alias("other_income"))
    cols.append(_prefix_sum(code, dc, ("53",)).cast("decimal(18,4)").alias("other_expense"))
    return cols


def partner_profit(ledger: DataFrame) -> DataFrame:
    out = (
        ledger.filter(F.col("account_class").between(4, 6) & F.col("partner_id").isNotNull())
        .groupBy("partner_id", month_start("date").alias("month"))
        .agg(*_result_columns())
    )
    profit = F.col("revenue") - F.col("cost") - F.col("expense") + F.col("other_income") - F.col("other_expense")
    return out.withColumn("profit", profit.cast("decimal(18,4)"))


def cost_centre_pnl(ledger_roles: DataFrame, analytic: DataFrame) -> DataFrame:
    plans = analytic.select(F.col("id").alias("cost_centre"), F.col("plan_id").alias("_plan"))
    return (
        ledger_roles.filter(F.col("account_class").between(4, 6))
        .join(plans, "cost_centre", "left")
        .groupBy(
            F.coalesce("company_id", F.lit(-1).cast("bigint")).alias("company_id"),
            F.coalesce("cost_centre", F.lit(-1).cast("bigint")).alias("cost_centre_id"),
            F.coalesce("_plan", F.lit(-1).cast("bigint")).alias("plan_id"),
            month_start("date").alias("month"),
        )
        .agg(*[c for c in _result_columns(with_other_income=False)])
    )


def channel_pnl(ledger_roles: DataFrame) -> DataFrame:
    return (
        ledger_roles.filter(F.col("account_class").between(4, 6))
        .groupBy("company_id", F.coalesce("channel", F.lit(-1).cast("bigint")).alias("channel_id"), month_start("date").alias("month"))
        .agg(*_result_columns()[:3])
    )


def period_comparison(trial: DataFrame) -> DataFrame:
    """Movement against the same account one month and twelve months earlier (never the previous row)."""
    key = ["company_id", "account_id"]
    base = trial.select(*key, "month", "movement")
    prior_m = base.select(*key, F.add_months("month", 1).alias("month"), F.col("movement").alias("prior_month"))
    prior_y = base.select(*key, F.add_months("month", 12).alias("month"), F.col("movement").alias("prior_year"))
    ytd = Window.partitionBy(*key, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("movement").over(Window.partitionBy("company_id", "month"))
    change = F.col("movement") - F.col("prior_year")
    return (
        base.join(prior_m, key + ["month"], "left")
        .join(prior_y, key + ["month"], "left")
        .select(
            *key, "month", "movement", "prior_month", "prior_year",
            change.cast("decimal(18,4)").alias("change"),
            F.when(F.col("prior_year") != 0, change.cast("double") / F.col("prior_year").cast("double")).alias("change_pct"),
            F.sum("movement").over(ytd).cast("decimal(18,4)").alias("ytd"),
            F.when(total != 0, F.col("movement").cast("double") / total.cast("double")).alias("share"),
        )
    )


def income_statement(trial: DataFrame, accounts: DataFrame, company_id: int, year: int, month: int | None = None) -> DataFrame:
    """Classes 4-7 for a company and month (or whole year) by class, group and account; class 4 negated."""
    tb = _with_accounts(trial, accounts)
    cond = (F.col("company_id") == company_id) & (F.year("month") == year) & F.col("account_class").between(4, 7)
    if month is not None:
        cond = cond & (F.month("month") == month)
    sign = F.when(F.col("account_class") == 4, -1).otherwise(1)
    return (
        tb.filter(cond)
        .groupBy(
            F.col("account_class").alias("section"),
            F.substring("account_code", 1, 2).alias("concept"),
            F.substring("account_code", 1, 4).alias("detail"),
        )
        .agg(F.sum(F.col("movement") * sign).cast("decimal(18,4)").alias("amount"))
    )


def balance_sheet(trial: DataFrame, accounts: DataFrame, company_id: int, as_of: dt.date) -> DataFrame:
    """Classes 1-3 accumulated to the month end of ``as_of`` by class and group; 2 and 3 negated.

    A final line carries the result not yet closed to equity (classes 4-7,
    negated), so assets equal liabilities plus equity plus result.
    """
    tb = _with_accounts(trial, accounts).filter((F.col("company_id") == company_id) & (F.col("month") <= F.lit(as_of)))
    sign = F.when(F.col("account_class").isin(2, 3), -1).otherwise(1)
    sheet = (
        tb.filter(F.col("account_class").between(1, 3))
        .groupBy(F.col("account_class").alias("section"), F.substring("account_code", 1, 4).alias("line"))
        .agg(F.sum(F.col("movement") * sign).cast("decimal(18,4)").alias("amount"))
    )
    result = (
        tb.filter(F.col("account_class").between(4, 7))
        .agg(F.coalesce(F.sum(-F.col("movement")), _zero()).cast("decimal(18,4)").alias("amount"))
        .select(F.lit(3).alias("section"), F.lit("result").alias("line"), "amount")
    )
    return sheet.unionByName(result)


# Reference SQL (DuckDB) for the tests.
def _ledger_sql(body: str) -> str:
    from folio.operators.ledger import LEDGER_CTE

    return LEDGER_CTE + body


TRIAL_BALANCE_SQL = _ledger_sql("""
SELECT company_id, account_id, date_trunc('month', date)::DATE AS month, sum(debit) AS debit, sum(credit) AS credit,
       sum(debit) - sum(credit) AS movement, count(*) AS lines
FROM ledger WHERE cls BETWEEN 1 AND 7 AND company_id IS NOT NULL
GROUP BY ALL
""")

PARTNER_PROFIT_SQL = _ledger_sql("""
, r AS (
  SELECT partner_id, date_trunc('month', date)::DATE AS month,
         coalesce(sum(CASE WHEN account_code LIKE '41%' THEN credit - debit END), 0) AS revenue,
         coalesce(sum(CASE WHEN account_code LIKE '61%' THEN debit - credit END), 0) AS cost,
         coalesce(sum(CASE WHEN account_code LIKE '51%' OR account_code LIKE '52%' THEN debit - credit END), 0) AS expense,
         coalesce(sum(CASE WHEN account_code LIKE '42%' THEN credit - debit END), 0) AS other_income,
         coalesce(sum(CASE WHEN account_code LIKE '53%' THEN debit - credit END), 0) AS other_expense
  FROM ledger WHERE cls BETWEEN 4 AND 6 AND partner_id IS NOT NULL GROUP BY ALL)
SELECT *, revenue - cost - expense + other_income - other_expense AS profit FROM r
""")

PNL_MONTHLY_SQL = _ledger_sql("""
, tb AS (
  SELECT company_id, account_id, date_trunc('month', date)::DATE AS month, sum(debit) - sum(credit) AS movement
  FROM ledger WHERE cls BETWEEN 1 AND 7 AND company_id IS NOT NULL GROUP BY ALL)
SELECT tb.company_id, tb.month, substr(a.code, 1, 4) AS group4,
       sum(CASE WHEN a.code LIKE '4%' THEN -movement ELSE movement END) AS amount,
       bool_or(coalesce(a.account_type = 'expense_depreciation', false)) AS is_depreciation
FROM tb JOIN ledger_accounts a ON a.id = tb.account_id
WHERE TRY_CAST(substr(a.code, 1, 1) AS INTEGER) BETWEEN 4 AND 7
GROUP BY ALL
""")

BALANCE_MONTHLY_SQL = _ledger_sql("""
, tb AS (
  SELECT company_id, account_id, date_trunc('month', date)::DATE AS month, sum(debit) - sum(credit) AS movement
  FROM ledger WHERE cls BETWEEN 1 AND 7 AND company_id IS NOT NULL GROUP BY ALL),
months AS (SELECT DISTINCT month FROM tb),
pairs AS (
  SELECT DISTINCT tb.company_id, tb.account_id, TRY_CAST(substr(a.code, 1, 1) AS INTEGER) AS cls
  FROM tb JOIN ledger_accounts a ON a.id = tb.account_id WHERE TRY_CAST(substr(a.code, 1, 1) AS INTEGER) BETWEEN 1 AND 3),
grid AS (
  SELECT p.company_id, p.account_id, mo.month, p.cls,
         coalesce(tb.movement, 0) * CASE WHEN p.cls IN (2, 3) THEN -1 ELSE 1 END AS movement
  FROM pairs p CROSS JOIN months mo
  LEFT JOIN tb ON tb.company_id = p.company_id AND tb.account_id = p.account_id AND tb.month = mo.month)
SELECT company_id, account_id, month, movement,
       sum(movement) OVER (PARTITION BY company_id, account_id ORDER BY month) AS balance
FROM grid
""")
