"""The posted ledger fact and the loading steps around it.

The ERP extract is a change feed: a journal line or entry header appears
once per version, stamped with ``write_date``. The ledger keeps the newest
version of each line, joined to the newest version of its entry, and only
entries whose newest state is posted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from folio.functions.columns import account_class, zero_if_null
from folio.settings import DEFAULT, Settings

LEDGER_COLUMNS = [
    "line_id", "move_id", "number", "move_type", "account_id", "account_code", "partner_id",
    "product_id", "journal_id", "company_id", "date", "invoice_date", "due_date", "debit",
    "credit", "net", "residual", "is_sale", "is_receivable", "write_date",
]


def latest_versions(df: DataFrame, keys: list[str], order: str = "write_date") -> DataFrame:
    """Newest row per key.

    ``row_number() = 1`` lets Spark insert a partial per-partition limit
    before the shuffle (WindowGroupLimit), so only one candidate per key
    and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_moves(moves: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Newest version of each entry header, with its document kind."""
    return latest_versions(moves, ["id"]).withColumn("doc_kind", document_kind(settings or DEFAULT))


def posted_moves(moves: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Newest version of each entry, kept only when that version is posted."""
    return latest_moves(moves, settings).filter(F.col("state") == "posted")


def document_kind(settings: Settings = DEFAULT) -> Column:
    """invoice / debit_note / credit_note from move type and journal."""
    debit_journal = F.col("journal_id").isin(list(settings.debit_note_journals))
    return (
        F.when((F.col("move_type") == "out_invoice") & debit_journal, "debit_note")
        .when(F.col("move_type") == "out_invoice", "invoice")
        .when(F.col("move_type") == "out_refund", "credit_note")
    )


def _lines_moved_away(lines: DataFrame) -> DataFrame:
    """Per entry, the ids of lines whose newest version belongs to another entry."""
    newest = F.max(F.struct("write_date", "move_id")).over(Window.partitionBy("id"))
    return (
        lines.select("id", "move_id", "write_date")
        .withColumn("_newest", newest)
        .filter(F.col("move_id") != F.col("_newest.move_id"))
        .groupBy("move_id")
        .agg(F.collect_set("id").alias("_moved_away"))
    )


def ledger_lines(
    lines: DataFrame, moves: DataFrame, accounts: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Posted ledger with line, entry and account attributes.

    Carries more than the published fact (entry header fields, account
    class, quantities, analytic distribution) because the close, sales and
    statements read them; ``ledger_fact`` projects the published columns.

    Whole lines are shuffled once, by entry: versions of a line are compared
    within their entry, which also meets its header there. The few lines that
    changed entry are found from ids and stamps alone.
    """
    line_cols = [
        "id", "move_id", "account_id", "account_type", "partner_id", "product_id", "journal_id",
        "company_id", "currency", "name", "date", "invoice_date", "due_date",
        "analytic_distribution", "write_date", "quantity", "subtotal", "total", "debit",
        "credit", "balance", "residual",
    ]
    newest = latest_versions(lines.select(*line_cols).repartition("move_id"), ["move_id", "id"])
    headers = posted_moves(moves, settings).select(
        F.col("id").alias("move_id"),
        "number",
        "move_type",
        F.col("journal_id").alias("move_journal_id"),
        F.col("partner_id").alias("move_partner_id"),
        "partner_type",
        "seller_id",
        "team",
        "reversed_entry_id",
        F.col("ref").alias("move_ref"),
        F.col("invoice_date").alias("move_invoice_date"),
        F.col("company_id").alias("move_company_id"),
        F.col("date").alias("move_date"),
        "doc_kind",
    ).join(_lines_moved_away(lines), "move_id", "left")
    acct = accounts.select(
        F.col("id").alias("account_id"),
        F.col("code").alias("account_code"),
        F.col("account_type").alias("chart_account_type"),
    )
    debit = zero_if_null("debit")
    credit = zero_if_null("credit")
    return (
        newest.join(headers, "move_id")
        .filter(~F.coalesce(F.array_contains("_moved_away", F.col("id")), F.lit(False)))
        .drop("_moved_away")
        .join(acct, "account_id", "left")
        .select(
            F.col("id").alias("line_id"),
            "*",
        )
        .drop("id")
        .withColumn("debit", debit)
        .withColumn("credit", credit)
        .withColumn("net", (F.col("credit") - F.col("debit")).cast("decimal(18,4)"))
        .withColumn("account_class", account_class("account_code"))
        .withColumn("is_sale", F.col("move_type").isin("out_invoice", "out_refund"))
        .withColumn("is_receivable", F.coalesce(F.col("account_type") == settings.receivable_type, F.lit(False)))
    )


def ledger_fact(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_COLUMNS)


def changes_since(lines: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Line versions stamped strictly after ``mark`` and the next mark.

    The next mark is the greater of the old mark and the newest stamp seen,
    so a rerun with no new changes never moves it backwards.
    """
    newest = lines.agg(F.max("write_date").alias("_max"))
    if mark is None:
        picked = lines
        next_mark = F.col("_max")
    else:
        m = F.lit(mark).cast("timestamp")
        picked = lines.filter(F.col("write_date") > m)
        next_mark = F.greatest(m, F.col("_max"))
    return (
        picked.select("id", "write_date")
        .crossJoin(F.broadcast(newest))
        .select("id", "write_date", next_mark.alias("next_mark"))
    )


def append_newer(target: DataFrame, batch: DataFrame, date: str = "date") -> DataFrame:
    """Rows of ``target`` as they are, plus batch rows dated after its newest date.

    Never updates: cheap, and right only for sources that don't restate old
    days. ``origin`` tells kept rows from appended ones. An empty target takes the whole batch.
    """
    mark = target.agg(F.max(date).alias("_newest"), (F.count("*") == 0).alias("_empty"))
    newer = batch.crossJoin(F.broadcast(mark)).filter(F.col("_empty") | (F.col(date) > F.col("_newest"))).drop("_newest", "_empty")
    return target.withColumn("origin", F.lit("kept")).unionByName(newer.withColumn("origin", F.lit("appended")))


def heal_dimensions(
    ledger: DataFrame,
    partners: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    calendar_start: dt.date,
    calendar_end: dt.date,
) -> DataFrame:
    """Keys used by ledger lines but absent from their dimension, once each."""
    def missing(name: str, used: Column, dim: DataFrame, dim_key: str) -> DataFrame:
        keys = ledger.select(used.alias("member_id")).filter("member_id IS NOT NULL").distinct()
        return keys.join(dim.select(F.col(dim_key).alias("member_id")), "member_id", "left_anti").select(
            F.lit(name).alias("dimension"), "member_id"
        )

    date_key = F.date_format("date", "yyyyMMdd").cast("bigint")
    in_calendar = F.col("date").between(F.lit(calendar_start), F.lit(calendar_end))
    missing_dates = (
        ledger.filter(F.col("date").isNotNull() & ~in_calendar)
        .select(F.lit("date").alias("dimension"), date_key.alias("member_id"))
        .distinct()
    )
    return (
        missing("partner", F.col("partner_id"), partners, "id")
        .unionByName(missing("product", F.col("product_id"), products, "id"))
        .unionByName(missing("account", F.col("account_id"), accounts, "id"))
        .unionByName(missing_dates)
    )


# A JSON object whose values are all numbers, e.g. {"101,105": 100.0}.
_JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_JSON_STRING = r'"([^"\\]|\\.)*"'
_JSON_PAIR = rf"\s*{_JSON_STRING}\s*:\s*{_JSON_NUMBER}\s*"
NUMBER_OBJECT = rf"^\s*\{{({_JSON_PAIR}(,{_JSON_PAIR})*|\s*)\}}\s*$"


def quarantine_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag each line version that breaks the fact contract, with its reasons in order."""
    known = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known"))
    debit = zero_if_null("debit")
    credit = zero_if_null("credit")
    dist = F.col("analytic_distribution")
    checks = [
        F.when(F.col("_known").isNull(), F.lit("no_account")),
        F.when(F.col("date").isNull(), F.lit("no_date")),
        F.when((debit != 0) & (credit != 0), F.lit("both_sides")),
        F.when(zero_if_null("balance") != debit - credit, F.lit("balance_mismatch")),
        F.when(dist.isNotNull() & ~dist.rlike(NUMBER_OBJECT), F.lit("bad_distribution")),
    ]
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        lines.join(known, "account_id", "left")
        .withColumn("reasons", reasons)
        .withColumn("quarantined", F.size("reasons") > 0)
        .drop("_known")
    )


def rebuild_range(current: DataFrame, fresh: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Current rows dated outside [start, end] plus fresh rows dated inside it."""
    inside = F.col("date").between(F.lit(start), F.lit(end))
    keep = current.filter(~inside | F.col("date").isNull())
    return keep.unionByName(fresh.filter(inside))


# Reference SQL (DuckDB) for the tests: the posted ledger as common table
# expressions, and the published fact built from it.
LEDGER_CTE = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM move_lines) WHERE rn = 1),
m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM moves) WHERE rn = 1),
ledger AS (
  SELECT l.id AS line_id, l.move_id, m.number, m.move_type, l.account_id, a.code AS account_code, l.partner_id,
         l.product_id, l.journal_id, l.company_id, l.date, l.invoice_date, l.due_date,
         coalesce(l.debit, 0) AS debit, coalesce(l.credit, 0) AS credit,
         coalesce(l.credit, 0) - coalesce(l.debit, 0) AS net, l.residual,
         m.move_type IN ('out_invoice', 'out_refund') AS is_sale,
         coalesce(l.account_type = 'asset_receivable', false) AS is_receivable, l.write_date,
         TRY_CAST(substr(a.code, 1, 1) AS INTEGER) AS cls, l.quantity, l.total, l.subtotal, l.currency,
         m.journal_id AS move_journal_id, m.partner_id AS move_partner_id, m.invoice_date AS move_invoice_date,
         m.ref AS move_ref, m.reversed_entry_id, m.partner_type,
         CASE WHEN m.move_type = 'out_invoice' AND m.journal_id IN (14, 15) THEN 'debit_note'
              WHEN m.move_type = 'out_invoice' THEN 'invoice'
              WHEN m.move_type = 'out_refund' THEN 'credit_note' END AS doc_kind
  FROM l JOIN m ON m.id = l.move_id AND m.state = 'posted'
  LEFT JOIN ledger_accounts a ON a.id = l.account_id)
"""

LEDGER_BATCH_LOAD_SQL = LEDGER_CTE + """
SELECT line_id, move_id, number, move_type, account_id, account_code, partner_id, product_id, journal_id, company_id,
       date, invoice_date, due_date, debit, credit, net, residual, is_sale, is_receivable, write_date
FROM ledger
"""

CHANGES_SINCE_MARKS_SQL = """
SELECT id, write_date, greatest(TIMESTAMPTZ '2025-06-30 00:00:00+00', (SELECT max(write_date) FROM move_lines)) AS next_mark
FROM move_lines WHERE write_date > TIMESTAMPTZ '2025-06-30 00:00:00+00'
"""
