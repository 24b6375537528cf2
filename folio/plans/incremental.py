"""Loads of the posted ledger that read and write only what changed.

The extract is a change feed of entries and their lines. A load takes the
versions written after the marks of the last one, works out which lines they
change, and rewrites the accounting months of those lines. An entry's new state
changes its lines too: posting brings them into the ledger, un-posting takes them
out. So lines of all states are kept, and the ledger is a view on the posted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.columns import zero_if_null
from folio.operators.ledger import LEDGER_COLUMNS, latest_versions
from folio.plans.published import merge_months, publish, publish_query, published, table_name
from folio.plans.storage import materialize, new_location
from folio.settings import DEFAULT, Settings

#: Dimensions of the ledger and the column that names their members.
DIMENSIONS = {
    "partner": "partner_id", "product": "product_id", "account": "account_id",
    "journal": "journal_id", "company": "company_id", "date": "date",
}


def load_changes(spark: SparkSession, moves: DataFrame, lines: DataFrame, accounts: DataFrame, name: str = "ledger_current",
                 restart: bool = False, settings: Settings = DEFAULT) -> DataFrame:
    """Bring the ledger published as ``name`` up to date and return what changed in each month.

    ``restart`` builds it anew from all versions. The log has a row per month
    with ledger lines before or after the load: their number, how many were
    inserted, updated and removed, and the month's net amount afterwards.

    Marks are stored last: a load that fails leaves them, and the next one takes
    the same changes again with the same result.
    """
    marks = None if restart else published(spark, f"{name}_marks")
    before = None if marks is None else published(spark, f"{name}_lines")
    after = {r.model: r.last_write for r in marks.collect()} if marks is not None else {}
    new_moves, new_lines = _newer(moves, after.get("moves")), _newer(lines, after.get("move_lines"))
    next_marks = materialize(_marks(marks, {"moves": new_moves, "move_lines": new_lines}), "marks")

    entries = latest_versions(new_moves.select("id", "write_date", "number", "move_type", "state", F.trunc("date", "month").alias("month")), ["id"])
    entries = materialize(entries.withColumnRenamed("id", "move_id").drop("write_date"), "changed_entries")
    changed_entries = entries.select("move_id")
    merge_months(spark, f"{name}_entries", "move_id", None if before is None else changed_entries, entries)

    newest = materialize(latest_versions(new_lines, ["id"]), "changed_lines")
    fresh = _typed(newest, accounts, settings)
    if before is not None:
        # Loaded lines of changed entries take on the entry's new state.
        again = before.join(changed_entries, "move_id", "left_semi").join(fresh.select("line_id"), "line_id", "left_anti")
        fresh = fresh.unionByName(again.select(*fresh.columns))
    fresh = materialize(_with_entry(fresh, published(spark, f"{name}_entries")), "fresh_lines")
    touched = merge_months(spark, f"{name}_lines", "line_id", None if before is None else fresh.select("line_id"), fresh)

    columns = ", ".join(LEDGER_COLUMNS)
    publish_query(spark, name, f"SELECT {columns} FROM {table_name(spark, f'{name}_lines')} WHERE posted")
    add_members(spark, fresh.where("posted"), f"{name}_members")
    log = _changes(before, published(spark, f"{name}_lines"), touched)
    path = new_location(spark, f"{name}_log")
    log.write.parquet(path)
    marked = new_location(spark, f"{name}_marks")
    next_marks.write.parquet(marked)
    publish(spark, f"{name}_marks", [marked])
    return publish(spark, f"{name}_log", [path])


def _newer(rows: DataFrame, mark) -> DataFrame:
    return rows if mark is None else rows.where(F.col("write_date") > F.lit(mark))


def _marks(old: DataFrame | None, seen: dict[str, DataFrame]) -> DataFrame:
    """Per source table the newest version seen so far. It never moves back."""
    marks = old
    for model, rows in seen.items():
        mark = rows.agg(F.lit(model).alias("model"), F.max("write_date").alias("last_write"))
        marks = mark if marks is None else marks.unionByName(mark)
    return marks.groupBy("model").agg(F.max("last_write").alias("last_write"))


def _typed(lines: DataFrame, accounts: DataFrame, settings: Settings) -> DataFrame:
    """The columns of a ledger line that don't depend on its entry."""
    codes = accounts.select(F.col("id").alias("account_id"), F.col("code").alias("account_code"))
    typed = lines.withColumnRenamed("id", "line_id").join(codes, "account_id", "left")
    typed = typed.withColumns({"debit": zero_if_null("debit"), "credit": zero_if_null("credit")})
    typed = typed.withColumns({
        "net": (F.col("credit") - F.col("debit")).cast("decimal(18,4)"),
        "is_receivable": F.coalesce(F.col("account_type") == settings.receivable_type, F.lit(False)),
        "month": F.trunc("date", "month"),
    })
    return typed.select("month", *(c for c in LEDGER_COLUMNS if c not in ("number", "move_type", "is_sale")))


def _with_entry(lines: DataFrame, entries: DataFrame) -> DataFrame:
    headed = lines.join(entries.select("move_id", "number", "move_type", "state"), "move_id", "left")
    headed = headed.withColumn("is_sale", F.col("move_type").isin("out_invoice", "out_refund"))
    return headed.select(*LEDGER_COLUMNS, "month", F.coalesce(F.col("state") == "posted", F.lit(False)).alias("posted"))


def add_members(spark: SparkSession, lines: DataFrame, name: str = "dimension_members") -> DataFrame:
    """Add the keys that ledger lines use to the published members of their dimensions: ``dimension`` and ``member``."""
    used = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("member")) for d, c in DIMENSIONS.items()))
    members = lines.select(F.explode(used).alias("m")).select("m.*").where("member is not null")
    known = published(spark, name)
    path = new_location(spark, name)
    (members if known is None else members.unionByName(known)).distinct().write.parquet(path)
    return publish(spark, name, [path])


def _changes(before: DataFrame | None, after: DataFrame, touched: list[str]) -> DataFrame:
    """What a load did to each month. Only touched months are compared line by line."""
    before = after.limit(0) if before is None else before
    totals = after.where("posted").groupBy("month").agg(F.count("*").alias("lines_after"), F.sum("net").alias("net_after"))
    earlier = before.where("posted").groupBy("month").agg(F.count("*").alias("lines_before"))

    def rows(df: DataFrame, side: str) -> DataFrame:
        inside = F.coalesce(F.col("month").cast("string"), F.lit("none")).isin(touched)
        return df.where("posted").where(inside).select("month", "line_id", F.struct(*LEDGER_COLUMNS).alias(side))

    both = rows(before, "old").join(rows(after, "new"), ["month", "line_id"], "full")
    changed = both.groupBy("month").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
        F.count_if(F.col("new").isNull()).alias("removed"),
    )
    counts = ("lines_before", "lines_after", "inserted", "updated", "removed")
    months = earlier.join(totals, "month", "full").join(changed, "month", "left").fillna(0, list(counts))
    return months.select(
        "month", *counts, (F.col("inserted") + F.col("updated") + F.col("removed") > 0).alias("rewritten"),
        F.coalesce("net_after", F.lit(0)).cast("decimal(18,4)").alias("net_after"),
    )
