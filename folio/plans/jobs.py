"""Batch jobs: build warehouse tables and write them.

Every job writes to a fresh folder under the output root (never over the
table it reads), publishes it under the table's stable name, reads the
written rows back and returns them, so the returned DataFrame has a short
lineage and survives executor loss.
Ledger-grain tables are partitioned by accounting or sale month.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.operators import ledger as ledger_ops, marts, panel, quality, retail
from folio.operators.entities import clean_mapping, trimmed
from folio.operators.marketing import ad_spend_daily, parse_spend
from folio.plans.incremental import add_members, load_changes
from folio.plans.published import publish, published
from folio.plans.storage import materialize, new_location
from folio.plans.warehouse import TABLES, Warehouse
from folio.sources.erp import read_records
from folio.sources.layouts import read_layouts


log = logging.getLogger(__name__)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None, spread_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, publish it as ``name`` and return the rows read back.

    A partitioned table is first range-partitioned on the partition columns
    plus ``spread_by`` (a unique key), so each task writes a contiguous run
    of months instead of a file into every month folder, and a large month
    is still split over several tasks.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(spread_by or []))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by and spark.read.schema(df.schema).parquet(path).isEmpty():
        # Without rows there is no partition either, and no file to tell the columns.
        path = new_location(spark, name)
        spark.createDataFrame([], df.schema).write.parquet(path)
    publish(spark, name, [path])
    return spark.read.parquet(path)


def upsert(target: DataFrame | None, changes: DataFrame, keys: list[str], order: str = "write_date") -> DataFrame:
    """Insert or replace rows by key; among versions of a key the newest ``order`` wins.

    Replay-safe: applying the same changes twice gives the same table.
    """
    if target is None:
        return ledger_ops.latest_versions(changes, keys, order)
    return ledger_ops.latest_versions(target.unionByName(changes), keys, order)


def ledger_batch_load(spark: SparkSession, root: str, previous: DataFrame | None = None,
                      calendar: tuple[dt.date, dt.date] = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))) -> DataFrame:
    """Load posted ledger lines, move the change marks on and add missing dimension members."""
    w = Warehouse.open(spark, root, refresh=True)
    fresh = ledger_ops.ledger_fact(w.ledger)
    table = upsert(previous, fresh, ["line_id"]) if previous is not None else fresh
    if previous is not None:
        # Lines whose entry is no longer posted leave the table.
        table = table.join(fresh.select("line_id"), "line_id", "left_semi")
    seen = [t.agg(F.lit(root).alias("source"), F.lit(m).alias("model"), F.max("write_date").alias("last_write"))
            for m, t in (("move_lines", w.move_lines), ("moves", w.moves))]
    marks, old = seen[0].unionByName(seen[1]), published(spark, "marks")
    marks = marks if old is None else marks.unionByName(old)
    write_table(marks.groupBy("source", "model").agg(F.max("last_write").alias("last_write")), "marks")
    write_table(ledger_ops.heal_dimensions(w.ledger, w.partners, w.products, w.ledger_accounts, *calendar), "dimension_members_to_add")
    add_members(spark, fresh)
    return write_table(table.withColumn("month", F.trunc("date", "month")), "ledger", ["month"], ["line_id"]).drop("month").select(*ledger_ops.LEDGER_COLUMNS)


def ledger_incremental_load(spark: SparkSession, root: str, cutoff: dt.datetime) -> DataFrame:
    """Load the ledger as it had landed before ``cutoff``, then only what changed since, and log the changes per month."""
    w = Warehouse(spark, root)
    early = F.col("write_date") < F.lit(cutoff)
    load_changes(spark, w.moves.filter(early), w.move_lines.filter(early), w.ledger_accounts, restart=True)
    return load_changes(spark, w.moves, w.move_lines, w.ledger_accounts)


def ledger_range_rebuild(spark: SparkSession, root: str, start: dt.date, end: dt.date, current: DataFrame | None = None) -> DataFrame:
    """Replace an inclusive accounting-date range with freshly built rows, in a new location.

    Writing the whole table to a new folder leaves no stale or empty month
    partitions behind, which an in-place partition overwrite would.
    """
    fresh = ledger_ops.ledger_fact(Warehouse.open(spark, root, refresh=True).ledger)
    current = fresh if current is None else current
    rebuilt = ledger_ops.rebuild_range(current, fresh, start, end)
    return write_table(rebuilt.withColumn("month", F.trunc("date", "month")), "ledger_rebuilt", ["month"], ["line_id"]).drop("month").select(*ledger_ops.LEDGER_COLUMNS)


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Set failing line versions aside with reasons and load only the passing ones."""
    w = Warehouse(spark, root)
    flagged = ledger_ops.quarantine_lines(w.move_lines, w.ledger_accounts)
    written = write_table(flagged, "move_lines_checked")
    write_table(written.filter("quarantined"), "move_lines_quarantine")
    write_table(written.filter("NOT quarantined").drop("quarantined", "reasons"), "move_lines_accepted")
    return written.select("id", "write_date", "quarantined", "reasons")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names, spaces to underscores, other characters removed; clashes get _2, _3."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        n = re.sub(r"[^a-z0-9_]", "", c.strip().lower().replace(" ", "_"))
        if n in seen:
            seen[n] += 1
            n = f"{n}_{seen[n]}"
        else:
            seen[n] = 1
        names.append(n)
    return df.toDF(*names)


def budget_load(spark: SparkSession, root: str, previous_columns: list[str] | None = None, dry_run: bool = False) -> DataFrame:
    """Guarded reload: refuse a batch that repeats a natural key or loses a column.

    Returns the repeated keys with their number of copies; when there are
    none (and no column was lost) the batch is typed as text and landed.
    """
    w = Warehouse(spark, root)
    batch = clean_column_names(w.budget_text)
    key = ["date", "customer", "channel", "zone"]
    repeats = batch.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")
    repeats = write_table(repeats, "budget_reload_findings")
    lost = [c for c in (previous_columns or []) if c not in batch.columns]
    if not dry_run and not lost and repeats.isEmpty():
        landed = batch.withColumn("_loaded_at", F.current_timestamp()).withColumn("_source_file", F.lit(f"{root}/budget_text.parquet"))
        write_table(landed, "budget")
    return repeats


def ledger_close(spark: SparkSession, root: str) -> DataFrame:
    """Run the close over all history and write bridges and the closed ledger as new tables.

    An empty bridge is written as an empty table, replacing the previous one.
    """
    c = Warehouse.open(spark, root, refresh=True).close
    write_table(c.credit_bridge, "credit_note_bridge")
    write_table(c.debit_bridge, "debit_note_bridge")
    write_table(c.void_moves, "void_moves")
    out = write_table(c.closed.select("line_id", "move_id", "is_void", "sale_date", F.trunc("date", "month").alias("month")), "closed_ledger", ["month"], ["line_id"])
    return out.select("line_id", "move_id", "is_void", "sale_date")


SALES_FACT_COLUMNS = [
    "line_id", "linked_invoice_id", "move_id", "move_type", "partner_id", "product_id", "company_id", "date", "invoice_date",
    "sale_date", "quantity", "net", "net_with_vat", "receivable", "component_id", "partner_type", "country",
]


def sales_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Close, net, explode and write the exploded sales table, then refresh the sales marts from it."""
    w = Warehouse.open(spark, root, refresh=True)
    write_table(w.close.credit_bridge, "credit_note_bridge")
    write_table(w.close.debit_bridge, "debit_note_bridge")
    fact = write_table(w.sales_fact.select(*SALES_FACT_COLUMNS).withColumn("sale_month", F.trunc("sale_date", "month")), "sales_fact", ["sale_month"], ["line_id", "linked_invoice_id", "component_id"])
    fact = fact.select(*SALES_FACT_COLUMNS)
    write_table(marts.sales_daily(marts.with_headers(fact, w.latest_moves)), "sales_daily")
    write_table(marts.sales_monthly(fact), "sales_monthly")
    write_table(marts.sales_kpis(fact), "sales_kpis")
    return fact


def write_mart(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, name)


def aging_export_by_type(spark: SparkSession, root: str, aged: DataFrame) -> DataFrame:
    """One ';'-separated, decimal-comma CSV folder per customer type."""
    path = new_location(spark, "aging_by_type")
    text = aged.withColumn("balance", F.regexp_replace(F.col("balance").cast("string"), r"\.", ","))
    text.write.partitionBy("partner_type").option("sep", ";").option("header", True).csv(path)
    if spark.read.schema(text.schema).csv(path).isEmpty():
        return aged.select("move_id", "partner_id", "balance", "days_overdue", "bucket", "partner_type").limit(0)
    back = spark.read.option("sep", ";").option("header", True).csv(path)
    return back.select(
        F.col("move_id").cast("bigint"), F.col("partner_id").cast("bigint"),
        F.regexp_replace("balance", ",", ".").cast("decimal(18,4)").alias("balance"),
        F.col("days_overdue").cast("int"), "bucket", F.col("partner_type").cast("string"),
    )



#: Rows that a spreadsheet holds below its header.
SPREADSHEET_ROWS = 1_048_575


def sales_report_build(report: DataFrame, without_recipe: DataFrame) -> DataFrame:
    """Write the sales report as a table and, for spreadsheets, as one file per invoice month.

    Files are ';'-separated with decimal commas, under ``sales_report_files`` in the
    output folder. A month that no spreadsheet could hold continues in further files.
    """
    if not write_table(without_recipe, "sales_report_kits_without_recipe").isEmpty():
        log.warning("the sales report leaves out kits without recipe; they are listed in sales_report_kits_without_recipe")
    written = write_table(report, "sales_report")
    amounts = {c: F.translate(F.col(c).cast("string"), ".", ",") for c in ("quantity", "net")}
    files = written.withColumns(amounts).withColumn("month", F.date_format("invoice_date", "yyyy-MM"))
    (
        files.repartition("month").write.partitionBy("month").option("maxRecordsPerFile", SPREADSHEET_ROWS)
        .options(sep=";", header=True, escape='"').csv(new_location(report.sparkSession, "sales_report_files"))
    )
    return written


def retail_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Harmonize sell-out and stock, report control totals, set aside unparseable rows, write both tables."""
    w = Warehouse.open(spark, root, refresh=True)
    sellout = retail.harmonize_sellout(w.retail_files, w.products, w.kits)
    stock = retail.harmonize_inventory(w.retail_files, w.products)
    write_table(retail.retail_control_totals(w.retail_files), "retail_control_totals")
    bad = sellout.filter(F.col("date").isNull() | F.col("units").isNull())
    write_table(bad, "sellout_rejected")
    write_table(stock, "stock")
    return write_table(sellout, "sellout")


def retail_layouts_load(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read retailers' files in any of their layouts into one table of units per store; unreadable files are listed."""
    sold, unreadable = read_layouts(spark, path, packed)
    if not write_table(unreadable, "retail_files_unreadable").isEmpty():
        log.warning("some retail files have no header that is known; they are listed in retail_files_unreadable")
    return write_table(sold, "sellout_by_store")


def erp_records_load(spark: SparkSession, path: str) -> DataFrame:
    """Decode the ERP's JSON records of entry headers and write the posted ones."""
    return write_table(read_records(spark, path).where("state = 'posted'").drop("state"), "entry_headers")


def mapping_sheets_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean the manual name mappings and replace the table of each sheet.

    The table ``mapping_findings`` lists what a sheet's owner should mend: rows
    without name and names that repeat.
    """
    sheets = Warehouse(spark, root).rule_sheets
    loaded = []
    for sheet, target in (("city_aliases", "city"), ("brand_aliases", "name")):
        rows = kind_of(sheets, sheet).select("id", F.col("alias").alias("name"), F.col(target).alias("target"))
        loaded.append(write_table(clean_mapping(rows), f"mapping_{sheet}").select(F.lit(sheet).alias("sheet"), "*"))
        nameless = rows.where(F.coalesce(trimmed("name"), F.lit("")) == "").agg(F.lit(sheet).alias("sheet"), F.lit(None).cast("string").alias("name"), F.count("*").alias("rows"))
        repeated = loaded[-1].where("repeats > 0").select("sheet", "name", F.col("repeats").alias("rows"))
        loaded[-1] = (loaded[-1], nameless.where("rows > 0").unionByName(repeated))
    write_table(loaded[0][1].unionByName(loaded[1][1]), "mapping_findings")
    return loaded[0][0].unionByName(loaded[1][0])


def ad_spend_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse platform rows, set aside bad arity, keep restated days, write the daily table."""
    w = Warehouse(spark, root)
    parsed = parse_spend(w.ad_spend_text)
    write_table(parsed.filter("NOT arity_ok"), "ad_spend_rejected")
    return write_table(ad_spend_daily(w.ad_spend_text), "ad_spend_daily")


def append_newer_load(spark: SparkSession, root: str, cutoff: dt.datetime) -> DataFrame:
    """Append ledger lines dated after the newest one known at ``cutoff``; loaded lines are never updated."""
    w = Warehouse.open(spark, root, refresh=True)
    target = ledger_ops.ledger_fact(w.landed_before(cutoff).ledger)
    return write_table(ledger_ops.append_newer(target, ledger_ops.ledger_fact(w.ledger)), "ledger_appended")


def kind_of(stacked: DataFrame, kind: str) -> DataFrame:
    """The rows of one kind in a table that stacks several."""
    return stacked.filter(F.col("kind") == kind)


def corrections_load(spark: SparkSession, root: str) -> DataFrame:
    """Apply the manual corrections to each table they name, and write it as ``<table>_corrected``.

    Returns one row per active correction with its status. A table that isn't
    landed, or has no ``id`` to find rows by, gives ``unknown_table``.
    """
    w = Warehouse(spark, root)
    rules = kind_of(w.rule_sheets, "corrections").select(
        "id", "table_name", F.lit("id").alias("key_column"), F.col("key").alias("key_value"), "field", "value", "active"
    )
    named = [r.table_name for r in rules.select("table_name").distinct().collect()]  # tables, not rows
    known = sorted(t for t in named if t in TABLES and "id" in w.table(t).columns)
    report = rules.where("active").where(~F.coalesce(F.col("table_name").isin(known), F.lit(False))).drop("active").withColumn("status", F.lit("unknown_table"))
    for table in known:
        corrected, done = quality.apply_corrections(w.table(table), rules, table, "id")
        write_table(corrected, f"{table}_corrected")
        report = report.unionByName(done)
    return write_table(report, "corrections_report")


def market_panel_load(spark: SparkSession, root: str) -> DataFrame:
    """Type the market panel and write it with its weekly totals.

    A batch that repeats a row is refused: the repeated rows are written for
    whoever sends the file, earlier tables stay, and the result is empty.
    """
    w = Warehouse(spark, root)
    branded = materialize(panel.reclassify_brands(w.market_panel, kind_of(w.rule_sheets, "brand_aliases")), "panel_brands")
    repeated = write_table(panel.repeated_rows(branded), "market_panel_repeats")
    items = panel.panel_items(branded)
    if not repeated.isEmpty():
        log.warning("market panel refused: it repeats rows, listed in market_panel_repeats")
        return items.limit(0)
    loaded = write_table(items, "market_panel_items")
    write_table(panel.panel_weekly(loaded), "panel_weekly")
    return loaded


def marts_refresh(spark: SparkSession, root: str, builders: Mapping[str, Callable[[SparkSession, str], DataFrame]],
                  unlogged: tuple[str, ...] = ()) -> DataFrame:
    """Rebuild and write every mart, in order, and return one log row each.

    ``total`` adds up a mart's first decimal column, to compare refreshes at
    a glance. A mart that fails is logged as such and doesn't stop the rest.
    """
    Warehouse.open(spark, root, refresh=True)
    rows = []
    for name, build in builders.items():
        try:
            written = write_table(build(spark, root), name)
            money = next((f.name for f in written.schema if f.dataType.typeName() == "decimal"), None)
            total = F.sum(F.col(money).cast("decimal(38,4)")) if money else F.lit(None)
            found = written.agg(F.count("*").alias("rows"), total.cast("decimal(38,4)").alias("total")).first()
            entry = (name, found["rows"], found["total"], True)
        except Exception:
            log.exception("mart %s failed", name)
            entry = (name, None, None, False)
        if name not in unlogged:
            rows.append(entry)
    return write_table(spark.createDataFrame(rows, "mart string, rows bigint, total decimal(38,4), ok boolean"), "marts_log")
