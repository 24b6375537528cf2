"""Differential checks of net sales against an outside account of the same sales.

The outside side is whatever another process exported: a gross invoice file
plus a credit-note file, or a file of returned lines per invoice and product.
``older_sales_export`` and ``older_returns_export`` rebuild the exports of the
older reference-text process from the ledger, so the two pipelines can be
compared over the same history. Every step is an aggregate keyed by month,
category or (invoice, product) followed by a full outer join of two such
aggregates, so nothing grows with the number of documents of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from folio.functions.columns import month_start, starts_with_any
from folio.settings import DEFAULT, Settings

MONEY = "decimal(18,4)"
NONE = "(none)"


def _zero():
    return F.lit(0).cast(MONEY)


def _category(c: str = "partner_type"):
    return F.coalesce(F.upper(F.trim(F.col(c))), F.lit(NONE))


def _commercial_class4(ledger: DataFrame, products: DataFrame, settings: Settings) -> DataFrame:
    codes = products.select(F.col("id").alias("product_id"), F.col("code").alias("product_code"))
    return (
        ledger.filter((F.col("account_class") == 4) & F.col("is_sale"))
        .join(codes, "product_id", "left")
        .filter(starts_with_any("product_code", settings.commercial_prefixes))
    )


def full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join where NULL keys match each other, so an undated month stays one row."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full")
    rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys], *rest)


def cited_invoice_number() -> F.Column:
    """The invoice number a credit note's reference names after its first ':' (NULL without one)."""
    ref = F.col("move_ref")
    return F.when(F.instr(ref, ":") > 0, F.nullif(F.trim(F.expr("substring(move_ref, instr(move_ref, ':') + 1)")), F.lit("")))


def older_sales_export(ledger: DataFrame, products: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The older process's two files: gross invoice lines, and credit-note lines dated to the invoice they cite.

    Gross lines are every invoice's commercial revenue lines, voided or not,
    by invoice month. A credit-note line counts in the month of the invoice
    its reference names after ':'; when that number is unknown, in its own
    invoice month. Both carry the header's customer type as category.
    """
    lines = _commercial_class4(ledger, products, settings)
    gross = lines.filter(F.col("doc_kind") == "invoice").select(
        month_start("invoice_date").alias("month"), _category().alias("category"), "number", "product_code",
        F.col("net").alias("total"),
    )
    invoice_months = (
        ledger.filter(F.col("doc_kind") == "invoice")
        .groupBy(F.col("number").alias("cited"))
        .agg(F.min(month_start("move_invoice_date")).alias("cited_month"))
    )
    notes = (
        lines.filter(F.col("doc_kind") == "credit_note")
        .withColumn("cited", cited_invoice_number())
        .join(invoice_months, "cited", "left")
        .select(
            F.coalesce("cited_month", month_start("invoice_date")).alias("month"), _category().alias("category"),
            F.col("cited").alias("number"), "product_code", F.col("net").alias("total"),
        )
    )
    return gross, notes


def older_returns_export(ledger: DataFrame, products: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Returned lines as the older process exports them: cited invoice number, product, quantity and total.

    Only credit-note lines whose reference names an invoice after ':' are
    exported; the total is the line's (negative) revenue.
    """
    lines = _commercial_class4(ledger, products, settings)
    return (
        lines.filter(F.col("doc_kind") == "credit_note")
        .withColumn("number", cited_invoice_number())
        .filter(F.col("number").isNotNull())
        .select("line_id", "number", "product_code", F.col("quantity").cast(MONEY).alias("quantity"), F.col("net").cast(MONEY).alias("total"))
    )


def void_revenue(closed: DataFrame, products: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Commercial revenue of voided invoices per invoice month: what the ledger leaves out whole."""
    lines = _commercial_class4(closed, products, settings)
    return (
        lines.filter((F.col("doc_kind") == "invoice") & F.col("is_void"))
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(F.countDistinct("move_id").alias("voided_invoices"), F.sum("net").cast(MONEY).alias("voided"))
    )


def reconcile_sales(
    net_sales: DataFrame,
    external: DataFrame,
    external_notes: DataFrame,
    voided: DataFrame,
    tolerance_pct: float = 2.0,
) -> DataFrame:
    """Monthly net sales against an outside export, with a category drill-down and the gap split.

    ``net_sales`` needs sale_date, doc_kind, partner_type and net; the two
    outside frames month, category and total; ``voided`` month and voided.
    Month rows: outside gross, notes and net, ledger gross and net, the
    difference and its percent of the outside net (NULL when that is 0),
    the notes gap (outside notes minus ledger notes) and what it leaves
    unexplained, and the voided revenue the ledger leaves out whole (the
    outside counts it) and what that leaves unexplained. Category rows follow for
    months whose difference is beyond ``tolerance_pct`` percent.
    """
    ledger = net_sales.select(
        month_start("sale_date").alias("month"), _category().alias("category"),
        (F.col("doc_kind") == "invoice").alias("_gross"), F.col("net").alias("total"),
    )
    ext = external.select("month", "category", F.col("total"), F.lit(True).alias("_gross")).unionByName(
        external_notes.select("month", "category", F.col("total"), F.lit(False).alias("_gross"))
    )

    def sums(df: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.coalesce(F.sum(F.when(F.col("_gross"), F.col("total"))), _zero()).cast(MONEY).alias(f"{prefix}_gross"),
            F.coalesce(F.sum(F.when(~F.col("_gross"), F.col("total"))), _zero()).cast(MONEY).alias(f"{prefix}_notes"),
        )

    monthly = (
        full_join(sums(ext, "external", ["month"]), sums(ledger, "ledger", ["month"]), ["month"])
        .join(voided.select(F.col("month").alias("_vm"), "voided"), F.col("month").eqNullSafe(F.col("_vm")), "left")
    )
    g = {c: F.coalesce(F.col(c), _zero()) for c in ("external_gross", "external_notes", "ledger_gross", "ledger_notes", "voided")}
    ext_net = g["external_gross"] + g["external_notes"]
    led_net = g["ledger_gross"] + g["ledger_notes"]
    diff = led_net - ext_net
    notes_gap = g["external_notes"] - g["ledger_notes"]
    pct = F.when(ext_net != 0, F.round(diff.cast("double") / ext_net.cast("double") * 100.0, 1))
    months = monthly.select(
        F.lit("month").alias("level"), "month", F.lit(None).cast("string").alias("category"),
        g["external_gross"].alias("external_gross"), g["external_notes"].alias("external_notes"),
        ext_net.cast(MONEY).alias("external"), g["ledger_gross"].alias("ledger_gross"), g["ledger_notes"].alias("ledger_notes"),
        led_net.cast(MONEY).alias("ledger"), diff.cast(MONEY).alias("diff"), pct.alias("diff_pct"),
        notes_gap.cast(MONEY).alias("notes_gap"), (diff - notes_gap).cast(MONEY).alias("residual_after_notes"),
        g["voided"].alias("voided"), (diff + g["voided"]).cast(MONEY).alias("residual_after_voids"),
    )
    off = months.filter(F.abs(F.col("diff_pct")) > tolerance_pct).select(F.col("month").alias("_om"))
    in_off = F.col("month").eqNullSafe(F.col("_om"))
    cat_ext = ext.join(off, in_off, "left_semi").groupBy("month", "category").agg(F.sum("total").cast(MONEY).alias("external"))
    cat_led = ledger.join(off, in_off, "left_semi").groupBy("month", "category").agg(F.sum("total").cast(MONEY).alias("ledger"))
    cats = full_join(cat_ext, cat_led, ["month", "category"])
    e = F.coalesce("external", _zero())
    led = F.coalesce("ledger", _zero())
    null = F.lit(None).cast(MONEY)
    categories = cats.select(
        F.lit("category").alias("level"), "month", "category", null.alias("external_gross"), null.alias("external_notes"),
        e.alias("external"), null.alias("ledger_gross"), null.alias("ledger_notes"), led.alias("ledger"),
        (led - e).cast(MONEY).alias("diff"),
        F.when(e != 0, F.round((led - e).cast("double") / e.cast("double") * 100.0, 1)).alias("diff_pct"),
        null.alias("notes_gap"), null.alias("residual_after_notes"), null.alias("voided"), null.alias("residual_after_voids"),
    )
    return months.unionByName(categories)


def ledger_returns(net_sales: DataFrame, moves: DataFrame, products: DataFrame) -> DataFrame:
    """Bridged credit-note value per original invoice number and product code (net x share, as net sales holds it)."""
    numbers = moves.select(F.col("id").alias("linked_invoice_id"), F.trim("number").alias("number"))
    codes = products.select(F.col("id").alias("product_id"), F.col("code").alias("product_code"))
    return (
        net_sales.filter(F.col("move_type") == "out_refund")
        .join(numbers, "linked_invoice_id", "left")
        .join(codes, "product_id", "left")
        .groupBy("number", "product_code")
        .agg(F.sum("net").cast(MONEY).alias("total"))
    )


def invoice_states(closed: DataFrame) -> DataFrame:
    """Per invoice number: whether all its revenue lines are void."""
    return (
        closed.filter((F.col("account_class") == 4) & (F.col("doc_kind") == "invoice"))
        .groupBy(F.trim("number").alias("number"))
        .agg(F.bool_and("is_void").alias("voided"))
    )


def reconcile_returns(ledger_side: DataFrame, external: DataFrame, invoices: DataFrame) -> DataFrame:
    """Returns per (invoice number, product code): in both, outside only or ledger only.

    Overlapping exports repeat lines, so a ``line_id`` counts once; equal
    lines of one document all count. An outside-only row is
    explained as ``voided`` when the ledger voids that invoice whole (it
    leaves the sale out instead of subtracting a note), ``absent`` when the
    ledger has no such invoice, else ``gap``.
    """
    ext = (
        external.dropDuplicates(["line_id"]).select(F.trim("number").alias("number"), F.upper(F.trim("product_code")).alias("product_code"), "total")
        .groupBy("number", "product_code")
        .agg(F.sum("total").cast(MONEY).alias("external_total"))
    )
    led = ledger_side.select("number", F.upper(F.trim("product_code")).alias("product_code"), F.col("total").alias("ledger_total"))
    both = full_join(ext.withColumn("_e", F.lit(True)), led.withColumn("_l", F.lit(True)), ["number", "product_code"])
    side = F.when(F.col("_e").isNotNull() & F.col("_l").isNotNull(), "both").when(F.col("_e").isNotNull(), "external_only").otherwise("ledger_only")
    cause = (
        F.when(side != "external_only", F.lit(None).cast("string"))
        .when(F.col("voided"), "voided")
        .when(F.col("voided").isNull(), "absent")
        .otherwise("gap")
    )
    e = F.coalesce("external_total", _zero())
    ledger_total = F.coalesce("ledger_total", _zero())
    return both.join(invoices, "number", "left").select(
        "number", "product_code", e.alias("external_total"), ledger_total.alias("ledger_total"),
        (ledger_total - e).cast(MONEY).alias("diff"), side.alias("side"), cause.alias("cause"),
    )
