"""Document linking: the batch close over the whole ledger.

A credit note can correct an invoice of any earlier month, so linking is a
batch over all history rather than streaming state. Every step is a join or
an aggregate keyed by document; no step pairs all documents of a partner
with each other.

Order matters and follows the close: cancelled notes, reversal flags,
credit-note bridge, debit-note bridge, fingerprints, mirror voids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

SHARE = DecimalType(18, 12)

# A document number is CODE/YYYY/SEQUENCE, e.g. INV/2024/00000123.
REGULAR_NUMBER = r"^[A-Za-z0-9]+/[0-9]{4}/[0-9]+$"
# Zero-width match at every position where such a number could start, so
# every suffix of a longer code is a candidate ("XINV/..." also yields "INV/...").
NUMBER_STARTS = r"(?=([A-Za-z0-9]+/[0-9]{4}/[0-9]+))"


def document_revenue(ledger: DataFrame) -> DataFrame:
    """Revenue (credit - debit of class-4 lines) per entry, with header fields.

    Entries without class-4 lines are absent.
    """
    return (
        ledger.filter(F.col("account_class") == 4)
        .groupBy(
            "move_id", "move_type", "doc_kind", "move_partner_id", "move_invoice_date", "move_ref",
            "move_journal_id", "move_company_id", "reversed_entry_id", "number",
        )
        .agg(F.sum("net").cast("decimal(18,4)").alias("revenue"))
    )


def cancelled_credit_notes(doc_revenue: DataFrame) -> DataFrame:
    """Pair credit notes one-to-one with unreferenced positive debit notes of opposite revenue.

    Each side is numbered by id within (partner, invoice date, revenue); a
    pair needs the same partner, date and number and revenues summing to
    within 1 in absolute value.
    """
    group = ["move_partner_id", "move_invoice_date", "revenue"]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("move_id"))
    debit = (
        doc_revenue.filter(
            (F.col("doc_kind") == "debit_note") & F.col("move_ref").isNull() & (F.col("revenue") > 0)
        )
        .withColumn("rn", rank)
        .select(
            F.col("move_id").alias("debit_note_id"), F.col("move_partner_id").alias("partner_id"),
            F.col("move_invoice_date").alias("invoice_date"), F.col("revenue").alias("d_rev"), "rn",
        )
    )
    credit = (
        doc_revenue.filter(F.col("doc_kind") == "credit_note")
        .withColumn("rn", rank)
        .select(
            F.col("move_id").alias("credit_note_id"), F.col("move_partner_id").alias("partner_id"),
            F.col("move_invoice_date").alias("invoice_date"), F.col("revenue").alias("c_rev"), "rn",
        )
    )
    pairs = credit.join(debit, ["partner_id", "invoice_date", "rn"]).filter(
        F.abs(F.col("d_rev") + F.col("c_rev")) <= 1
    )
    first = Window.partitionBy("credit_note_id").orderBy("debit_note_id")
    return (
        pairs.withColumn("_k", F.row_number().over(first))
        .filter("_k = 1")
        .select("credit_note_id", "debit_note_id")
    )


def reversal_flags(doc_revenue: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Void invoices covered at least 99% by the credit notes pointing at them.

    Flags the invoice, every credit note pointing at a void invoice, and
    every cancelled credit note. One row per sales entry with class-4 lines.
    """
    cancelled_ids = cancelled.select(F.col("credit_note_id").alias("move_id"))
    notes = doc_revenue.filter(F.col("doc_kind") == "credit_note").join(
        cancelled_ids, "move_id", "left_anti"
    )
    coverage = notes.groupBy(F.col("reversed_entry_id").alias("move_id")).agg(
        (-F.sum("revenue")).alias("coverage")
    )
    void_invoices = (
        doc_revenue.filter((F.col("move_type") == "out_invoice") & (F.col("revenue") > 0))
        .join(coverage, "move_id")
        .filter(F.col("coverage") >= F.col("revenue") * F.lit(0.99).cast("decimal(3,2)"))
        .select("move_id", F.lit(True).alias("_void_invoice"))
    )
    void_targets = void_invoices.select(
        F.col("move_id").alias("reversed_entry_id"), F.lit(True).alias("_points_at_void")
    )
    sales = doc_revenue.filter(F.col("move_type").isin("out_invoice", "out_refund"))
    return (
        sales.join(void_invoices, "move_id", "left")
        .join(void_targets, "reversed_entry_id", "left")
        .join(cancelled_ids.withColumn("_cancelled", F.lit(True)), "move_id", "left")
        .select(
            "move_id",
            (
                F.coalesce(F.col("_void_invoice"), F.lit(False))
                | ((F.col("doc_kind") == "credit_note") & F.coalesce(F.col("_points_at_void"), F.lit(False)))
                | F.coalesce(F.col("_cancelled"), F.lit(False))
            ).alias("is_void"),
        )
    )


def _valid_targets(posted: DataFrame) -> DataFrame:
    """Posted invoices (not debit notes) with an invoice date."""
    return posted.filter((F.col("doc_kind") == "invoice") & F.col("invoice_date").isNotNull()).select(
        F.col("id").alias("invoice_id"), "number", "partner_id", F.col("invoice_date").alias("sale_date")
    )


def _reference_candidates(notes: DataFrame) -> DataFrame:
    """(note, partner, candidate number) for every number-shaped substring of the reference.

    A regular number CODE/YYYY/SEQ occurs in a text exactly when some
    maximal match there ends with its code and starts its digits with SEQ,
    so the candidates are every code suffix times every digit prefix. The
    count is linear in the reference length, never in the partner's invoices.
    """
    starts = F.expr(f"regexp_extract_all(ref, '{NUMBER_STARTS}', 1)")
    head = F.regexp_extract(F.col("s"), r"^([A-Za-z0-9]+/[0-9]{4}/)", 1)
    digits = F.expr("substring(s, length(regexp_extract(s, '^([A-Za-z0-9]+/[0-9]{4}/)', 1)) + 1)")
    return (
        notes.select("note_id", "partner_id", F.explode(starts).alias("s"))
        .select(
            "note_id", "partner_id",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.length(digits)), lambda j: F.concat(head, F.substring(digits, 1, j)))
            ).alias("number"),
        )
        .distinct()
    )


def _substrings_of_lengths(notes: DataFrame, numbers: DataFrame) -> DataFrame:
    """(note, partner, substring) for every substring of the reference whose length some number has.

    Numbers of any shape are found by an equi-join on (partner, text), never
    by pairing a note with each of its partner's invoices: the candidates per
    note are the reference length times the number of distinct number
    lengths, a one-row aggregate bounded by the longest document number.
    """
    lengths = numbers.agg(F.collect_set(F.length("number")).alias("_lens"))
    return (
        notes.crossJoin(F.broadcast(lengths))
        .select("note_id", "partner_id", "ref", F.explode("_lens").alias("_len"))
        .filter(F.col("_len") <= F.length("ref"))
        .select(
            "note_id", "partner_id",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.length("ref") - F.col("_len") + 1),
                    lambda i: F.substring(F.col("ref"), i, F.col("_len")),
                )
            ).alias("number"),
        )
        .distinct()
    )


def credit_note_bridge(posted: DataFrame, ledger: DataFrame, reconciliations: DataFrame) -> DataFrame:
    """Link each credit note to the invoices it returns; shares per note sum to 1.

    Tiers, first that yields a valid target wins: the explicit reversal id,
    exactly one same-partner invoice whose number occurs in the reference,
    then receivable reconciliations shared by amount.
    """
    targets = _valid_targets(posted)
    notes = posted.filter(F.col("doc_kind") == "credit_note").select(
        F.col("id").alias("note_id"), "reversed_entry_id", "ref", "partner_id"
    )

    by_reversal = notes.join(
        targets.select("invoice_id", "sale_date"), notes.reversed_entry_id == targets.invoice_id
    ).select("note_id", "invoice_id", F.lit(1).cast(SHARE).alias("share"), "sale_date", F.lit("reversal").alias("method"))

    rest = notes.join(by_reversal.select("note_id"), "note_id", "left_anti")
    with_ref = rest.filter(F.col("ref").isNotNull() & F.col("partner_id").isNotNull())
    regular = targets.filter(F.col("number").rlike(REGULAR_NUMBER))
    irregular = targets.filter(F.col("number").isNotNull() & ~F.col("number").rlike(REGULAR_NUMBER))
    hits = (
        _reference_candidates(with_ref)
        .join(regular, ["partner_id", "number"])
        .select("note_id", "invoice_id", "sale_date")
        .unionByName(
            _substrings_of_lengths(with_ref, irregular)
            .join(irregular, ["partner_id", "number"])
            .select("note_id", "invoice_id", "sale_date")
        )
        .distinct()
    )
    single = (
        hits.groupBy("note_id")
        .agg(F.count("*").alias("n"), F.first("invoice_id").alias("invoice_id"), F.first("sale_date").alias("sale_date"))
        .filter("n = 1")
    )
    by_reference = single.select(
        "note_id", "invoice_id", F.lit(1).cast(SHARE).alias("share"), "sale_date", F.lit("reference").alias("method")
    )

    rest = rest.join(by_reference.select("note_id"), "note_id", "left_anti")
    receivable = ledger.filter(F.col("is_receivable")).select("line_id", "move_id")
    credit_lines = receivable.join(rest.select(F.col("note_id").alias("move_id")), "move_id").select(
        F.col("line_id").alias("credit_line_id"), F.col("move_id").alias("note_id")
    )
    debit_lines = receivable.join(
        targets.select(F.col("invoice_id").alias("move_id")), "move_id"
    ).select(F.col("line_id").alias("debit_line_id"), F.col("move_id").alias("invoice_id"))
    amounts = (
        reconciliations.join(credit_lines, "credit_line_id")
        .join(debit_lines, "debit_line_id")
        .groupBy("note_id", "invoice_id")
        .agg(F.sum("amount").cast("decimal(24,4)").alias("amount"))
    )
    total = F.sum("amount").over(Window.partitionBy("note_id")).cast("decimal(24,4)")
    by_reconciliation = (
        amounts.withColumn("total", total)
        .filter(F.col("total") > 0)
        .join(targets.select("invoice_id", "sale_date"), "invoice_id")
        .select(
            "note_id", "invoice_id", (F.col("amount") / F.col("total")).cast(SHARE).alias("share"),
            "sale_date", F.lit("reconciliation").alias("method"),
        )
    )
    return by_reversal.unionByName(by_reference).unionByName(by_reconciliation)


def debit_note_bridge(posted: DataFrame, all_moves: DataFrame, credit_bridge: DataFrame) -> DataFrame:
    """Link each debit note to the credit note its reference cites, and on to that note's main invoice.

    The cited text is the reference before its first comma. The main
    invoice is the bridged invoice with the largest share (lowest id on
    ties), else the note's reversal id.
    """
    debit_notes = posted.filter(F.col("doc_kind") == "debit_note").select(
        F.col("id").alias("debit_note_id"),
        F.trim(F.split_part(F.col("ref"), F.lit(","), F.lit(1))).alias("cited"),
        "partner_id", "company_id",
    )
    credit_notes = posted.filter(F.col("doc_kind") == "credit_note").select(
        F.col("id").alias("note_id"), F.col("number").alias("cited"), "partner_id", "company_id",
        "reversed_entry_id",
    )
    linked = debit_notes.join(credit_notes, ["cited", "partner_id", "company_id"])
    linked = (
        linked.withColumn("_k", F.row_number().over(Window.partitionBy("debit_note_id").orderBy("note_id")))
        .filter("_k = 1")
        .drop("_k")
    )
    main = credit_bridge.groupBy("note_id").agg(
        F.max_by(
            F.struct("invoice_id", "sale_date"), F.struct(F.col("share"), -F.col("invoice_id"))
        ).alias("main")
    )
    reversed_dates = all_moves.select(
        F.col("id").alias("reversed_entry_id"), F.col("invoice_date").alias("reversed_date")
    )
    has_main = F.col("main").isNotNull()
    return (
        linked.join(main, "note_id", "left")
        .join(reversed_dates, "reversed_entry_id", "left")
        .select(
            "debit_note_id",
            "note_id",
            F.when(has_main, F.col("main.invoice_id")).otherwise(F.col("reversed_entry_id")).alias("invoice_id"),
            F.when(has_main, F.col("main.sale_date"))
            .when(F.col("reversed_entry_id").isNotNull(), F.col("reversed_date"))
            .alias("sale_date"),
            F.when(has_main, F.lit("bridge"))
            .when(F.col("reversed_entry_id").isNotNull(), F.lit("reversal"))
            .alias("method"),
        )
    )


def document_fingerprints(ledger: DataFrame, doc_revenue: DataFrame) -> DataFrame:
    """Per sales entry: revenue and 'product:qty' items sorted by product, joined by ';'."""
    sales = doc_revenue.filter(F.col("move_type").isin("out_invoice", "out_refund")).select("move_id", "revenue")
    per_product = (
        ledger.filter((F.col("account_class") == 4) & F.col("is_sale") & F.col("product_id").isNotNull())
        .groupBy("move_id", "product_id")
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("q"))
        .select(
            "move_id",
            F.struct(
                "product_id",
                F.concat(F.col("product_id").cast("string"), F.lit(":"), F.abs("q").cast("decimal(38,3)").cast("string")).alias("item"),
            ).alias("item"),
        )
    )
    prints = per_product.groupBy("move_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("item")), lambda x: x["item"]), ";").alias("fingerprint")
    )
    return sales.join(prints, "move_id", "left").select(
        "move_id", "revenue", F.coalesce(F.col("fingerprint"), F.lit("")).alias("fingerprint")
    )


def mirror_reversals(credit_bridge: DataFrame, fingerprints: DataFrame, flags: DataFrame) -> DataFrame:
    """Void set after mirror matching: reversal voids plus mirrored (note, invoice) pairs."""
    note_fp = fingerprints.select(F.col("move_id").alias("note_id"), F.col("revenue").alias("n_rev"), F.col("fingerprint").alias("n_fp"))
    inv_fp = fingerprints.select(F.col("move_id").alias("invoice_id"), F.col("revenue").alias("i_rev"), F.col("fingerprint").alias("i_fp"))
    covered = -F.col("n_rev")
    pairs = (
        credit_bridge.filter(F.col("share") > F.lit(0.999).cast("decimal(4,3)"))
        .join(note_fp, "note_id")
        .join(inv_fp, "invoice_id")
        .filter(
            (F.col("i_rev") > 0)
            & (covered >= F.col("i_rev") * F.lit(0.99).cast("decimal(3,2)"))
            & (covered <= F.col("i_rev") * F.lit(1.01).cast("decimal(3,2)"))
            & (F.col("n_fp") == F.col("i_fp"))
        )
    )
    return (
        flags.filter("is_void").select("move_id")
        .unionByName(pairs.select(F.col("note_id").alias("move_id")))
        .unionByName(pairs.select(F.col("invoice_id").alias("move_id")))
        .distinct()
    )


def close_ledger(
    ledger: DataFrame, void_moves: DataFrame, credit_bridge: DataFrame, debit_bridge: DataFrame
) -> DataFrame:
    """Ledger lines with ``is_void`` and ``sale_date``.

    sale_date: the debit bridge's date, else the single invoice a credit
    note is linked to, else the line's own invoice date.
    """
    single = (
        credit_bridge.groupBy(F.col("note_id").alias("move_id"))
        .agg(F.count("*").alias("_links"), F.first("sale_date").alias("_credit_date"))
        .filter("_links = 1")
        .drop("_links")
    )
    debit = debit_bridge.select(F.col("debit_note_id").alias("move_id"), F.col("sale_date").alias("_debit_date"))
    void = void_moves.select("move_id", F.lit(True).alias("_void"))
    return (
        ledger.join(void, "move_id", "left")
        .join(debit, "move_id", "left")
        .join(single, "move_id", "left")
        .withColumn("is_void", F.coalesce(F.col("_void"), F.lit(False)))
        .withColumn("sale_date", F.coalesce("_debit_date", "_credit_date", "invoice_date"))
        .drop("_void", "_debit_date", "_credit_date")
    )


@dataclass(frozen=True)
class Close:
    """Every intermediate of the close, so callers and tests can read any step."""

    doc_revenue: DataFrame
    cancelled: DataFrame
    flags: DataFrame
    credit_bridge: DataFrame
    debit_bridge: DataFrame
    fingerprints: DataFrame
    void_moves: DataFrame
    closed: DataFrame


def run_close(ledger: DataFrame, posted: DataFrame, all_moves: DataFrame, reconciliations: DataFrame) -> Close:
    doc_rev = document_revenue(ledger)
    cancelled = cancelled_credit_notes(doc_rev)
    flags = reversal_flags(doc_rev, cancelled)
    cbridge = credit_note_bridge(posted, ledger, reconciliations)
    dbridge = debit_note_bridge(posted, all_moves, cbridge)
    prints = document_fingerprints(ledger, doc_rev)
    void = mirror_reversals(cbridge, prints, flags)
    closed = close_ledger(ledger, void, cbridge, dbridge)
    return Close(doc_rev, cancelled, flags, cbridge, dbridge, prints, void, closed)


# Reference SQL (DuckDB) for the tests. It states the close independently:
# the reference tier is a plain containment join here.
def _close_sql(tail: str) -> str:
    from folio.operators.ledger import LEDGER_CTE

    return LEDGER_CTE + CLOSE_CTES + tail


CLOSE_CTES = """
, docs AS (
  SELECT move_id, any_value(move_type) AS move_type, any_value(doc_kind) AS doc_kind,
         any_value(move_partner_id) AS partner_id, any_value(move_invoice_date) AS invoice_date,
         any_value(move_ref) AS ref, any_value(reversed_entry_id) AS reversed_entry_id, sum(net) AS revenue
  FROM ledger WHERE cls = 4 GROUP BY move_id),
cancelled AS (
  SELECT c.move_id AS credit_note_id, min(d.move_id) AS debit_note_id
  FROM (SELECT *, row_number() OVER (PARTITION BY partner_id, invoice_date, revenue ORDER BY move_id) AS rn
        FROM docs WHERE doc_kind = 'credit_note') c
  JOIN (SELECT *, row_number() OVER (PARTITION BY partner_id, invoice_date, revenue ORDER BY move_id) AS rn
        FROM docs WHERE doc_kind = 'debit_note' AND ref IS NULL AND revenue > 0) d
    ON c.partner_id = d.partner_id AND c.invoice_date = d.invoice_date AND c.rn = d.rn AND abs(d.revenue + c.revenue) <= 1
  GROUP BY c.move_id),
cov AS (
  SELECT reversed_entry_id AS move_id, -sum(revenue) AS coverage FROM docs
  WHERE doc_kind = 'credit_note' AND move_id NOT IN (SELECT credit_note_id FROM cancelled) GROUP BY 1),
void_inv AS (
  SELECT d.move_id FROM docs d JOIN cov USING (move_id)
  WHERE d.move_type = 'out_invoice' AND d.revenue > 0 AND cov.coverage >= 0.99 * d.revenue),
flags AS (
  SELECT move_id,
         coalesce(move_id IN (SELECT move_id FROM void_inv), false)
         OR (doc_kind = 'credit_note' AND coalesce(reversed_entry_id IN (SELECT move_id FROM void_inv), false))
         OR coalesce(move_id IN (SELECT credit_note_id FROM cancelled), false) AS is_void
  FROM docs WHERE move_type IN ('out_invoice', 'out_refund')),
pm AS (
  SELECT *, CASE WHEN move_type = 'out_invoice' AND journal_id IN (14, 15) THEN 'debit_note'
                 WHEN move_type = 'out_invoice' THEN 'invoice'
                 WHEN move_type = 'out_refund' THEN 'credit_note' END AS doc_kind
  FROM m WHERE state = 'posted'),
targets AS (SELECT id AS invoice_id, number, partner_id, invoice_date AS sale_date FROM pm WHERE doc_kind = 'invoice' AND invoice_date IS NOT NULL),
notes AS (SELECT id AS note_id, reversed_entry_id, ref, partner_id FROM pm WHERE doc_kind = 'credit_note'),
t1 AS (
  SELECT n.note_id, t.invoice_id, 1.0::DOUBLE AS share, t.sale_date, 'reversal' AS method
  FROM notes n JOIN targets t ON t.invoice_id = n.reversed_entry_id),
r2 AS (
  SELECT DISTINCT n.note_id, t.invoice_id, t.sale_date FROM notes n
  JOIN targets t ON t.partner_id = n.partner_id AND contains(n.ref, t.number)
  WHERE n.note_id NOT IN (SELECT note_id FROM t1)),
t2 AS (
  SELECT note_id, any_value(invoice_id) AS invoice_id, 1.0::DOUBLE AS share, any_value(sale_date) AS sale_date, 'reference' AS method
  FROM r2 GROUP BY note_id HAVING count(*) = 1),
recv AS (SELECT line_id, move_id FROM ledger WHERE is_receivable),
amt AS (
  SELECT cl.move_id AS note_id, dl.move_id AS invoice_id, sum(r.amount) AS amount
  FROM reconciliations r JOIN recv cl ON cl.line_id = r.credit_line_id JOIN recv dl ON dl.line_id = r.debit_line_id
  WHERE cl.move_id IN (SELECT note_id FROM notes) AND cl.move_id NOT IN (SELECT note_id FROM t1)
    AND cl.move_id NOT IN (SELECT note_id FROM t2) AND dl.move_id IN (SELECT invoice_id FROM targets)
  GROUP BY ALL),
t3 AS (
  SELECT a.note_id, a.invoice_id, (a.amount / sum(a.amount) OVER (PARTITION BY a.note_id))::DOUBLE AS share, t.sale_date,
         'reconciliation' AS method
  FROM amt a JOIN targets t USING (invoice_id)
  QUALIFY sum(a.amount) OVER (PARTITION BY a.note_id) > 0),
bridge AS (SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3),
dn AS (SELECT id AS debit_note_id, trim(split_part(ref, ',', 1)) AS cited, partner_id, company_id FROM pm WHERE doc_kind = 'debit_note'),
cn AS (SELECT id AS note_id, number AS cited, partner_id, company_id, reversed_entry_id FROM pm WHERE doc_kind = 'credit_note'),
linked AS (SELECT dn.debit_note_id, min(cn.note_id) AS note_id FROM dn JOIN cn USING (cited, partner_id, company_id) GROUP BY 1),
main AS (
  SELECT note_id, invoice_id, sale_date FROM (
    SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY share DESC, invoice_id) AS rn FROM bridge) WHERE rn = 1),
dbridge AS (
  SELECT l.debit_note_id, l.note_id, coalesce(mn.invoice_id, cn.reversed_entry_id) AS invoice_id,
         CASE WHEN mn.note_id IS NOT NULL THEN mn.sale_date WHEN cn.reversed_entry_id IS NOT NULL THEN rm.invoice_date END AS sale_date,
         CASE WHEN mn.note_id IS NOT NULL THEN 'bridge' WHEN cn.reversed_entry_id IS NOT NULL THEN 'reversal' END AS method
  FROM linked l JOIN cn ON cn.note_id = l.note_id LEFT JOIN main mn ON mn.note_id = l.note_id
  LEFT JOIN m rm ON rm.id = cn.reversed_entry_id),
fp_items AS (
  SELECT move_id, product_id, abs(sum(coalesce(quantity, 0))) AS q FROM ledger
  WHERE cls = 4 AND is_sale AND product_id IS NOT NULL GROUP BY ALL),
fps AS (
  SELECT move_id, string_agg(product_id::VARCHAR || ':' || round(q, 3)::DECIMAL(38, 3)::VARCHAR, ';' ORDER BY product_id) AS fingerprint
  FROM fp_items GROUP BY move_id),
prints AS (
  SELECT d.move_id, d.revenue, coalesce(f.fingerprint, '') AS fingerprint
  FROM docs d LEFT JOIN fps f USING (move_id) WHERE d.move_type IN ('out_invoice', 'out_refund')),
pairs AS (
  SELECT b.note_id, b.invoice_id FROM bridge b JOIN prints n ON n.move_id = b.note_id JOIN prints i ON i.move_id = b.invoice_id
  WHERE b.share > 0.999 AND i.revenue > 0 AND -n.revenue BETWEEN 0.99 * i.revenue AND 1.01 * i.revenue AND n.fingerprint = i.fingerprint),
void AS (SELECT move_id FROM flags WHERE is_void UNION SELECT note_id FROM pairs UNION SELECT invoice_id FROM pairs),
single AS (SELECT note_id AS move_id, any_value(sale_date) AS sd FROM bridge GROUP BY note_id HAVING count(*) = 1),
closed AS (
  SELECT l.*, coalesce(l.move_id IN (SELECT move_id FROM void), false) AS is_void,
         coalesce(db.sale_date, s.sd, l.invoice_date) AS sale_date
  FROM ledger l LEFT JOIN dbridge db ON db.debit_note_id = l.move_id LEFT JOIN single s ON s.move_id = l.move_id)
"""

CANCELLED_CREDIT_NOTES_SQL = _close_sql("SELECT credit_note_id, debit_note_id FROM cancelled")
REVERSAL_FLAGS_SQL = _close_sql("SELECT move_id, is_void FROM flags")
CREDIT_NOTE_BRIDGE_SQL = _close_sql("SELECT note_id, invoice_id, share, sale_date, method FROM bridge")
DEBIT_NOTE_BRIDGE_SQL = _close_sql("SELECT debit_note_id, note_id, invoice_id, sale_date, method FROM dbridge")
DOCUMENT_FINGERPRINTS_SQL = _close_sql("SELECT move_id, revenue, fingerprint FROM prints")
MIRROR_REVERSALS_SQL = _close_sql("SELECT move_id FROM void")
LEDGER_CLOSE_SQL = _close_sql("SELECT line_id, move_id, is_void, sale_date FROM closed")
