"""Hand-built cases of the sales and returns reconciliations."""

import datetime as dt
from decimal import Decimal

from folio.operators import reconcile

M1, M2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_returns_sides_causes_and_repeated_export_lines(spark):
    ledger_side = spark.createDataFrame(
        [("INV/1", "HC1", Decimal("-100")), ("INV/4", "HC4", Decimal("-40")), (None, "HC9", Decimal("-5"))],
        "number string, product_code string, total decimal(18,4)",
    )
    external = spark.createDataFrame(
        [
            (1, "INV/1", "hc1", Decimal("1"), Decimal("-100")),
            (1, "INV/1", "HC1", Decimal("1"), Decimal("-100")),  # the same line in two overlapping exports
            (2, "INV/2", "HC2", Decimal("1"), Decimal("-70")),
            (3, "INV/3", "HC3", Decimal("2"), Decimal("-30")),
            (4, "INV/9", "HC9", Decimal("1"), Decimal("-10")),
        ],
        "line_id long, number string, product_code string, quantity decimal(18,4), total decimal(18,4)",
    )
    invoices = spark.createDataFrame([("INV/1", False), ("INV/2", True), ("INV/3", False), ("INV/4", False)], "number string, voided boolean")
    rows = {(r.number, r.product_code): r for r in reconcile.reconcile_returns(ledger_side, external, invoices).collect()}
    assert len(rows) == 6
    assert (rows[("INV/1", "HC1")].side, rows[("INV/1", "HC1")].diff) == ("both", Decimal("0"))
    assert (rows[("INV/2", "HC2")].side, rows[("INV/2", "HC2")].cause) == ("external_only", "voided")
    assert rows[("INV/3", "HC3")].cause == "gap"
    assert rows[("INV/9", "HC9")].cause == "absent"
    assert (rows[("INV/4", "HC4")].side, rows[("INV/4", "HC4")].cause) == ("ledger_only", None)
    assert rows[(None, "HC9")].side == "ledger_only"


def test_sales_months_gap_split_and_category_drill_down(spark):
    net = spark.createDataFrame(
        [
            (M1, "invoice", "Mayorista", Decimal("1000")),
            (M1, "credit_note", "Mayorista", Decimal("-100")),
            (M2, "invoice", "Mayorista", Decimal("500")),
            (M2, "invoice", None, Decimal("500")),
            (None, "invoice", "Mayorista", Decimal("7")),
        ],
        "sale_date date, doc_kind string, partner_type string, net decimal(18,4)",
    )
    gross = spark.createDataFrame(
        [(M1, "MAYORISTA", Decimal("1200")), (M2, "MAYORISTA", Decimal("500")), (M2, "(none)", Decimal("500")), (None, "MAYORISTA", Decimal("7"))],
        "month date, category string, total decimal(18,4)",
    )
    notes = spark.createDataFrame([(M1, "MAYORISTA", Decimal("-300"))], "month date, category string, total decimal(18,4)")
    voided = spark.createDataFrame([(M1, 1, Decimal("200"))], "month date, voided_invoices bigint, voided decimal(18,4)")
    out = reconcile.reconcile_sales(net, gross, notes, voided).collect()
    months = {r.month: r for r in out if r.level == "month"}
    assert set(months) == {M1, M2, None}
    m1 = months[M1]
    assert (m1.external, m1.ledger, m1.diff) == (Decimal("900"), Decimal("900"), Decimal("0"))
    assert (m1.notes_gap, m1.residual_after_notes, m1.residual_after_voids) == (Decimal("-200"), Decimal("200"), Decimal("200"))
    assert months[M2].diff_pct == 0.0 and months[None].diff == Decimal("0")
    assert [r for r in out if r.level == "category"] == []
    out = reconcile.reconcile_sales(net, gross, notes.limit(0), voided).collect()
    cats = sorted((r.month, r.category, r.external, r.ledger) for r in out if r.level == "category")
    assert cats == [(M1, "MAYORISTA", Decimal("1200"), Decimal("900"))]
