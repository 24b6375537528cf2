"""Cohorts, shared baskets, payment times and the analysts' sales report on rows made up for these tests."""

import datetime as dt
from decimal import Decimal

from folio.operators import marts, sales
from folio.plans import jobs


def day(month, number=1, year=2025):
    return dt.date(year, month, number)


def test_cohorts_count_new_and_returning_customers(spark):
    rows = [
        (1, day(1, 5), Decimal(10)), (1, day(1, 9), Decimal(5)), (1, day(3), Decimal(7)), (2, day(1, 31), Decimal(1)), (3, day(1), Decimal(2)),
        (4, day(3, 31), Decimal(-4)), (None, day(1), Decimal(100)), (5, None, Decimal(100)), (1, day(1, 1, 2026), Decimal(3)),
    ]
    sold = spark.createDataFrame(rows, "partner_id bigint, sale_date date, net decimal(18,4)")
    got = [tuple(r) for r in marts.customer_cohorts(sold).orderBy("cohort", "month").collect()]
    assert got == [
        (day(1), day(1), 0, 3, 3, Decimal("100.0"), Decimal(18)),
        (day(1), day(3), 2, 1, 3, Decimal("33.3"), Decimal(7)),
        (day(1), day(1, 1, 2026), 12, 1, 3, Decimal("33.3"), Decimal(3)),
        (day(3), day(3), 0, 1, 1, Decimal("100.0"), Decimal(-4)),
    ]


def test_products_bought_together_equal_counting_every_pair(spark):
    baskets = {1: [3, 1, 1, 2], 2: [1, 2], 3: [2, 1], 4: [3], 5: [4, 1], 6: []}
    rows = [(move, "invoice", product, Decimal(1)) for move, products in baskets.items() for product in products]
    rows += [(5, "invoice", 3, Decimal(0)), (7, "debit_note", 1, Decimal(1)), (7, "debit_note", 4, Decimal(1)), (4, "invoice", None, Decimal(1))]
    sold = spark.createDataFrame(rows, "move_id bigint, doc_kind string, product_id bigint, quantity decimal(18,4)")
    sets = [set(b) for b in baskets.values() if b]
    want = set()
    for a in range(1, 5):
        for b in range(a + 1, 5):
            both, with_a, with_b = (sum(need <= s for s in sets) for need in ({a, b}, {a}, {b}))
            if both:
                want.add((a, b, both, with_a, with_b, both * len(sets) / (with_a * with_b)))
    assert {tuple(r) for r in marts.bought_together(sold).collect()} == want
    assert marts.bought_together(sold.limit(0)).collect() == []


def _report(spark):
    lines = [
        # number, product, entry, kind, reference, partner, team, quantity, net
        ("F1", 1, 11, "invoice", None, 5, "late", 2, "20"),
        ("F1", 1, 10, "invoice", None, 6, "first", 1, "10"),
        ("F1", 2, 10, "invoice", None, 6, "first", 3, "100"),
        ("F1", 3, 10, "invoice", None, 6, "first", 1, "8"),
        ("F1", 4, 10, "invoice", None, 6, "first", 1, "8"),
        (None, 1, 12, "invoice", None, 6, "first", 1, "10"),
        ("N1", 1, 20, "credit_note", "return: F1", 6, "first", 1, "-10"),
    ]
    ledger = spark.createDataFrame(
        [(n, p, m, k, r, c, t, "type", day(1, m - 9), 4, Decimal(q), Decimal(v)) for n, p, m, k, r, c, t, q, v in lines],
        "number string, product_id bigint, move_id bigint, doc_kind string, move_ref string, move_partner_id bigint, team string, partner_type string, "
        "move_invoice_date date, account_class int, quantity decimal(18,4), net decimal(18,4)",
    )
    products = spark.createDataFrame([(1, "HC1"), (2, "KT2"), (3, "KT3"), (4, "XX4")], "id bigint, code string")
    kits = spark.createDataFrame([(2, 1), (2, 8), (2, 9)], "kit_id bigint, component_id bigint")
    partners = spark.createDataFrame([(5, None), (6, 5)], "id bigint, parent_id bigint")
    cities = spark.createDataFrame([(6, "Chía")], "partner_id bigint, matched_city string")
    return sales.reference_report(ledger, products, kits, partners, cities)


def test_report_splits_kits_and_names_those_without_recipe(spark):
    report, without_recipe = _report(spark)
    first = (day(1), 6, 5, "Chía", "first", "type")
    assert {tuple(r) for r in report.collect()} == {
        ("F1", 1, 1, *first, Decimal(2), Decimal(20)),
        ("F1", 2, 1, *first, Decimal(3), Decimal("33.3333")),
        ("F1", 2, 8, *first, Decimal(3), Decimal("33.3333")),
        ("F1", 2, 9, *first, Decimal(3), Decimal("33.3333")),
    }
    assert [r.product_code for r in without_recipe.collect()] == ["KT3"]


def test_report_files_hold_a_month_each_with_decimal_commas(spark, tmp_path):
    spark.conf.set("spark.folio.output.dir", str(tmp_path))
    try:
        written = jobs.sales_report_build(*_report(spark))
    finally:
        spark.conf.unset("spark.folio.output.dir")
    assert written.count() == 4
    (file,) = tmp_path.glob("sales_report_files/*/month=2025-01/*.csv")
    header, *rows = file.read_text().splitlines()
    assert header == "number;product_id;component_id;invoice_date;partner_id;customer_id;city;team;partner_type;quantity;net"
    assert "F1;2;8;2025-01-01;6;5;Chía;first;type;3,0000;33,3333" in rows and len(rows) == 4
