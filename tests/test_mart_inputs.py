"""The marts read what they need and no more."""

import datetime as dt
from types import SimpleNamespace

import pytest

from folio import entrypoints
from folio.plans.warehouse import Warehouse


@pytest.fixture
def sales(spark, monkeypatch):
    """Sales of a warehouse that has no entry headers."""
    day = dt.date(2025, 3, 4)
    rows = [  # line, entry, customer, product
        (1, 10, 1, 7), (2, 10, 1, 8), (3, 11, 1, 7), (4, 12, 2, 7), (5, 12, 2, 7), (6, None, 2, 8), (7, 13, 3, None), (8, 14, None, 7),
    ]
    fact = spark.createDataFrame(
        [(*r, "Mayorista", "Colombia", 1, day, day, 5, 1) for r in rows],
        "line_id long, move_id long, partner_id long, component_id long, partner_type string, country string, company_id long, "
        "sale_date date, invoice_date date, net int, quantity int",
    )
    monkeypatch.setattr(entrypoints, "_w", lambda *_: SimpleNamespace(sales_fact=fact))


def test_repurchase_tells_customers_with_several_documents(spark, sales):
    found = {(r.level, r.component_id): (r.customers, r.repeat_customers) for r in entrypoints.repurchase(spark, "").collect()}
    assert found == {
        ("total", None): (3, 1), ("type", None): (3, 1),
        ("product", 7): (2, 1), ("product", 8): (2, 0), ("product", -1): (1, 0),
        ("product_type", 7): (2, 1), ("product_type", 8): (2, 0), ("product_type", -1): (1, 0),
    }


def test_totals_need_no_entry_headers(spark, sales):
    kpis = entrypoints.sales_kpis(spark, "").first()
    assert (kpis.value, kpis.documents, kpis.customers, kpis.source_lines) == (40, 5, 3, 8)
    assert {r.partner_id: r.documents for r in entrypoints.customer_first_last(spark, "").collect()} == {1: 2, 2: 1, 3: 1}


def test_each_distribution_is_resolved_once(spark):
    w = Warehouse(spark, "")
    shares = ['{"5": 100.0}', '{"5": 100.0}', '{"6": 40.0, "5": 60.0}', '{"9": 100.0}', None]
    w.__dict__["ledger"] = spark.createDataFrame(list(enumerate(shares)), "line_id long, analytic_distribution string")
    w._tables["analytic_accounts"] = spark.createDataFrame([(5, "Canal"), (6, "Canal")], "id long, root_plan_name string")
    assert w.roles.count() == 3
    assert {r.line_id: r.channel for r in w.ledger_roles.collect()} == {0: 5, 1: 5, 2: 5, 3: None, 4: None}
