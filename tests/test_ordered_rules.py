"""Ordered rules: every kind of rule has a row that only it decides."""

import datetime as dt

from folio.functions.holidays import colombian_holidays
from folio import entrypoints
from folio.operators import classification


def test_cost_centre_rules_overwrite_or_fill_in_order(spark):
    analytic = spark.createDataFrame(
        [(1, "Ventas", "Centro de Costos"), (2, "Producción", "Centro de Costos"), (3, "Mercadeo", "Centro de costos"), (9, "Ventas", "Canal")],
        "id bigint, name string, root_plan_name string")
    accounts = spark.createDataFrame([(70, "7105"), (52, "5205"), (11, "1105")], "id bigint, code string")
    moves = spark.createDataFrame([(1, "NOM/1", 1), (2, "X/1", 1)], "id bigint, number string, write_date int")
    lines = spark.createDataFrame(
        [(1, 70, 1, 0, 2, '{"9,3": 50, "1": 50}'), (2, 52, 1, 0, 2, '{"9,3": 100}'), (3, 52, 1, 0, 2, None), (4, 11, 8, 0, 2, '{"1": 100}'),
         (5, 11, 1, 0, 1, None), (6, 11, 1, 5, 2, None), (7, 11, 1, 0, 2, None)],
        "id bigint, account_id bigint, journal_id bigint, partner_id bigint, move_id bigint, analytic_distribution string").selectExpr("*", "1 AS write_date")
    rules = (("account", ("7",), "produccion", "overwrite"), ("journal", (8,), "mercadeo", "overwrite"), ("account", ("52",), "ventas", "fill"),
             ("document", ("NOM/",), "ventas", "fill"), ("contact", (5,), "mercadeo", "fill"))
    concepts = (("7", None, "made"), ("52", "mercadeo", "ads"))
    got = {r.id: tuple(r)[2:] for r in classification.impute_cost_centres(lines, moves, accounts, analytic, rules, concepts).collect()}
    assert got == {
        1: (3, 2, "account:7", "made"), 2: (3, 3, None, "ads"), 3: (None, 1, "account:52", None), 4: (1, 3, "journal:8", None),
        5: (None, 1, "document:NOM/", None), 6: (None, 3, "contact:5", None), 7: (None, None, None, None),
    }


def test_scorecard_counts_an_owners_products_once(spark):
    day = dt.date(2025, 11, 5)
    sales = spark.createDataFrame([(day, 1, 7, 10), (day, 2, 7, 10), (day, 2, 8, 5)], "sale_date date, partner_id bigint, component_id bigint, net int")
    budget = spark.createDataFrame([("2025-11-01", "A", "50", "Eva"), ("2025-11-01", "B", "50", "Eva")], "date string, customer string, amount string, executive string")
    partners = spark.createDataFrame([(1, "a"), (2, "b ")], "id bigint, name string")
    products = spark.createDataFrame([(7, "HC7"), (8, "HC8")], "id bigint, code string")
    kits = spark.createDataFrame([], "kit_id bigint")
    card = classification.key_account_scorecard(sales, budget, partners, products, kits, [1, 2], dt.date(2025, 11, 20), ("HC",))
    owner = card.filter("level = 'owner'").first()
    assert (owner.owner, owner.sales, owner.products, owner.portfolio_share) == ("Eva", 25, 2, 1.0)


def test_holidays_move_to_mondays():
    november = [d for d in colombian_holidays(2025) if d.month == 11]
    assert november == [dt.date(2025, 11, 3), dt.date(2025, 11, 17)]
    assert dt.date(2025, 4, 18) in colombian_holidays(2025) and len(colombian_holidays(2025)) == 18


def test_only_document_numbers_that_rules_name_are_joined(spark, sf001):
    centres = entrypoints.impute_cost_centres(spark, sf001)
    plan = centres._jdf.queryExecution().optimizedPlan().toString()
    assert any("Filter" in step and "StartsWith(number" in step for step in plan.splitlines())
