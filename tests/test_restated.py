"""Sales restated since a past close, appended loads and companies recorded twice."""

import datetime as dt

from folio.operators import dimensions, ledger, marts

JAN, FEB = dt.date(2024, 1, 9), dt.date(2024, 2, 9)


def test_restated_months_count_documents_even_when_totals_agree(spark):
    spec = "sale_date date, move_id bigint, net int"
    before = spark.createDataFrame([(JAN, 1, 100), (JAN, 2, 50), (None, 3, 5)], spec)
    now = spark.createDataFrame([(JAN, 1, 50), (JAN, 2, 100), (FEB, 4, 7), (None, 3, 6)], spec)
    got = {str(r.month): (r.before, r.now, r.change, r.change_pct, r.documents_changed) for r in marts.restated_months(before, now).collect()}
    assert got == {"2024-01-01": (150, 150, 0, 0, 2), "2024-02-01": (0, 7, 7, None, 1), "None": (5, 6, 1, 20, 1)}


def test_append_keeps_loaded_rows_and_is_repeatable(spark):
    spec = "line_id bigint, date date, net int"
    target, batch = spark.createDataFrame([(1, JAN, 1)], spec), spark.createDataFrame([(1, JAN, 9), (2, JAN, 2), (3, FEB, 3), (4, None, 4)], spec)
    first = ledger.append_newer(target, batch)
    assert sorted(tuple(r) for r in first.collect()) == [(1, JAN, 1, "kept"), (3, FEB, 3, "appended")]
    again = ledger.append_newer(first.drop("origin"), batch)
    assert again.filter("origin = 'appended'").isEmpty()
    assert ledger.append_newer(target.limit(0), batch).count() == 4


def test_duplicate_partners_name_the_one_that_bills(spark):
    partners = spark.createDataFrame(
        [(1, "Aurora S.A.", True), (2, " AURÓRA  SA", True), (3, "aurora sa", False), (4, "...", True), (5, "--", True), (6, "Bo ", True), (7, "bo", True), (7, "bo", True)],
        "id bigint, name string, is_company boolean")
    sales = spark.createDataFrame([(2, 5), (2, 5), (1, 3)], "partner_id bigint, net int")
    got = {r.partner_id: (r.group_name, r.members, r.net, r.is_main) for r in dimensions.duplicate_partners(partners, sales).collect()}
    assert got == {1: ("aurora sa", 2, 3, False), 2: ("aurora sa", 2, 10, True), 6: ("bo", 2, 0, True), 7: ("bo", 2, 0, False)}
