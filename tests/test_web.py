"""Hand-built web-shop orders, payments, attribution and comments."""

import datetime as dt

from folio.operators import web

UTC = dt.timezone.utc
ORDER = ("id bigint, name string, created_at timestamp, country string, city string, status string, payment_reference string, subtotal int, "
         "tax int, shipping int, total int, lines array<struct<sku:string,quantity:int,amount:int>>")


def orders(spark, *rows):
    """Orders from (id, status, city, subtotal, tax, shipping, product codes), made at 03:00 UTC on 2 May."""
    made = dt.datetime(2024, 5, 2, 3, tzinfo=UTC)
    full = [(i, f"N{i} ", made, "CO", city, status, f"r{i}", sub, tax, ship, sub + ship, None if skus is None else [(s, 1, 1) for s in skus])
            for i, status, city, sub, tax, ship, skus in rows]
    return spark.createDataFrame(full, ORDER)


def test_feeds_align_on_the_local_day(spark):
    shop = orders(spark, (1, "paid", None, 119, 19, 0, []), (2, "paid", None, 50, None, 0, []), (3, "voided", None, 900, 0, 0, []))
    traffic = spark.createDataFrame([(dt.date(2024, 5, 1), "CO", 7, 5)], "date date, country string, sessions bigint, users bigint")
    search = spark.createDataFrame([(dt.date(2024, 5, 2), "CO", None, 4)], "date date, country string, impressions bigint, clicks bigint")
    got = {str(r.date): tuple(r)[2:] for r in web.web_daily(shop, traffic, search).collect()}
    assert got == {"2024-05-01": (150, 19, 169, 2, 7, 5, None, None), "2024-05-02": (None, None, None, None, None, None, None, 4)}


def test_payments_and_orders(spark):
    shop = orders(spark, (1, "paid", None, 100, 0, 5, []), (2, "paid", None, 100, 0, 0, []), (3, "refunded", None, 70, 0, 0, []))
    payments = spark.createDataFrame(
        [(1, "cuotas", " r1", 105, "Aprobada"), (2, "cuotas", "r2", 99, "approved"), (3, "directo", "r2", 99, "approved"),
         (4, "directo", "r9", 1, "approved"), (5, "directo", None, 1, None), (6, "cuotas", "r1", 105, "Abandono")],
        "id bigint, gateway string, reference string, amount int, status string",
    )
    outcomes = {r.id: r.outcome for r in web.reconcile_payments(payments, shop).collect()}
    assert outcomes == {1: "matched", 2: "rejected", 3: "mismatch", 4: "missing", 5: "rejected", 6: "matched"}
    invoices = spark.createDataFrame([("F1", "N1", 100)], "number string, ref string, total int")
    assert {r.id: r.outcome for r in web.reconcile_orders(shop, invoices).collect()} == {1: "matched", 2: "missing", 3: "rejected"}


def test_shipping_rules(spark):
    shop = orders(
        spark, (1, "paid", "Pasto", 200000, 0, 9, ["HC1"]), (2, "paid", " CALI", 200000, 0, 0, ["HC1", "ZZ1"]), (3, "paid", "Cali", 5, 0, 0, [None]),
        (4, "paid", None, 5, 0, 9, None), (5, "paid", "Pasto", 300000, 0, 0, ["ZZ"]),
    )
    got = {r.id: (r.rule, r.charged_wrongly) for r in web.shipping_audit(shop, ("HC",)).collect()}
    assert got == {1: ("free_by_amount", True), 2: ("must_pay", True), 3: ("free_in_home_city", False), 4: ("no_rule", False), 5: ("no_rule", False)}


def test_attribution_joins_platforms_by_exact_name(spark):
    day = dt.date(2024, 5, 1)
    sales = spark.createDataFrame(
        [(day, "CO", c, "shop", "COP", 10, 1) for c in ("google", "Google", " ", None)],
        "date date, country string, channel string, source string, currency string, sales int, orders bigint")
    spend = spark.createDataFrame([(day, "CO", "google", "COP", 4)], "date date, country string, platform string, currency string, spend int")
    got = {r.channel: (r.sales, r.roas) for r in web.channel_attribution(sales, spend).collect()}
    assert got == {"google": (10, 2.5), "Google": (10, None), "(sin canal)": (20, None)}


def test_commenters_are_ranked_over_comments_and_replies(spark):
    at = lambda hour: dt.datetime(2024, 5, 2, hour, tzinfo=UTC)
    comments = spark.createDataFrame(
        [("ana", "hi @bo @cy", at(3), [(9, "bo", "yes", at(4)), (8, "ana", None, at(9))]), ("bo", "yes", at(5), []), (None, "x", at(6), None)],
        "user string, text string, created_at timestamp, replies array<struct<id:bigint,user:string,text:string,created_at:timestamp>>")
    got = [tuple(r)[:5] + (r.repeats_text,) for r in web.commenter_ranking(comments).collect()]
    assert got == [("ana", 2, 1, 1, 2, False), ("bo", 2, 1, 1, 0, True), (None, 1, 1, 0, 0, False)]
    first = web.commenter_ranking(comments).filter("user = 'ana'").first()
    assert (first.first_at, first.last_at) == (dt.datetime(2024, 5, 1, 22), dt.datetime(2024, 5, 2, 4))
