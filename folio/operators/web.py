"""Web shop, payments, web analytics, attribution and social comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from folio.functions.columns import blank_to_null, fold, starts_with_any

NO_CHANNEL = "(sin canal)"
# Statuses that mean money was received, per payment gateway.
ACCEPTED = (("cuotas", ("Aprobada",)), ("bolsillo", ("approved",)), ("directo", ("approved",)))
MENTION = r"@[A-Za-z0-9._]{1,30}"


def local_time(instant: str, zone: str) -> Column:
    """Wall-clock time of an instant, whatever the session's time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), F.col(instant).cast("timestamp_ntz"))


def web_daily(orders: DataFrame, traffic: DataFrame, search: DataFrame, zone: str = "America/Bogota") -> DataFrame:
    """Shop sales, visits and search results side by side, per local day and country.

    ``sales`` is net plus tax, NULL only when both are. A feed that lacks a
    day leaves its measures NULL: unknown isn't zero. Voided orders don't count.
    """
    day = ["date", "country"]
    shop = (
        orders.filter("status IS DISTINCT FROM 'voided'")
        .withColumn("date", F.to_date(local_time("created_at", zone)))
        .groupBy(*day)
        .agg(
            F.sum(F.col("subtotal") - F.coalesce("tax", F.lit(0))).cast("decimal(18,4)").alias("net"),
            F.sum("tax").cast("decimal(18,4)").alias("tax"),
            F.count("*").alias("orders"),
        )
    )
    visits = traffic.groupBy(*day).agg(F.sum("sessions").alias("sessions"), F.sum("users").alias("users"))
    found = search.groupBy(*day).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    # Grouping the stacked feeds aligns them in one pass, with NULL countries as a group of their own.
    stacked = shop.unionByName(visits, allowMissingColumns=True).unionByName(found, allowMissingColumns=True)
    measures = ["net", "tax", "orders", "sessions", "users", "impressions", "clicks"]
    aligned = stacked.groupBy(*day).agg(*[F.max(c).alias(c) for c in measures])
    sales = F.coalesce("net", F.lit(0)) + F.coalesce("tax", F.lit(0))
    return aligned.select(
        *day, "net", "tax", F.when(F.coalesce("net", "tax").isNotNull(), sales).cast("decimal(18,4)").alias("sales"), *measures[2:]
    )


def channel_attribution(attributed: DataFrame, spend: DataFrame) -> DataFrame:
    """Sales that each source attributes to a channel, per day and country.

    ``roas`` divides them by the spend of the platform of exactly that name,
    on the same day, country and currency; without such spend it is NULL.
    """
    channel = F.coalesce(blank_to_null("channel"), F.lit(NO_CHANNEL))
    sales = attributed.groupBy("date", "country", channel.alias("channel"), "source", "currency").agg(
        F.sum("sales").cast("decimal(18,4)").alias("sales"), F.sum("orders").alias("orders")
    )
    spent = spend.groupBy("date", "country", F.col("platform").alias("channel"), "currency").agg(
        F.sum("spend").cast("decimal(18,4)").alias("spend")
    )
    roas = F.try_divide(F.col("sales").cast("double"), F.col("spend").cast("double"))
    return sales.join(spent, ["date", "country", "channel", "currency"], "left").select(
        "date", "country", "channel", "source", "currency", "sales", "orders", "spend", F.round(roas, 4).alias("roas")
    )


def commenter_ranking(comments: DataFrame, zone: str = "America/Bogota") -> DataFrame:
    """Per user: comments, replies, mentions, first and last local time, and whether a text was repeated.

    Users are ranked by texts written, then by mentions. Texts without a user form a group of their own.
    """
    flat = comments.select("user", "text", "created_at", F.lit(0).alias("reply")).unionByName(
        comments.select(F.explode("replies").alias("r")).select("r.user", "r.text", "r.created_at", F.lit(1).alias("reply"))
    )
    written = flat.withColumn("text", F.coalesce("text", F.lit(""))).groupBy("user", "text").agg(
        F.count("*").alias("texts"), F.sum("reply").alias("replies"), F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    users = written.groupBy("user").agg(
        F.sum("texts").alias("total"), F.sum("replies").alias("replies"),
        F.sum(F.col("texts") * F.regexp_count("text", F.lit(MENTION))).alias("mentions"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.max(F.col("texts") > 1).alias("repeats_text"),
    )
    return users.select(
        "user", "total", (F.col("total") - F.col("replies")).alias("comments"), "replies", "mentions",
        local_time("first", zone).alias("first_at"), local_time("last", zone).alias("last_at"), "repeats_text",
    ).orderBy(F.desc("total"), F.desc("mentions"), "user")


def _verdict(amount: str, expected: str, accepted: Column, known: str) -> Column:
    """Equal amounts match whatever the status; only then do status and absence explain a difference."""
    return (
        F.when(F.col(amount) == F.col(expected), "matched")
        .when(~F.coalesce(accepted, F.lit(False)), "rejected")
        .when(F.col(known).isNull(), "missing")
        .otherwise("mismatch")
    )


def reconcile_payments(payments: DataFrame, orders: DataFrame, accepted: Sequence[tuple[str, Sequence[str]]] = ACCEPTED) -> DataFrame:
    """Gateway payments against the shop order they name: matched, rejected, missing or mismatch."""
    known = (
        orders.filter("payment_reference IS NOT NULL").groupBy(F.trim("payment_reference").alias("reference"))
        .agg(F.min("name").alias("counterpart"), F.max("total").alias("expected"))
    )
    good = F.lit(False)
    for gateway, statuses in accepted:
        good = good | ((F.col("gateway") == gateway) & F.col("status").isin(*statuses))
    return payments.withColumn("reference", F.trim("reference")).join(known, "reference", "left").select(
        F.lit("payment").alias("side"), "id", "reference", F.col("gateway").alias("origin"), "status", "amount", "counterpart", "expected",
        _verdict("amount", "expected", good, "counterpart").alias("outcome"),
    )


def reconcile_orders(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Shop orders against the invoice that cites their number; ``invoices`` holds (number, ref, total)."""
    billed = (
        invoices.filter(F.trim("ref") != "").groupBy(F.trim("ref").alias("reference"))
        .agg(F.min("number").alias("counterpart"), F.sum("total").cast("decimal(18,4)").alias("expected"))
    )
    return orders.withColumn("reference", F.trim("name")).join(billed, "reference", "left").select(
        F.lit("order").alias("side"), "id", "reference", F.col("country").alias("origin"), "status", F.col("subtotal").alias("amount"),
        "counterpart", "expected", _verdict("subtotal", "expected", F.col("status") == "paid", "counterpart").alias("outcome"),
    )


def shipping_audit(orders: DataFrame, commercial_prefixes: Sequence[str], free_from: int = 200_000, home_city: str = "Cali") -> DataFrame:
    """Whether each order's shipping should have been free, next to what was charged.

    An order of ``free_from`` or more with only commercial products ships
    free. Otherwise the home city ships free unless the order holds another
    product. Elsewhere no rule applies. Lines without a product code don't count.
    """
    other = F.exists("lines", lambda l: l["sku"].isNotNull() & ~starts_with_any(l["sku"], commercial_prefixes))
    at_home = fold(F.trim("city")) == home_city.lower()
    return orders.withColumn("has_other_products", F.coalesce(other, F.lit(False))).select(
        "id", F.trim("name").alias("name"), F.trim("city").alias("city"), "subtotal", "shipping", "has_other_products",
        F.when((F.col("subtotal") >= free_from) & ~F.col("has_other_products"), "free_by_amount")
        .when(at_home & F.col("has_other_products"), "must_pay")
        .when(at_home, "free_in_home_city")
        .otherwise("no_rule").alias("rule"),
    ).withColumn(
        "charged_wrongly",
        F.when(F.col("rule").startswith("free"), F.col("shipping") > 0).when(F.col("rule") == "must_pay", F.col("shipping") <= 0).otherwise(False),
    )
