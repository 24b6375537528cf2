"""Dimensions of the star: calendar, accounts, products, partners, kits, analytics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from folio.functions.columns import fold, top_distribution_key
from folio.settings import DEFAULT, Settings


def calendar(lines: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest line date."""
    bounds = lines.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) + 1).alias("iso_weekday"),
        F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (F.year(d) * 100 + F.month(d)).alias("period"),
    )


def account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Code prefix levels 1/2/4/6 and debit or credit nature by class."""
    code = F.col("code")

    def level(n: int) -> Column:
        return F.when(F.length(code) >= n, F.substring(code, 1, n))

    first = F.substring(code, 1, 1)
    nature = F.when(first.isin("1", "5", "6", "7", "8"), "debit").when(first.isin("2", "3", "4", "9"), "credit")
    return accounts.select(
        F.col("id").alias("account_id"), "code", level(1).alias("level1"), level(2).alias("level2"),
        level(4).alias("level4"), level(6).alias("level6"), nature.alias("nature"),
    )


def ean13_ok(barcode: str | Column) -> Column:
    """EAN-13 check: NULL for blank, else 13 digits with a valid weighted check digit."""
    t = F.trim(F.col(barcode) if isinstance(barcode, str) else barcode)
    digits = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.substring(t, i, 1).cast("int") * F.when(i % 2 == 1, 1).otherwise(3))
    weighted = F.aggregate(digits, F.lit(0), lambda acc, x: acc + x)
    check = (F.lit(10) - weighted % 10) % 10
    valid = t.rlike("^[0-9]{13}$")
    return F.when(t.isNull() | (t == ""), None).when(~valid, False).otherwise(check == F.substring(t, 13, 1).cast("int"))


def barcode_audit(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), ean13_ok("barcode").alias("barcode_ok"))


def kit_components(bom_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One-level kit recipes from phantom bills of materials.

    A template BOM covers every variant of its template; each kit uses the
    highest BOM id covering it. Quantities are per kit unit (divided by the
    batch size, 0 or NULL meaning 1) and repeated components are summed.
    """
    phantom = bom_lines.filter(F.col("bom_type") == "phantom")
    direct = phantom.filter(F.col("kit_product_id").isNotNull()).withColumn("kit_id", F.col("kit_product_id"))
    variants = products.select(F.col("id").alias("kit_id"), "template_id")
    by_template = phantom.filter(F.col("kit_product_id").isNull()).join(variants, "template_id")
    covering = direct.unionByName(by_template)
    chosen = covering.groupBy("kit_id").agg(F.max("bom_id").alias("bom_id"))
    batch = F.when(F.coalesce(F.col("batch_quantity"), F.lit(0)) == 0, F.lit(1).cast("decimal(18,4)")).otherwise(F.col("batch_quantity"))
    return (
        covering.join(chosen, ["kit_id", "bom_id"])
        .groupBy("kit_id", "component_id")
        .agg(F.sum(F.col("quantity") / batch).alias("_q"))
        .select("kit_id", "component_id", F.round("_q", 6).cast("decimal(18,6)").alias("quantity"))
    )


def product_dimension(products: DataFrame, kits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    kit_ids = kits.select(F.col("kit_id").alias("product_id")).distinct().withColumn("is_kit", F.lit(True))
    path = F.col("category_path")
    prefix = settings.finished_goods_path
    rest = F.substring(path, len(prefix) + 1, 1 << 20)
    word = settings.product_line_word
    line = F.when(
        path.startswith(prefix),
        F.when(rest.startswith(word), F.substring(rest, len(word) + 1, 1 << 20)).otherwise(rest),
    )
    return (
        products.select(
            F.col("id").alias("product_id"), "code",
            F.coalesce("translated_name", "name").alias("label"),
            line.alias("product_line"),
            ean13_ok("barcode").alias("barcode_ok"),
        )
        .join(kit_ids, "product_id", "left")
        .select("product_id", "code", "label", F.coalesce("is_kit", F.lit(False)).alias("is_kit"), "product_line", "barcode_ok")
    )


def partner_types(moves: DataFrame) -> DataFrame:
    """Customer type per partner from entry headers; a NULL never erases a known type.

    Takes the non-NULL type of the partner's entry versions with the highest
    entry id, then the highest write stamp.
    """
    return (
        moves.filter(F.col("partner_id").isNotNull() & F.col("partner_type").isNotNull())
        .groupBy("partner_id")
        .agg(F.max_by("partner_type", F.struct("id", "write_date")).alias("partner_type"))
    )


def entry_dimensions(latest_moves: DataFrame, debit_note_journals: Iterable[int]) -> DataFrame:
    """Journals, companies and sellers named by the newest version of each entry, with their entries and dates.

    A journal has the name its latest changed entry gives it.
    """
    kinds = {"journal": "journal_id", "company": "company_id", "seller": "seller_id"}
    members = F.array(*(F.struct(F.lit(k).alias("dimension"), F.col(c).cast("bigint").alias("member_id")) for k, c in kinds.items()))
    rows = latest_moves.select(F.explode(members).alias("m"), "journal_name", "write_date", "id", "date").where("m.member_id is not null")
    found = rows.groupBy("m.dimension", "m.member_id").agg(
        F.max_by("journal_name", F.struct("write_date", "id")).alias("name"), F.count("*").alias("entries"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    journal = F.col("dimension") == "journal"
    return found.select(
        "dimension", "member_id", F.when(journal, F.col("name")).alias("name"),
        F.when(journal, F.col("member_id").isin(*debit_note_journals)).alias("is_debit_note"), "entries", "first_date", "last_date",
    )


def partner_dimension(partners: DataFrame, moves: DataFrame) -> DataFrame:
    tags = F.when(F.size("tag_names") > 0, F.array_join("tag_names", "; "))
    return partners.select(
        F.col("id").alias("partner_id"), "name", tags.alias("tags"),
        F.coalesce("phone", "mobile").alias("phone"), "parent_id",
    ).join(partner_types(moves), "partner_id", "left")


def partner_lookup(partners: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Dashboard projection without tax id, phones, e-mail or tags, plus wholesale zone by department.

    ``zones`` maps an upper-cased department to a zone; without it the zone
    is the upper-cased, trimmed department itself.
    """
    dept = F.upper(F.trim("state"))
    out = partners.select(
        F.col("id").alias("partner_id"), "name", "city", "state", "country", "parent_id", "is_company",
        "credit_days", dept.alias("department"),
    )
    if zones is None:
        return out.withColumn("zone", F.col("department"))
    z = zones.select(F.upper(F.trim("department")).alias("department"), "zone")
    return out.join(z, "department", "left")


def cost_centre_dimension(analytic: DataFrame) -> DataFrame:
    root = fold("root_plan_name")
    return analytic.filter(root.isin("centro de costos", "centro de costo")).select(
        F.col("id").alias("cost_centre_id"), "name", "plan_id", "company_id", "is_active"
    )


def canonical_accounts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Map accounts sharing a 6-digit prefix and name to the most used one.

    Ties go to the shortest code, then the lowest id.
    """
    usage = ledger.groupBy("account_id").count()
    acc = (
        accounts.select(F.col("id").alias("account_id"), "code", "name")
        .join(usage, "account_id", "left")
        .withColumn("uses", F.coalesce("count", F.lit(0)))
        .withColumn("g_prefix", F.substring("code", 1, 6))
        .withColumn("g_name", F.upper(F.trim("name")))
    )
    w = Window.partitionBy("g_prefix", "g_name").orderBy(F.col("uses").desc(), F.length("code"), "account_id")
    return acc.withColumn("canonical_id", F.first("account_id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "account_id", "canonical_id"
    )


ROLE_COLUMNS = ["channel", "product_line", "product_type", "country", "cost_centre", "customer"]


def distribution_roles(keys: DataFrame, analytic: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Role columns for each distinct top distribution key.

    Runs on distinct keys, a small table, and is joined back to lines; the
    last id of a role within the key wins.
    """
    roles = F.create_map(*[x for pair in settings.analytic_roles for x in (F.lit(pair[0]), F.lit(pair[1]))])
    acct = analytic.select(F.col("id").alias("aid"), roles[fold("root_plan_name")].alias("role")).filter("role IS NOT NULL")
    ids = keys.select(
        "top_key",
        F.posexplode(F.split("top_key", ",")).alias("pos", "raw"),
    ).withColumn("aid", F.trim("raw").try_cast("bigint"))
    picked = ids.join(acct, "aid").groupBy("top_key").pivot("role", ROLE_COLUMNS).agg(F.max_by("aid", "pos"))
    return picked


def analytic_roles(lines: DataFrame, analytic: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Resolve each line version's analytic distribution to one account per role."""
    tagged = lines.filter(F.col("analytic_distribution").isNotNull()).withColumn(
        "top_key", top_distribution_key("analytic_distribution")
    )
    keys = tagged.select("top_key").filter("top_key IS NOT NULL").distinct()
    roles = distribution_roles(keys, analytic, settings)
    return tagged.join(roles, "top_key", "left")


def duplicate_partners(partners: DataFrame, net_sales: DataFrame) -> DataFrame:
    """Companies recorded more than once under one name; the one with the greatest net sales is the main record.

    Names are compared without case, accents, punctuation and repeated spaces.
    """
    letters = F.regexp_replace(fold("name"), r"(?U)[^\p{L}\p{Nd}\s]", "")
    folded = F.trim(F.regexp_replace(letters, r"(?U)\s+", " "))
    named = partners.filter("is_company").select(F.col("id").alias("partner_id"), folded.alias("group_name")).filter("group_name <> ''")
    companies = named.groupBy("partner_id").agg(F.min("group_name").alias("group_name"))
    groups = companies.groupBy("group_name").agg(F.count("*").alias("members")).filter("members > 1")
    billed = net_sales.groupBy("partner_id").agg(F.sum("net").alias("net"))
    repeated = companies.join(groups, "group_name").join(billed, "partner_id", "left").withColumn(
        "net", F.coalesce("net", F.lit(0)).cast("decimal(18,4)")
    )
    main = repeated.groupBy("group_name").agg(F.max_by("partner_id", F.struct("net", -F.col("partner_id"))).alias("main_id"))
    return repeated.join(main, "group_name").select(
        "partner_id", "group_name", "members", "net", (F.col("partner_id") == F.col("main_id")).alias("is_main")
    )


# Reference SQL (DuckDB) for the tests.
ACCOUNT_HIERARCHY_SQL = """
SELECT id AS account_id, code,
       CASE WHEN length(code) >= 1 THEN substr(code, 1, 1) END AS level1,
       CASE WHEN length(code) >= 2 THEN substr(code, 1, 2) END AS level2,
       CASE WHEN length(code) >= 4 THEN substr(code, 1, 4) END AS level4,
       CASE WHEN length(code) >= 6 THEN substr(code, 1, 6) END AS level6,
       CASE WHEN substr(code, 1, 1) IN ('1', '5', '6', '7', '8') THEN 'debit'
            WHEN substr(code, 1, 1) IN ('2', '3', '4', '9') THEN 'credit' END AS nature
FROM ledger_accounts
"""

BARCODE_AUDIT_SQL = """
WITH b AS (SELECT id, trim(barcode) AS t FROM products)
SELECT id AS product_id,
       CASE WHEN t IS NULL OR t = '' THEN NULL
            WHEN NOT regexp_full_match(t, '[0-9]{13}') THEN false
            ELSE (10 - (
                  list_sum(list_transform(range(1, 13), lambda i: CAST(substr(t, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END))
                 ) % 10) % 10 = CAST(substr(t, 13, 1) AS INTEGER) END AS barcode_ok
FROM b
"""

KIT_COMPONENTS_SQL = """
WITH ph AS (SELECT * FROM bom_lines WHERE bom_type = 'phantom'),
cover AS (
  SELECT kit_product_id AS kit_id, * FROM ph WHERE kit_product_id IS NOT NULL
  UNION ALL
  SELECT p.id AS kit_id, ph.* FROM ph JOIN products p ON p.template_id = ph.template_id WHERE ph.kit_product_id IS NULL),
chosen AS (SELECT kit_id, max(bom_id) AS bom_id FROM cover GROUP BY kit_id)
SELECT c.kit_id, c.component_id,
       round(sum(c.quantity / CASE WHEN coalesce(c.batch_quantity, 0) = 0 THEN 1 ELSE c.batch_quantity END), 6) AS quantity
FROM cover c JOIN chosen USING (kit_id, bom_id) GROUP BY ALL
"""

