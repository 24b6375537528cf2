"""Rule-driven classification: accounts, customers, territories, cost centres.

Rules are small configuration tables (tuples here, DataFrames in the
operators). They are joined to the data they classify: a rule table's size
is bounded by the rule set, never by the ledger, so broadcasting it is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from folio.functions.columns import fold, month_start, starts_with_any
from folio.settings import DEFAULT, Settings

# Ordered account-code rules, first match wins:
# (prefix, P&L concept, P&L order, expense type, balance level 1, balance level 2, liquidity, cash-flow row, activity)
ACCOUNT_RULES = (
    ("11", None, None, None, "assets", "cash", "current", "cash", "cash"),
    ("13", None, None, None, "assets", "receivables", "current", "receivables", "operating"),
    ("14", None, None, None, "assets", "inventory", "current", "inventory", "operating"),
    ("15", None, None, None, "assets", "fixed_assets", "non_current", "fixed_assets", "investing"),
    ("1", None, None, None, "assets", "other_assets", "non_current", "other_assets", "investing"),
    ("21", None, None, None, "liabilities", "borrowings", "current", "borrowings", "financing"),
    ("2", None, None, None, "liabilities", "operating_liabilities", "current", "payables", "operating"),
    ("3", None, None, None, "equity", "equity", None, "equity", "financing"),
    ("41", "operating_revenue", 1, None, None, None, None, "result", "operating"),
    ("42", "other_income", 6, None, None, None, None, "result", "operating"),
    ("61", "cost_of_sales", 2, "cost", None, None, None, "result", "operating"),
    ("7", "production_cost", 2, "cost", None, None, None, "result", "operating"),
    ("51", "administration_expense", 3, "administration", None, None, None, "result", "operating"),
    ("52", "selling_expense", 4, "selling", None, None, None, "result", "operating"),
    ("53", "other_expense", 7, "non_operating", None, None, None, "result", "operating"),
    ("54", "income_tax", 8, "tax", None, None, None, "result", "operating"),
)
# Depreciation and amortization groups (administration and selling).
DEPRECIATION_PREFIXES = ("5160", "5260")
AMORTIZATION_PREFIXES = ("5165", "5265")


def _first_match(code: Column, rules: tuple, index: int) -> Column:
    out = F.lit(None)
    for rule in reversed(rules):
        value = rule[index]
        out = F.when(code.startswith(rule[0]), F.lit(value)).otherwise(out)
    return out


def _any_prefix(code: Column, prefixes: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | code.startswith(p)
    return F.coalesce(out, F.lit(False))


def account_reporting_tags(accounts: DataFrame, rules: tuple = ACCOUNT_RULES) -> DataFrame:
    """Reporting tags per account from ordered code rules; first matching rule wins."""
    code = F.col("code")
    cls = F.substring(code, 1, 1)
    names = ["pnl_concept", "pnl_order", "expense_type", "balance_level1", "balance_level2", "liquidity", "cash_flow_row", "activity"]
    cols = [_first_match(code, rules, i + 1).alias(n) for i, n in enumerate(names)]
    return accounts.select(
        F.col("id").alias("account_id"), "code", *cols,
        _any_prefix(code, DEPRECIATION_PREFIXES).alias("is_depreciation"),
        _any_prefix(code, AMORTIZATION_PREFIXES).alias("is_amortization"),
        F.when(cls == "4", -1).otherwise(1).alias("pnl_sign"),
        F.when(cls.isin("2", "3"), -1).otherwise(1).alias("balance_sign"),
    )


def classify_accounts(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Section, concept and detail of the longest matching, non-excluded prefix rule (NULL if none)."""
    code = F.col("code")
    excluded = F.exists("exclusions", lambda e: code.startswith(e))
    matches = accounts.select(F.col("id").alias("account_id"), "code").join(
        F.broadcast(rules), code.startswith(F.col("prefix")) & ~excluded
    )
    best = matches.groupBy("account_id").agg(
        F.max_by(F.struct("section", "concept", "detail", "prefix"), F.length("prefix")).alias("r")
    )
    return accounts.select(F.col("id").alias("account_id"), "code").join(best, "account_id", "left").select(
        "account_id", "code", F.col("r.section").alias("section"), F.col("r.concept").alias("concept"),
        F.col("r.detail").alias("detail"), F.col("r.prefix").alias("rule_prefix"),
    )


# Customer-type spellings folded to one category (upper-cased, trimmed source).
CATEGORY_ALIASES = (
    ("MAYORISTAS", "Mayorista"),
    ("DISTRIBUIDORES", "Distribuidor"),
    ("EXPORTACIONES", "Exportacion"),
)


# Country codes at the end of an analytic customer's tag, such as [CLI-SOL-EC].
COUNTRY_CODES = (
    ("CO", "Colombia"), ("EC", "Ecuador"), ("PE", "Peru"), ("PA", "Panama"), ("CL", "Chile"), ("US", "United States"), ("DO", "República Dominicana"),
)
# Words in the names of export cost centres that tell the country.
CENTRE_COUNTRIES = (
    ("ecuador", "Ecuador"), ("ecu ", "Ecuador"), ("peru", "Peru"), ("panama", "Panama"), ("chile", "Chile"), ("usa", "United States"),
    ("dominicana", "República Dominicana"),
)


def country_of_name(name: str, patterns: tuple[tuple[str, str], ...]) -> Column:
    """Country of the first pattern that a name matches, without regard to case and accents."""
    found = [F.when(fold(name).like(pattern.lower()), country) for pattern, country in patterns]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _with_names(lines: DataFrame, partners: DataFrame, analytic: DataFrame, patterns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Sales lines with the names and the countries that tell where their customer is.

    Patterns are tried on distinct partners and analytic accounts, not on lines.
    """
    x = lines.join(partners.select(
        F.col("id").alias("partner_id"), F.col("country").alias("partner_country"), country_of_name("name", patterns).alias("_partner_named"),
        F.exists("tag_names", lambda t: fold(t) == "exterior").alias("_tag_foreign"),
    ), "partner_id", "left")
    code = F.regexp_extract("name", r"\[CLI-[A-Z]+-([A-Z]{2})[0-9]*\]", 1)
    codes = F.create_map(*[F.lit(v) for pair in COUNTRY_CODES for v in pair])
    accounts = analytic.select("id", "name", country_of_name("name", patterns).alias("named"), codes[code].alias("coded"))
    for role in ("country", "channel", "cost_centre"):
        x = x.join(accounts.select(F.col("id").alias(role), F.col("name").alias(f"_{role}_name")), role, "left")
    return x.join(accounts.select(F.col("id").alias("customer"), F.col("named").alias("_customer_named"), F.col("coded").alias("_customer_coded")), "customer", "left")


def customer_category(lines: DataFrame, partners: DataFrame, analytic: DataFrame, aliases: tuple = CATEGORY_ALIASES,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Customer category per sales line, first rule that applies:

    1. export, if the line bears an analytic customer or country, and the customer is abroad: by its analytic
       name, the partner's name, the code in the analytic name or the analytic country, in that order;
    2. export, if the partner is typed or tagged as foreign;
    3. export, if the cost centre is an export one;
    4. web shop, by team; 5. call centre, by the point-of-sale team;
    6. the entry's customer type or else the analytic channel, where final consumers count as call centre;
    7. call centre.

    Aliases apply last.
    """
    x = _with_names(lines, partners, analytic, settings.customer_countries)
    team = fold(F.col("team"))
    marked = F.col("customer").isNotNull() | F.col("country").isNotNull()
    abroad = F.coalesce("_customer_named", "_partner_named", "_customer_coded", "_country_name")
    export = (
        (marked & (fold(abroad) != "colombia"))
        | fold("partner_type").isin("exportacion", "exterior")
        | F.col("_tag_foreign")
        | fold("_cost_centre_name").contains("export")
    )
    kind = F.coalesce("partner_type", "_channel_name")
    raw = (
        F.when(export, "Exportacion")
        .when(team.contains("web"), "Tienda web")
        .when(team.contains("punto de venta") | (fold(kind) == "consumidor final"), "Call center")
        .otherwise(F.coalesce(kind, F.lit("Call center")))
    )
    alias_map = F.create_map(*[x for pair in aliases for x in (F.lit(pair[0]), F.lit(pair[1]))])
    category = F.coalesce(alias_map[F.upper(F.trim(raw))], raw)
    return x.select("line_id", "move_id", "partner_id", category.alias("category"), F.col("partner_country").alias("country"))


def export_ledger(categorized: DataFrame, lines: DataFrame, partners: DataFrame, analytic: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Export sales lines, and all with an analytic customer, with the country they go to.

    The first that tells a country counts: the customer's name, the code in its
    analytic name, a word in the cost centre's name, the analytic country, and
    the partner's country unless that is the home country.
    """
    x = _with_names(lines.drop("partner_country"), partners, analytic, settings.customer_countries).join(categorized.select("line_id", "category"), "line_id")
    centre = country_of_name("_cost_centre_name", tuple((f"%{word}%", country) for word, country in CENTRE_COUNTRIES))
    foreign = F.when(fold("_country_name") != "colombia", F.col("_country_name"))
    home = F.when(fold("partner_country") != "colombia", F.col("partner_country"))
    return x.filter((F.col("category") == "Exportacion") | F.col("customer").isNotNull()).select(
        "line_id", "move_id", "partner_id", "date", "net",
        F.coalesce("_customer_named", "_partner_named", "_customer_coded", centre, foreign, home).alias("destination"),
    )


def assign_territory(partners: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Country from '(XX)' in the state, zone by department (or a zone map), customers rolled up to parents."""
    state = F.col("state")
    code = F.regexp_extract(state, r"\(([A-Za-z]{2})\)\s*$", 1)
    department = F.upper(F.trim(F.regexp_replace(state, r"\([A-Za-z]{2}\)\s*$", "")))
    out = partners.select(
        F.col("id").alias("partner_id"),
        F.coalesce(F.col("parent_id"), F.col("id")).alias("group_partner_id"),
        F.when(code != "", F.upper(code)).otherwise(F.lit("CO")).alias("country_code"),
        department.alias("department"),
    )
    if zones is None:
        return out.withColumn("zone", F.when(F.col("country_code") == "CO", F.col("department")).otherwise(F.lit("EXPORT")))
    z = zones.select(F.upper(F.trim("department")).alias("department"), "zone")
    return out.join(F.broadcast(z), "department", "left")


# Delay bands for expected collections: (upper limit of credit days, months of delay); NULL limit = above.
DELAY_BANDS = ((0, 0), (32, 1), (45, 2), (59, 3), (None, 2))


def budget_collections(budget_text: DataFrame, partners: DataFrame, advance_share: float = 0.0, bands: tuple = DELAY_BANDS) -> DataFrame:
    """Expected collections from the budget: an advance share now, the rest after the customer's credit delay."""
    day = F.expr("try_to_date(trim(date), 'yyyy-MM-dd')")
    budget = (
        budget_text.withColumn("_day", day).filter("_day IS NOT NULL")
        .groupBy(month_start("_day").alias("month"), F.upper(F.trim("customer")).alias("customer_key"))
        .agg(F.sum(F.coalesce(F.trim("amount").try_cast("decimal(18,4)"), F.lit(0))).cast("decimal(18,4)").alias("budget"))
    )
    terms = partners.groupBy(F.upper(F.trim("name")).alias("customer_key")).agg(
        F.min("id").alias("partner_id"), F.max("credit_days").alias("credit_days")
    )
    days = F.coalesce(F.col("credit_days"), F.lit(0))
    delay = F.lit(None)
    for limit, months in reversed(bands):
        delay = F.lit(months) if limit is None else F.when(days <= limit, F.lit(months)).otherwise(delay)
    x = budget.join(terms, "customer_key", "left").withColumn("delay_months", delay)
    advance = F.round(F.col("budget") * F.lit(advance_share), 4).cast("decimal(18,4)")
    return x.select(
        "month", "customer_key", "partner_id", "budget", "credit_days", advance.alias("advance"),
        (F.col("budget") - advance).cast("decimal(18,4)").alias("deferred"), "delay_months",
        F.add_months("month", F.col("delay_months")).alias("collection_month"),
    )


def roll_forward_balances(trial: DataFrame, accounts: DataFrame, tags: DataFrame) -> DataFrame:
    """Opening, period debit and credit and computed closing per account and month, signed by nature.

    Opening is the running balance before the month; closing = opening +
    signed(debit - credit). Accounts whose code has no reporting concept are
    flagged as unmapped.
    """
    acct = accounts.select(F.col("id").alias("account_id"), "code")
    nature = F.when(F.substring("code", 1, 1).isin("2", "3", "4", "9"), -1).otherwise(1)
    w = Window.partitionBy("company_id", "account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    x = trial.join(acct, "account_id", "left").withColumn("_sign", nature)
    opening = F.coalesce(F.sum(F.col("movement") * F.col("_sign")).over(w), F.lit(0))
    concept = F.coalesce(F.col("pnl_concept"), F.col("balance_level2"))
    return (
        x.join(tags.select("account_id", "pnl_concept", "balance_level2"), "account_id", "left")
        .select(
            "company_id", "account_id", "code", "month", opening.cast("decimal(18,4)").alias("opening"),
            "debit", "credit", (opening + F.col("movement") * F.col("_sign")).cast("decimal(18,4)").alias("closing"),
            concept.alias("concept"), concept.isNull().alias("unmapped"),
        )
    )


# Ordered cost-centre rules: (kind, matches, cost centre, mode). Kind "account" and "document" match the start of an
# account code or document number, "journal" and "contact" an id. "overwrite" replaces a centre, "fill" sets a missing one.
CENTRE_RULES = (
    ("account", ("7",), "produccion", "overwrite"),
    ("journal", (12, 15), "exportaciones", "overwrite"),
    ("account", ("51",), "administracion", "fill"),
    ("account", ("52",), "ventas", "fill"),
    ("document", ("NOM/",), "administracion", "fill"),
    ("contact", (1, 2, 3, 4, 5, 6, 7, 8), "ventas", "fill"),
)
# What a line is spent on: (start of the account code, cost centre or None for any, concept). A rule for any centre goes first.
CONCEPT_RULES = (
    ("51", None, "Gasto administrativo"),
    ("53", None, "Gasto financiero"),
    ("54", None, "Impuesto de renta"),
    ("6", None, "Costo de ventas"),
    ("7", None, "Costo de produccion"),
    ("52", "mercadeo", "Publicidad"),
    ("52", "logistica", "Distribucion"),
    ("52", "ventas", "Gasto de ventas"),
)


def impute_cost_centres(lines: DataFrame, moves: DataFrame, accounts: DataFrame, analytic: DataFrame,
                        rules: tuple = CENTRE_RULES, concepts: tuple = CONCEPT_RULES) -> DataFrame:
    """Cost centre and concept of each line version.

    Starts from the centre in the line's first distribution key. Rules then
    apply in order, each to what the ones before it left; ``rule`` names the
    last one that set the centre. Centres are named without case and accents.
    """
    centres = analytic.filter(fold("root_plan_name").isin("centro de costos", "centro de costo")).select(
        F.col("id").alias("centre_id"), fold(F.trim("name")).alias("centre")
    )
    first_key = F.element_at(F.map_keys(F.from_json("analytic_distribution", "map<string,double>")), 1)
    # Few distinct keys name the centres of all lines.
    keys = lines.select(first_key.alias("first_key")).filter("first_key IS NOT NULL").distinct()
    named = keys.select("first_key", F.posexplode(F.split("first_key", ",")).alias("pos", "raw")).withColumn(
        "centre_id", F.trim("raw").try_cast("bigint")
    ).join(centres, "centre_id").groupBy("first_key").agg(
        F.max_by("centre_id", "pos").alias("dist_centre"), F.max_by("centre", "pos").alias("dist_name")
    )
    # Only the numbers that a rule names, since Spark may hand these to every task.
    prefixes = tuple(p for kind, matches, *_ in rules if kind == "document" for p in matches)
    numbers = moves.groupBy(F.col("id").alias("move_id")).agg(F.max_by("number", "write_date").alias("number")).filter(starts_with_any("number", prefixes))
    codes = accounts.select(F.col("id").alias("account_id"), "code")
    x = (
        lines.select("id", "write_date", "move_id", "account_id", "journal_id", "partner_id", first_key.alias("first_key"))
        .join(named, "first_key", "left").join(numbers, "move_id", "left").join(codes, "account_id", "left")
    )
    tests = {
        "account": lambda m: starts_with_any("code", m),
        "document": lambda m: starts_with_any("number", m),
        "journal": lambda m: F.coalesce(F.col("journal_id").isin(*m), F.lit(False)),
        "contact": lambda m: F.coalesce(F.col("partner_id").isin(*m), F.lit(False)),
    }
    x = x.withColumn("centre", F.col("dist_name")).withColumn("rule", F.lit(None).cast("string"))
    for kind, matches, centre, mode in rules:
        applies = tests[kind](matches) & (F.lit(mode == "overwrite") | F.col("centre").isNull())
        x = x.withColumns({
            "centre": F.when(applies, centre).otherwise(F.col("centre")),
            "rule": F.when(applies, f"{kind}:{','.join(map(str, matches))}").otherwise(F.col("rule")),
        })
    concept = F.coalesce(*[
        F.when(starts_with_any("code", (prefix,)) & (F.lit(centre is None) | (F.col("centre") == centre)), concept)
        for prefix, centre, concept in concepts
    ]) if concepts else F.lit(None).cast("string")
    ids = centres.groupBy("centre").agg(F.min("centre_id").alias("named_id"))
    return x.join(ids, "centre", "left").select(
        "id", "write_date", "dist_centre", F.when(F.col("centre") == F.col("dist_name"), F.col("dist_centre")).otherwise(F.col("named_id")).alias("cost_centre_id"),
        "rule", concept.alias("concept"),
    )


def key_account_scorecard(sales: DataFrame, budget_text: DataFrame, partners: DataFrame, products: DataFrame,
                          kits: DataFrame, key_accounts: list[int], as_of: dt.date, commercial: tuple[str, ...]) -> DataFrame:
    """Per key account: month-to-date attainment and distinct products bought over the non-kit portfolio.

    The owner is the budget's executive for that customer. An owner row sums
    its accounts' money and counts each product once, however many accounts buy it.
    """
    month = as_of.replace(day=1)
    names = partners.filter(F.col("id").isin(key_accounts)).select(F.col("id").alias("partner_id"), F.upper(F.trim("name")).alias("customer_key"))
    day = F.expr("try_to_date(trim(date), 'yyyy-MM-dd')")
    budget = (
        budget_text.withColumn("_day", day).filter(month_start("_day") == F.lit(month))
        .groupBy(F.upper(F.trim("customer")).alias("customer_key"))
        .agg(F.sum(F.coalesce(F.trim("amount").try_cast("decimal(18,4)"), F.lit(0))).alias("budget"), F.min("executive").alias("owner"))
    )
    portfolio_filter = F.lit(False)
    for p in commercial:
        portfolio_filter = portfolio_filter | F.col("code").startswith(p)
    portfolio = products.filter(portfolio_filter).join(kits.select(F.col("kit_id").alias("id")), "id", "left_anti").agg(F.count("*").alias("portfolio"))
    now = sales.filter((F.col("sale_date") >= F.lit(month)) & (F.col("sale_date") <= F.lit(as_of)))
    bought = now.groupBy("partner_id").agg(F.sum("net").alias("sales"), F.countDistinct("component_id").alias("products"))
    per = names.join(budget, "customer_key", "left").join(bought, "partner_id", "left").crossJoin(F.broadcast(portfolio))
    base = per.select(
        "owner", "partner_id", F.coalesce("sales", F.lit(0)).cast("decimal(18,4)").alias("sales"),
        F.col("budget").cast("decimal(18,4)").alias("budget"), F.coalesce("products", F.lit(0)).alias("products"), "portfolio",
    )
    owned = now.join(base.select("partner_id", "owner"), "partner_id").groupBy(F.col("owner").alias("_owner")).agg(
        F.countDistinct("component_id").alias("products")
    )
    owners = base.groupBy("owner").agg(
        F.lit(None).cast("bigint").alias("partner_id"), F.sum("sales").cast("decimal(18,4)").alias("sales"),
        F.sum("budget").cast("decimal(18,4)").alias("budget"), F.first("portfolio").alias("portfolio"),
    )
    owners = owners.join(owned, owners["owner"].eqNullSafe(owned["_owner"]), "left").drop("_owner").withColumn("products", F.coalesce("products", F.lit(0)))
    rows = base.withColumn("level", F.lit("account")).unionByName(owners.withColumn("level", F.lit("owner")))
    return rows.select(
        "level", "owner", "partner_id", "sales", "budget",
        F.when(F.col("budget") > 0, F.round(F.lit(100.0) * F.col("sales") / F.col("budget"), 1)).cast("decimal(10,1)").alias("attainment_pct"),
        "products", "portfolio",
        F.when(F.col("portfolio") > 0, F.col("products") / F.col("portfolio")).alias("portfolio_share"),
    )


def fill_invoice_headers(ledger: DataFrame, moves: DataFrame) -> DataFrame:
    """Each invoice line with the first non-null team, seller and customer type of its entry's versions and the signed total."""
    def newest_known(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("write_date")))

    heads = moves.groupBy(F.col("id").alias("move_id")).agg(
        newest_known("team").alias("team"), newest_known("seller_id").alias("seller_id"), newest_known("partner_type").alias("partner_type"),
    )
    totals = ledger.filter("is_receivable").groupBy("move_id").agg(F.sum(F.col("debit") - F.col("credit")).cast("decimal(18,4)").alias("signed_total"))
    lines = ledger.filter(F.col("move_type") == "out_invoice").select("line_id", "move_id", "product_id", "net")
    return lines.join(heads, "move_id", "left").join(totals, "move_id", "left")


def backfill_line_columns(ledger_roles: DataFrame, partner_dim: DataFrame, company_currency: str = "COP") -> DataFrame:
    """Update-only patch of loaded ledger rows: analytic customer, the line's total with tax, currency where missing, partner type."""
    return ledger_roles.select("line_id", "partner_id", "currency", "total", F.col("customer").alias("analytic_customer")).join(
        partner_dim.select("partner_id", "partner_type"), "partner_id", "left"
    ).select(
        "line_id", "analytic_customer", F.col("total").alias("tax_total"), F.coalesce("currency", F.lit(company_currency)).alias("currency"),
        F.col("currency").isNull().alias("currency_filled"), "partner_type",
    )


# An account-codes formula: included prefixes, each optionally followed by
# excluded prefixes in escaped brackets, e.g. "51\(5160,5165) + 5305".
FORMULA_TOKEN = r"(\d+)(?:\\\(([\d,]+)\))?"


def landed_reports(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report lines as kept in the rule sheets, in the shape ``report_tree_rules`` reads: its ``lines`` and ``candidates``."""
    lines = sheet.select(
        F.concat_ws(" ", "statement", "report_rank").alias("report_id"), F.col("id").alias("line_id"), "parent_id", "name", "formula",
        "statement", F.col("report_rank").alias("rank"),
    )
    return lines.drop("statement", "rank"), lines.select("statement", "rank", "report_id").distinct()


def report_tree_rules(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Flatten report trees into prefix rules with exclusions, leaf, parent and root.

    ``lines``: report_id, line_id, parent_id, name, formula (NULL on lines
    without account codes). ``candidates``: statement, rank, report_id; per
    statement the lowest-ranked report that has any formula is used. Each
    formula line gives one rule per included prefix; its exclusions are all
    prefixes bracketed anywhere in the formula. Leaf is the line's name,
    parent its parent's name (the leaf itself when it has none), root the
    top ancestor's name. Ancestors are found with a recursive query over the
    line table, whose size is that of the report layout, not of the ledger.
    """
    ruled = lines.filter(F.col("formula").isNotNull() & (F.trim("formula") != ""))
    chosen = (
        candidates.join(ruled.select("report_id").distinct(), "report_id", "left_semi")
        .groupBy("statement")
        .agg(F.min_by("report_id", "rank").alias("report_id"))
    )
    used = lines.join(chosen, "report_id", "left_semi").select("report_id", "line_id", "parent_id", "name")
    spark = lines.sparkSession
    chains = spark.sql(
        """
        WITH RECURSIVE up(report_id, line_id, anc_id, anc_name, depth) AS (
          SELECT report_id, line_id, line_id, name, 0 FROM {used}
          UNION ALL
          SELECT up.report_id, up.line_id, p.line_id, p.name, up.depth + 1
          FROM up JOIN {used} c ON c.report_id = up.report_id AND c.line_id = up.anc_id
          JOIN {used} p ON p.report_id = c.report_id AND p.line_id = c.parent_id
        )
        SELECT report_id, line_id,
               max_by(anc_name, depth) AS root,
               max(CASE WHEN depth = 1 THEN anc_name END) AS parent
        FROM up GROUP BY report_id, line_id
        """,
        used=used,
    )
    parsed = (
        ruled.join(chosen, "report_id", "inner")
        .select(
            "statement", "report_id", "line_id", F.col("name").alias("leaf"),
            F.regexp_extract_all("formula", F.lit(FORMULA_TOKEN), 1).alias("_inc"),
            F.regexp_extract_all("formula", F.lit(FORMULA_TOKEN), 2).alias("_exc"),
        )
        .withColumn(
            "exclusions",
            F.array_sort(F.array_distinct(F.filter(F.flatten(F.transform("_exc", lambda e: F.split(e, ","))), lambda x: x != ""))),
        )
    )
    return (
        parsed.join(chains, ["report_id", "line_id"])
        .select(
            "statement", "report_id", "line_id", F.explode(F.array_distinct("_inc")).alias("prefix"), "exclusions", "leaf",
            F.coalesce("parent", "leaf").alias("parent"), "root",
        )
    )


def rules_from_tree(flat: DataFrame) -> DataFrame:
    """Flattened report rules in the shape ``classify_accounts`` reads: section = root, concept = parent, detail = leaf."""
    return flat.select("prefix", "exclusions", F.col("root").alias("section"), F.col("parent").alias("concept"), F.col("leaf").alias("detail"))
