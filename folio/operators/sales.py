"""Net sales: revenue lines minus linked notes, dated to the invoice they correct.

Sales use the sale date: a credit note moves to the date of the invoice it
returns, a debit note to the date of the invoice behind the credit note it
cites. Kits are then exploded into their components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from folio.functions.columns import money, starts_with_any
from folio.settings import DEFAULT, Settings

# Unrounded amounts: a decimal(18,4) times a decimal(18,12) share is exact at this type.
EXACT = DecimalType(38, 16)

NET_SALES_COLUMNS = [
    "line_id", "linked_invoice_id", "move_id", "move_type", "partner_id", "product_id", "company_id",
    "date", "invoice_date", "sale_date", "quantity", "net", "net_with_vat", "receivable",
]


def entry_taxes(ledger: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per sales entry: revenue base, VAT, withholding and receivable total."""
    zero = F.lit(0).cast("decimal(18,4)")
    code = F.col("account_code")

    def total(cond, value):
        return F.coalesce(F.sum(F.when(cond, value).otherwise(zero)), zero).cast("decimal(18,4)")

    debit_minus_credit = F.col("debit") - F.col("credit")
    return (
        ledger.filter(F.col("is_sale"))
        .groupBy("move_id")
        .agg(
            total(F.col("account_class") == 4, F.col("net")).alias("base"),
            total(code.startswith(settings.vat_prefix), F.col("net")).alias("vat"),
            total(code.startswith(settings.withholding_prefix), debit_minus_credit).alias("withholding"),
            total(F.col("is_receivable"), debit_minus_credit).alias("total"),
        )
    )


def revenue_lines(closed: DataFrame) -> DataFrame:
    """Class-4 lines of sales entries that are not void."""
    return closed.filter((F.col("account_class") == 4) & F.col("is_sale") & ~F.col("is_void"))


def _with_product_code(lines: DataFrame, products: DataFrame) -> DataFrame:
    codes = products.select(F.col("id").alias("product_id"), F.col("code").alias("product_code"))
    return lines.join(codes, "product_id", "left")


def net_sales(
    closed: DataFrame,
    products: DataFrame,
    credit_bridge: DataFrame,
    debit_bridge: DataFrame,
    taxes: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Commercial revenue lines with credit notes fanned out per linked invoice.

    Unlinked credit and debit notes are left out (see ``excluded_notes``).
    Amounts with VAT and receivable scale the net by the entry's own tax
    ratios. Besides the published columns it keeps the entry header fields
    the marts need (document kind, partner type, seller, team).
    """
    lines = _with_product_code(revenue_lines(closed), products).filter(
        starts_with_any("product_code", settings.commercial_prefixes)
    )
    carry = ["line_id", "move_id", "move_type", "doc_kind", "partner_id", "product_id", "product_code",
             "company_id", "date", "invoice_date", "partner_type", "seller_id", "team"]
    invoices = lines.filter(F.col("doc_kind") == "invoice").select(
        *carry,
        F.lit(None).cast("bigint").alias("linked_invoice_id"),
        F.col("invoice_date").alias("sale_date"),
        F.col("quantity").cast(EXACT).alias("qty_exact"),
        F.col("net").cast(EXACT).alias("net_exact"),
    )
    cb = credit_bridge.select(
        F.col("note_id").alias("move_id"), F.col("invoice_id").alias("linked_invoice_id"), "share",
        F.col("sale_date").alias("bridge_date"),
    )
    credits = lines.filter(F.col("doc_kind") == "credit_note").join(cb, "move_id").select(
        *carry,
        "linked_invoice_id",
        F.col("bridge_date").alias("sale_date"),
        (-F.col("quantity") * F.col("share")).cast(EXACT).alias("qty_exact"),
        (F.col("net") * F.col("share")).cast(EXACT).alias("net_exact"),
    )
    db = debit_bridge.select(F.col("debit_note_id").alias("move_id"), F.col("sale_date").alias("bridge_date"))
    debits = lines.filter(F.col("doc_kind") == "debit_note").join(db, "move_id").select(
        *carry,
        F.lit(None).cast("bigint").alias("linked_invoice_id"),
        F.col("bridge_date").alias("sale_date"),
        F.col("quantity").cast(EXACT).alias("qty_exact"),
        F.col("net").cast(EXACT).alias("net_exact"),
    )
    rows = invoices.unionByName(credits).unionByName(debits)
    base = F.col("base")
    has_base = base.isNotNull() & (base != 0)
    net_d = F.col("net_exact").cast("double")
    return (
        rows.join(taxes.select("move_id", "base", "vat", "total"), "move_id", "left")
        .withColumn("quantity", money("qty_exact"))
        .withColumn("net", money("net_exact"))
        .withColumn(
            "net_with_vat",
            F.when(has_base, money(net_d * (F.lit(1.0) + F.col("vat").cast("double") / base.cast("double")))),
        )
        .withColumn("receivable", F.when(has_base, money(net_d * (F.col("total").cast("double") / base.cast("double")))))
        .drop("qty_exact", "net_exact", "base", "vat", "total")
    )


def excluded_notes(
    closed: DataFrame,
    products: DataFrame,
    posted: DataFrame,
    credit_bridge: DataFrame,
    debit_bridge: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Note lines that net sales leaves out, with the document each cites."""
    lines = _with_product_code(revenue_lines(closed), products)
    bridged_credit = credit_bridge.select(F.col("note_id").alias("move_id")).distinct()
    credit = (
        lines.filter((F.col("doc_kind") == "credit_note") & starts_with_any("product_code", settings.commercial_prefixes))
        .join(bridged_credit, "move_id", "left_anti")
        .select("line_id", "move_id", F.lit("credit_note").alias("kind"),
                F.col("reversed_entry_id").alias("cited_move_id"), F.col("net").alias("revenue"))
    )
    numbers = (
        posted.filter(F.col("doc_kind") == "credit_note")
        .groupBy(F.col("number").alias("cited"))
        .agg(F.min("id").alias("cited_move_id"))
    )
    debit = (
        lines.filter(F.col("doc_kind") == "debit_note")
        .join(debit_bridge.select(F.col("debit_note_id").alias("move_id")), "move_id", "left_anti")
        .withColumn("cited", F.trim(F.split_part(F.col("move_ref"), F.lit(","), F.lit(1))))
        .join(numbers, "cited", "left")
        .select("line_id", "move_id", F.lit("debit_note").alias("kind"), "cited_move_id", F.col("net").alias("revenue"))
    )
    return credit.unionByName(debit)


def component_prices(sales: DataFrame, kits: DataFrame) -> DataFrame:
    """Average unit price of non-kit products: sum(net) / sum(quantity) over positive quantities."""
    kit_ids = kits.select(F.col("kit_id").alias("product_id")).distinct()
    return (
        sales.filter(F.col("quantity") > 0)
        .join(kit_ids, "product_id", "left_anti")
        .groupBy("product_id")
        .agg((F.sum("net").cast("decimal(24,4)") / F.sum("quantity").cast("decimal(24,4)")).alias("_p"))
        .select("product_id", money("_p", 6, 24).alias("price"))
    )


def kit_weights(kits: DataFrame, prices: DataFrame) -> DataFrame:
    """Per kit and component: recipe quantity and the component's share of the kit value.

    The weight depends only on the kit and global prices, so it is computed
    once on the recipe table and joined to sales rows, instead of a window
    over every sales line.
    """
    weights = (
        kits.join(prices.select(F.col("product_id").alias("component_id"), "price"), "component_id", "left")
        .withColumn("weight", F.coalesce(F.col("price").cast("double"), F.lit(1.0)) * F.col("quantity").cast("double"))
    )
    total = weights.groupBy("kit_id").agg(
        F.sum("weight").alias("total_weight"), F.sum(F.col("quantity").cast("double")).alias("units"), F.count("*").alias("components")
    )
    # Where all components are free, units share the value; where there are none either, components do.
    by_price = F.try_divide(F.col("weight"), F.col("total_weight"))
    by_unit = F.try_divide(F.col("quantity").cast("double"), F.col("units"))
    return weights.join(total, "kit_id").select(
        "kit_id", "component_id", F.col("quantity").alias("bom_quantity"), F.coalesce(by_price, by_unit, 1 / F.col("components")).alias("ratio")
    )


def explode_kits(sales: DataFrame, kits: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per component for kit rows; other rows pass through with component = product.

    Units follow the recipe; net, net with VAT and receivable are shared by
    price weight, normalized per kit row (line and linked invoice), so a
    note split over several invoices keeps its full value.
    """
    weights = kit_weights(kits, prices)
    kit_ids = kits.select(F.col("kit_id").alias("product_id")).distinct()
    plain = sales.join(kit_ids, "product_id", "left_anti").withColumn("component_id", F.col("product_id"))

    def share(c: str):
        return money(F.col(c).cast("double") * F.col("ratio"))

    exploded = (
        sales.join(weights.withColumnRenamed("kit_id", "product_id"), "product_id")
        .withColumn("quantity", money(F.col("quantity") * F.col("bom_quantity")))
        .withColumn("net", share("net"))
        .withColumn("net_with_vat", share("net_with_vat"))
        .withColumn("receivable", share("receivable"))
        .drop("bom_quantity", "ratio")
    )
    return plain.unionByName(exploded)


def explode_kits_equal(sales: DataFrame, kits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Older kit rule: each component gets the kit's units and an equal split of its value.

    The split divides by the number of exploded rows sharing the kit product
    and entry. Kit-coded rows without a recipe are kept and marked dropped.
    """
    is_kit = F.coalesce(F.col("product_code").startswith(settings.kit_code_prefix), F.lit(False))
    recipe = kits.select(F.col("kit_id").alias("product_id"), "component_id")
    has_recipe = recipe.select("product_id").distinct().withColumn("_has_recipe", F.lit(True))
    base = ["line_id", "linked_invoice_id", "move_id", "product_id", "quantity", "net"]
    tagged = sales.select(*base, "product_code").join(has_recipe, "product_id", "left")
    plain = tagged.filter(~is_kit).select(*base, F.col("product_id").alias("component_id"), F.lit(False).alias("dropped"))
    dropped = tagged.filter(is_kit & F.col("_has_recipe").isNull()).select(
        *base, F.lit(None).cast("bigint").alias("component_id"), F.lit(True).alias("dropped")
    )
    rows = tagged.filter(is_kit & F.col("_has_recipe").isNotNull()).select(*base).join(recipe, "product_id")
    count = F.count("*").over(Window.partitionBy("product_id", "move_id"))
    exploded = rows.withColumn("net", money(F.col("net").cast("double") / count)).select(
        *base, "component_id", F.lit(False).alias("dropped")
    )
    return plain.unionByName(dropped).unionByName(exploded)



def reference_report(
    ledger: DataFrame, products: DataFrame, kits: DataFrame, partners: DataFrame, cities: DataFrame, settings: Settings = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """The analysts' sales lines, netted by reference, and the kits left out for want of a recipe.

    Customer, team and type are those of the first invoice (lowest id) that bears
    the number and product. A kit gives one row per component with the kit's units
    and an equal part of its value. ``cities``: partner_id, matched_city.
    """
    heads = (
        ledger.filter("account_class = 4 AND doc_kind = 'invoice'")
        .groupBy("number", "product_id")
        .agg(F.min_by(F.struct(F.col("move_invoice_date").alias("invoice_date"), F.col("move_partner_id").alias("partner_id"), "team", "partner_type"), "move_id").alias("head"))
    )
    sold = _with_product_code(net_by_reference(ledger).filter("number IS NOT NULL"), products).filter(
        starts_with_any("product_code", settings.commercial_prefixes)
    )
    recipes = kits.groupBy(F.col("kit_id").alias("product_id")).agg(F.collect_set("component_id").alias("components"))
    rows = sold.join(heads, ["number", "product_id"]).join(recipes, "product_id", "left").select("*", "head.*")
    no_recipe = F.col("components").isNull() & F.col("product_code").startswith(settings.kit_code_prefix)
    parts = F.coalesce("components", F.array("product_id"))
    customers = partners.select(F.col("id").alias("partner_id"), "parent_id").join(cities.select("partner_id", "matched_city"), "partner_id", "left")
    report = (
        rows.filter(~no_recipe)
        .withColumn("net", F.when(F.col("components").isNull(), F.col("net")).otherwise(money(F.col("net").cast("double") / F.size(parts))))
        .withColumn("component_id", F.explode(parts))
        .join(customers, "partner_id", "left")
        .select("number", "product_id", "component_id", "invoice_date", "partner_id", F.coalesce("parent_id", "partner_id").alias("customer_id"),
                F.col("matched_city").alias("city"), "team", "partner_type", "quantity", "net")
    )
    return report, rows.filter(no_recipe).select("number", "product_id", "product_code", "invoice_date", "quantity", "net")


def net_by_reference(ledger: DataFrame) -> DataFrame:
    """Older netting: credit-note lines subtract from the invoice named after ':' in their reference."""
    class4 = ledger.filter(F.col("account_class") == 4)
    invoices = (
        class4.filter(F.col("doc_kind") == "invoice")
        .groupBy("number", "product_id")
        .agg(F.sum("quantity").alias("inv_qty"), F.sum("net").alias("inv_net"))
    )
    notes = (
        class4.filter((F.col("doc_kind") == "credit_note") & (F.instr(F.col("move_ref"), ":") > 0))
        .withColumn("number", F.trim(F.expr("substring(move_ref, instr(move_ref, ':') + 1)")))
        .groupBy("number", "product_id")
        .agg(F.sum("quantity").alias("note_qty"), F.sum("net").alias("note_net"))
    )
    zero = F.lit(0).cast("decimal(18,4)")
    matched = F.col("note_net").isNotNull() | F.col("note_qty").isNotNull()
    return (
        invoices.join(notes, ["number", "product_id"], "left")
        .select(
            "number", "product_id",
            (F.coalesce("inv_qty", zero) - F.coalesce("note_qty", zero)).cast("decimal(18,4)").alias("quantity"),
            (F.coalesce("inv_net", zero) + F.coalesce("note_net", zero)).cast("decimal(18,4)").alias("net"),
            matched.alias("affected"),
        )
        .filter(F.col("quantity") > 0)
    )


def implied_fx(ledger: DataFrame) -> DataFrame:
    """Implied rate of foreign-currency invoices: receivable total over line totals."""
    invoices = ledger.filter(F.col("move_type") == "out_invoice")
    per_move = invoices.groupBy("move_id").agg(
        F.max(F.when(F.col("currency") == "USD", 1).otherwise(0)).alias("_usd"),
        F.sum(F.when(F.col("is_receivable"), F.col("debit") - F.col("credit"))).alias("_recv"),
        F.sum(F.when(F.col("account_class") == 4, F.col("total"))).alias("_lines"),
    ).filter("_usd = 1")
    has_rate = F.col("_lines").isNotNull() & (F.col("_lines") != 0)
    ratio = F.col("_recv").cast("double") / F.col("_lines").cast("double")
    return (
        invoices.filter(F.col("account_class") == 4)
        .join(per_move, "move_id")
        .select(
            "line_id", "move_id",
            F.when(has_rate, money(ratio, 6, 24)).alias("rate"),
            F.when(has_rate, money(F.col("subtotal").cast("double") * ratio)).alias("subtotal_cop"),
            F.when(has_rate, money(F.col("total").cast("double") * ratio)).alias("total_cop"),
        )
    )


# Reference SQL (DuckDB) for the tests.
def _sales_sql(tail: str) -> str:
    from folio.operators.documents import CLOSE_CTES
    from folio.operators.ledger import LEDGER_CTE

    return LEDGER_CTE + CLOSE_CTES + SALES_CTES + tail


SALES_CTES = """
, taxes AS (
  SELECT move_id,
         sum(CASE WHEN cls = 4 THEN net ELSE 0 END) AS base,
         sum(CASE WHEN account_code LIKE '2408%' THEN net ELSE 0 END) AS vat,
         sum(CASE WHEN account_code LIKE '1355%' THEN debit - credit ELSE 0 END) AS withholding,
         sum(CASE WHEN is_receivable THEN debit - credit ELSE 0 END) AS total
  FROM ledger WHERE is_sale GROUP BY move_id),
slines AS (
  SELECT c.* FROM closed c JOIN products p ON p.id = c.product_id
  WHERE c.cls = 4 AND c.is_sale AND NOT c.is_void AND (p.code LIKE 'HC%' OR p.code LIKE 'SP%' OR p.code LIKE 'KT%')),
srows AS (
  SELECT line_id, NULL::BIGINT AS linked_invoice_id, move_id, move_type, partner_id, product_id, company_id, date, invoice_date,
         invoice_date AS sale_date, quantity::DOUBLE AS q, net::DOUBLE AS n
  FROM slines WHERE doc_kind = 'invoice'
  UNION ALL
  SELECT l.line_id, b.invoice_id, l.move_id, l.move_type, l.partner_id, l.product_id, l.company_id, l.date, l.invoice_date,
         b.sale_date, -l.quantity::DOUBLE * b.share, l.net::DOUBLE * b.share
  FROM slines l JOIN bridge b ON b.note_id = l.move_id WHERE l.doc_kind = 'credit_note'
  UNION ALL
  SELECT l.line_id, NULL::BIGINT, l.move_id, l.move_type, l.partner_id, l.product_id, l.company_id, l.date, l.invoice_date,
         db.sale_date, l.quantity::DOUBLE, l.net::DOUBLE
  FROM slines l JOIN dbridge db ON db.debit_note_id = l.move_id WHERE l.doc_kind = 'debit_note'),
net_sales AS (
  SELECT line_id, linked_invoice_id, move_id, move_type, partner_id, product_id, company_id, date, invoice_date, sale_date,
         round(q, 4) AS quantity, round(n, 4) AS net,
         CASE WHEN t.base <> 0 THEN round(n * (1 + t.vat::DOUBLE / t.base::DOUBLE), 4) END AS net_with_vat,
         CASE WHEN t.base <> 0 THEN round(n * t.total::DOUBLE / t.base::DOUBLE, 4) END AS receivable
  FROM srows LEFT JOIN taxes t USING (move_id))
"""

NET_SALES_SQL = _sales_sql("SELECT * FROM net_sales")
ENTRY_TAXES_SQL = _sales_sql("SELECT move_id, base, vat, withholding, total FROM taxes")
REVENUE_LINES_SQL = _sales_sql("""
SELECT line_id, move_id, move_type, product_id, partner_id, date, net AS revenue FROM closed
WHERE cls = 4 AND move_type IN ('out_invoice', 'out_refund') AND NOT is_void
""")

KITS_CTE = """
, ph AS (SELECT * FROM bom_lines WHERE bom_type = 'phantom'),
cover AS (
  SELECT kit_product_id AS kit_id, * FROM ph WHERE kit_product_id IS NOT NULL
  UNION ALL
  SELECT p.id AS kit_id, ph.* FROM ph JOIN products p ON p.template_id = ph.template_id WHERE ph.kit_product_id IS NULL),
chosen AS (SELECT kit_id, max(bom_id) AS bom_id FROM cover GROUP BY kit_id),
kits AS (
  SELECT c.kit_id, c.component_id,
         round(sum(c.quantity / CASE WHEN coalesce(c.batch_quantity, 0) = 0 THEN 1 ELSE c.batch_quantity END), 6) AS quantity
  FROM cover c JOIN chosen USING (kit_id, bom_id) GROUP BY ALL),
prices AS (
  SELECT product_id, round(sum(net)::DOUBLE / sum(quantity)::DOUBLE, 6) AS price FROM net_sales
  WHERE quantity > 0 AND product_id NOT IN (SELECT kit_id FROM kits) GROUP BY product_id),
weights AS (
  SELECT k.kit_id, k.component_id, k.quantity AS bq, coalesce(p.price, 1.0) * k.quantity AS w
  FROM kits k LEFT JOIN prices p ON p.product_id = k.component_id),
exploded AS (
  SELECT s.line_id, s.linked_invoice_id, s.move_id, s.move_type, s.partner_id, s.product_id, s.company_id, s.date, s.invoice_date,
         s.sale_date, s.quantity, s.net, s.net_with_vat, s.receivable, s.product_id AS component_id
  FROM net_sales s WHERE s.product_id NOT IN (SELECT kit_id FROM kits)
  UNION ALL
  SELECT s.line_id, s.linked_invoice_id, s.move_id, s.move_type, s.partner_id, s.product_id, s.company_id, s.date, s.invoice_date,
         s.sale_date, round(s.quantity * w.bq, 4),
         round(s.net * w.w / sum(w.w) OVER (PARTITION BY s.line_id, s.linked_invoice_id), 4),
         round(s.net_with_vat * w.w / sum(w.w) OVER (PARTITION BY s.line_id, s.linked_invoice_id), 4),
         round(s.receivable * w.w / sum(w.w) OVER (PARTITION BY s.line_id, s.linked_invoice_id), 4),
         w.component_id
  FROM net_sales s JOIN weights w ON w.kit_id = s.product_id)
"""

COMPONENT_PRICES_SQL = _sales_sql(KITS_CTE + "SELECT product_id, price FROM prices")
EXPLODE_KITS_SQL = _sales_sql(KITS_CTE + "SELECT * FROM exploded")
NET_BY_REFERENCE_SQL = _sales_sql("""
, inv AS (
  SELECT number, product_id, sum(quantity) AS q, sum(net) AS n FROM ledger
  WHERE cls = 4 AND doc_kind = 'invoice' GROUP BY ALL),
nts AS (
  SELECT trim(substr(move_ref, strpos(move_ref, ':') + 1)) AS number, product_id, sum(quantity) AS q, sum(net) AS n FROM ledger
  WHERE cls = 4 AND doc_kind = 'credit_note' AND strpos(move_ref, ':') > 0 GROUP BY ALL)
SELECT i.number, i.product_id, i.q - coalesce(n.q, 0) AS quantity, i.n + coalesce(n.n, 0) AS net, n.number IS NOT NULL AS affected
FROM inv i LEFT JOIN nts n ON n.number = i.number AND n.product_id = i.product_id
WHERE i.q - coalesce(n.q, 0) > 0
""")
