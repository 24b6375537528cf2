"""Runnable reports and jobs: each function takes a session and a folder of landing tables.

These are what a scheduler or notebook calls. Each opens the warehouse
over ``root`` (shared steps are materialized once per session), applies the
operators and returns a DataFrame with the published columns. Functions
named ``*_job`` in ``folio.plans.jobs`` are the writing counterparts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.functions.columns import fold
from folio.functions.holidays import colombian_holidays
from folio.operators import (
    entities,
    classification, coverage, dimensions, ledger as ledger_ops, marketing, marts, quality, panel, receivables, reconcile, records, retail, sales,
    statements, web,
)
from folio.plans import jobs
from folio.plans.storage import materialize, new_location
from folio.plans.warehouse import Warehouse
from folio.streaming import loads

AS_OF_YEAR_END = dt.date(2025, 12, 31)
AS_OF_COVERAGE = dt.date(2025, 11, 20)
CALENDAR = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.open(spark, root)


def _marts_input(w: Warehouse) -> DataFrame:
    return marts.with_headers(w.sales_fact, w.latest_moves)


# Loading -------------------------------------------------------------------
def ledger_batch_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ledger_batch_load(spark, root, calendar=CALENDAR)


def ledger_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """What half a year of late changes did to each month of a ledger loaded on July 1, 2025."""
    return jobs.ledger_incremental_load(spark, root, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))


def ledger_stream_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.ledger_stream_load(spark, root, new_location(spark, "ledger_stream"))


def ledger_range_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ledger_range_rebuild(spark, root, dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def changes_since_marks(spark: SparkSession, root: str) -> DataFrame:
    mark = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
    return ledger_ops.changes_since(_w(spark, root).move_lines, mark)


def heal_dimensions(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return ledger_ops.heal_dimensions(w.ledger, w.partners, w.products, w.ledger_accounts, *CALENDAR)


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    return jobs.quarantine_load(spark, root)


def budget_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.budget_load(spark, root)


# Close ---------------------------------------------------------------------
def cancelled_credit_notes(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).close.cancelled


def reversal_flags(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).close.flags


def credit_note_bridge(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).close.credit_bridge


def debit_note_bridge(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).close.debit_bridge


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).close.fingerprints


def mirror_reversals(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).close.void_moves


def ledger_close(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ledger_close(spark, root)


# Sales ---------------------------------------------------------------------
def net_sales(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).net_sales


def entry_taxes(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).taxes


def revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_lines(_w(spark, root).close.closed).select(
        "line_id", "move_id", "move_type", "product_id", "partner_id", "date", F.col("net").alias("revenue")
    )


def excluded_notes(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    c = w.close
    return sales.excluded_notes(c.closed, w.products, w.posted, c.credit_bridge, c.debit_bridge)


def component_prices(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).prices


def explode_kits(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).exploded.select(*sales.NET_SALES_COLUMNS, "component_id")


def sales_fact_build(spark: SparkSession, root: str) -> DataFrame:
    return jobs.sales_fact_build(spark, root)


def explode_kits_equal(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return sales.explode_kits_equal(w.net_sales_full, w.kits)


def net_by_reference(spark: SparkSession, root: str) -> DataFrame:
    return sales.net_by_reference(_w(spark, root).ledger)



def sales_report_build(spark: SparkSession, root: str) -> DataFrame:
    """The analysts' monthly sales report, from reference netting, with kits split equally."""
    w = _w(spark, root)
    cities = match_cities(spark, root)
    return jobs.sales_report_build(*sales.reference_report(w.ledger, w.products, w.kits, w.partners, cities))


def implied_fx(spark: SparkSession, root: str) -> DataFrame:
    return sales.implied_fx(_w(spark, root).ledger)


# Sales marts ---------------------------------------------------------------
def sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_mart(marts.sales_daily(_marts_input(_w(spark, root))), "sales_daily")


def sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_mart(marts.sales_monthly(_w(spark, root).sales_fact), "sales_monthly")


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return marts.sales_kpis(_w(spark, root).sales_fact)


def budget_monthly(spark: SparkSession, root: str) -> DataFrame:
    return marts.budget_monthly(_w(spark, root).budget_text)


def sales_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marts.sales_vs_budget(w.sales_fact, marts.budget_monthly(w.budget_text))


def kit_sales(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marts.kit_sales(w.net_sales, w.kits)


def customer_first_last(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_first_last(_w(spark, root).sales_fact)



def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_cohorts(_w(spark, root).sales_fact)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return marts.bought_together(_w(spark, root).net_sales_full)


def repurchase(spark: SparkSession, root: str) -> DataFrame:
    return marts.repurchase(_w(spark, root).sales_fact)


def customer_product_history(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_product_history(_w(spark, root).sales_fact)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_customers(_w(spark, root).net_sales, 1, 2025, 6, 10)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return marts.sales_by_category(_w(spark, root).sales_fact, 1, 2025, 6)


def product_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_month_matrix(_w(spark, root).sales_fact, "units")


def product_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_lifecycle(_w(spark, root).products, AS_OF_YEAR_END)


def promo_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    return marts.promo_qualifiers(_w(spark, root).sales_fact, ["Mayorista", "Distribuidor"], 5_000_000)


def product_costing(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marts.product_costing(w.net_sales, w.products, w.kits)


# Dimensions ----------------------------------------------------------------
def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.calendar(_w(spark, root).move_lines)


def account_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.account_hierarchy(_w(spark, root).ledger_accounts)


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return dimensions.product_dimension(w.products, w.kits)


def partner_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).partner_dim


def barcode_audit(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.barcode_audit(_w(spark, root).products)


def kit_components(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).kits


def cost_centre_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.cost_centre_dimension(_w(spark, root).analytic_accounts)


def partner_lookup(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.partner_lookup(_w(spark, root).partners)


def canonical_accounts(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return dimensions.canonical_accounts(w.ledger_accounts, w.ledger)


def analytic_roles(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return dimensions.analytic_roles(w.move_lines, w.analytic_accounts).select("id", "write_date", *dimensions.ROLE_COLUMNS)


# Statements ----------------------------------------------------------------
def _trial(w: Warehouse) -> DataFrame:
    return statements.trial_balance(w.ledger)


def trial_balance(spark: SparkSession, root: str) -> DataFrame:
    return _trial(_w(spark, root))


def balance_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.balance_monthly(_trial(w), w.ledger_accounts)


def pnl_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.pnl_monthly(_trial(w), w.ledger_accounts)


def pnl_subtotals(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.pnl_subtotals(_trial(w), w.ledger_accounts)


def cash_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.cash_flow_monthly(_trial(w), w.ledger_accounts)


def pnl_detail(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.pnl_detail(w.ledger, w.partners, dimensions.product_dimension(w.products, w.kits))


def partner_profit(spark: SparkSession, root: str) -> DataFrame:
    return statements.partner_profit(_w(spark, root).ledger)


def cost_centre_pnl(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.cost_centre_pnl(w.ledger_roles, w.analytic_accounts)


def channel_pnl(spark: SparkSession, root: str) -> DataFrame:
    return statements.channel_pnl(_w(spark, root).ledger_roles)


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return statements.period_comparison(_trial(_w(spark, root)))


def income_statement(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.income_statement(_trial(w), w.ledger_accounts, 1, 2025, None)


def balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return statements.balance_sheet(_trial(w), w.ledger_accounts, 1, AS_OF_YEAR_END)


# Receivables ---------------------------------------------------------------
def open_receivables(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return receivables.open_receivables(w.ledger, w.partners).drop("invoice_date")


def _aged(w: Warehouse) -> DataFrame:
    return receivables.age_receivables(receivables.open_receivables(w.ledger, w.partners), AS_OF_YEAR_END)


def age_receivables(spark: SparkSession, root: str) -> DataFrame:
    return _aged(_w(spark, root))



def payment_days(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return receivables.payment_days(w.ledger, w.reconciliations)


def aging_matrix(spark: SparkSession, root: str) -> DataFrame:
    return receivables.aging_matrix(_aged(_w(spark, root)))


def delinquency_indices(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return receivables.delinquency_indices(receivables.aging_matrix(_aged(w)), w.partner_dim)


def aging_export_by_type(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    aged = _aged(w).join(w.partner_dim.select("partner_id", "partner_type"), "partner_id", "left")
    return jobs.aging_export_by_type(spark, root, aged)


# Coverage ------------------------------------------------------------------
def _status(w: Warehouse):
    status = coverage.customer_status(w.sales_fact, w.products, AS_OF_COVERAGE)
    return status, coverage.partner_zones(w.partners, w.partner_dim)


def zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage.zone_coverage(*_status(_w(spark, root)))


def pareto_customers(spark: SparkSession, root: str) -> DataFrame:
    return coverage.pareto_customers(*_status(_w(spark, root)))


def top_lapsed(spark: SparkSession, root: str) -> DataFrame:
    status, zones = _status(_w(spark, root))
    return coverage.top_lapsed(coverage.pareto_customers(status, zones), status, 5)


def product_penetration(spark: SparkSession, root: str) -> DataFrame:
    return coverage.product_penetration(*_status(_w(spark, root)))


def seller_call_list(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    status, zones = _status(w)
    return coverage.seller_call_list(status, zones, w.latest_moves)


# The zone that the budget plans each department in.
SALES_ZONES = (
    ("ANTIOQUIA", "ANTIOQUIA"), ("ATLANTICO", "COSTA"), ("BOLIVAR", "COSTA"), ("BOYACA", "CENTRO"), ("CUNDINAMARCA", "CENTRO"),
    ("META", "ORIENTE"), ("NARINO", "SUR"), ("RISARALDA", "OCCIDENTE"), ("SANTANDER", "ORIENTE"), ("VALLE DEL CAUCA", "OCCIDENTE"),
)


def zone_attainment(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    zones = coverage.partner_zones(w.partners, w.partner_dim)
    budget = w.budget_text.select(
        F.trunc(F.expr("try_to_date(trim(date), 'yyyy-MM-dd')"), "month").alias("month"), "zone",
        F.coalesce(F.trim("amount").try_cast("decimal(18,4)"), F.lit(0)).alias("budget"),
    )
    regions = F.create_map(*[F.lit(x) for pair in SALES_ZONES for x in pair])
    department = F.upper(fold(F.trim("zone")))
    zones = zones.withColumn("zone", F.coalesce(F.try_element_at(regions, department), F.col("zone")))
    holidays = spark.createDataFrame([(day,) for day in colombian_holidays(AS_OF_COVERAGE.year)], "date date")
    return coverage.zone_attainment(w.sales_fact, zones, budget, holidays, AS_OF_COVERAGE)


# Retail --------------------------------------------------------------------
def _sellout(w: Warehouse) -> DataFrame:
    return retail.harmonize_sellout(w.retail_files, w.products, w.kits)


def _stock(w: Warehouse) -> DataFrame:
    return retail.harmonize_inventory(w.retail_files, w.products)


def harmonize_sellout(spark: SparkSession, root: str) -> DataFrame:
    return _sellout(_w(spark, root))


def harmonize_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _stock(_w(spark, root))


def retail_files_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.retail_files_load(spark, root)


def store_catalog(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return retail.store_catalog(_sellout(w), _stock(w), w.retail_files)


def _monthly(w: Warehouse) -> DataFrame:
    return retail.sellout_monthly(_sellout(w), retail.retailer_partners(w.spark, w.settings))


def sell_through(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return retail.sell_through(_monthly(w), w.exploded, retail.retailer_partners(spark, w.settings))


def entry_dimensions(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return dimensions.entry_dimensions(w.latest_moves, w.settings.debit_note_journals)


def match_cities(spark: SparkSession, root: str) -> DataFrame:
    """Partner cities matched to the official names and aliases in the rule sheets."""
    w = _w(spark, root)
    return entities.match_cities(w.partners, jobs.kind_of(w.rule_sheets, "gazetteer"), jobs.kind_of(w.rule_sheets, "city_aliases"))


def sellout_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _monthly(_w(spark, root))


def inventory_fill(spark: SparkSession, root: str) -> DataFrame:
    return retail.inventory_fill(_stock(_w(spark, root)))


def store_coverage(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return retail.store_coverage(retail.store_catalog(_sellout(w), _stock(w), w.retail_files), _sellout(w))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return retail.demand_forecast(_monthly(_w(spark, root)))


def replenishment(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return retail.replenishment(_stock(w), retail.demand_forecast(_monthly(w)), 15)


def stock_risk(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    plan = retail.replenishment(_stock(w), retail.demand_forecast(_monthly(w)), 15)
    return retail.stock_risk(plan, _stock(w))


def retail_control_totals(spark: SparkSession, root: str) -> DataFrame:
    return jobs.write_mart(retail.retail_control_totals(_w(spark, root).retail_files), "retail_control_totals")


# Marketing -----------------------------------------------------------------
def fx_daily(spark: SparkSession, root: str) -> DataFrame:
    return marketing.fx_daily(_w(spark, root).fx_rates, *CALENDAR)


def ad_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    return marketing.ad_spend_daily(_w(spark, root).ad_spend_text)


def mapping_sheets_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.mapping_sheets_load(spark, root)


def ad_spend_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ad_spend_load(spark, root)


def ad_spend_restate_stream(spark: SparkSession, root: str) -> DataFrame:
    return loads.ad_spend_restate_stream(spark, root, new_location(spark, "ad_spend_stream"))


def spend_in_usd(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marketing.spend_in_usd(marketing.ad_spend_daily(w.ad_spend_text), marketing.fx_daily(w.fx_rates, *CALENDAR))


def engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    return marketing.engagement_profile(_w(spark, root).events, "-05:00")


# Quality -------------------------------------------------------------------
def audit_credit_bridge(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return quality.audit_credit_bridge(w.close.credit_bridge, w.ledger)


def audit_credited_invoices(spark: SparkSession, root: str) -> DataFrame:
    c = _w(spark, root).close
    return quality.audit_credited_invoices(c.doc_revenue, c.credit_bridge, c.void_moves)


def sale_date_shift(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return quality.sale_date_shift(w.net_sales, w.net_sales_full)


def reconcile_sales(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    gross, notes = reconcile.older_sales_export(w.ledger, w.products, w.settings)
    return reconcile.reconcile_sales(w.net_sales_full, gross, notes, reconcile.void_revenue(w.close.closed, w.products, w.settings))


def reconcile_returns(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    ledger_side = reconcile.ledger_returns(w.net_sales, w.latest_moves, w.products)
    outside = reconcile.older_returns_export(w.ledger, w.products, w.settings)
    return reconcile.reconcile_returns(ledger_side, outside, reconcile.invoice_states(w.close.closed))


def analytic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return quality.analytic_anomalies(w.ledger_roles, w.analytic_accounts)


def ledger_health(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return quality.ledger_health(w.ledger, w.move_lines)


def clean_contacts(spark: SparkSession, root: str) -> DataFrame:
    return quality.clean_contacts(_w(spark, root).partners)


# Classification -------------------------------------------------------------
def account_reporting_tags(spark: SparkSession, root: str) -> DataFrame:
    return classification.account_reporting_tags(_w(spark, root).ledger_accounts)


def report_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the preferred balance and income reports as rules on account codes."""
    return classification.report_tree_rules(*classification.landed_reports(jobs.kind_of(_w(spark, root).rule_sheets, "report_lines")))


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The line of the company's reports that each account belongs to."""
    rules = classification.rules_from_tree(materialize(report_tree_rules(spark, root), "report_rules"))
    return classification.classify_accounts(_w(spark, root).ledger_accounts, rules)


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Applies the manual corrections to every table they name and reports what became of each."""
    return jobs.corrections_load(spark, root)


def _sales_lines(w: Warehouse) -> DataFrame:
    return w.ledger_roles.filter(F.col("is_sale") & (F.col("account_class") == 4))


def customer_category(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.customer_category(_sales_lines(w), w.partners, w.analytic_accounts)


def export_ledger(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    lines = _sales_lines(w)
    categorized = classification.customer_category(lines, w.partners, w.analytic_accounts)
    return classification.export_ledger(categorized, lines, w.partners, w.analytic_accounts)


def assign_territory(spark: SparkSession, root: str) -> DataFrame:
    return classification.assign_territory(_w(spark, root).partners)


# Collectors by customer type, key accounts by customer, everyone else the default.
COLLECTOR_RULES = (
    ("Grandes superficies", None, "key_accounts_desk"),
    ("Distribuidor", None, "channel_desk"),
    ("Mayorista", None, "channel_desk"),
    ("Exportacion", None, "export_desk"),
    (None, 1, "key_accounts_desk"),
    (None, 2, "key_accounts_desk"),
)


def assign_collectors(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    rules = spark.createDataFrame(list(COLLECTOR_RULES), "partner_type string, partner_id bigint, collector string")
    items = receivables.open_receivables(w.ledger, w.partners).join(w.partner_dim.select("partner_id", "partner_type"), "partner_id", "left")
    return receivables.assign_collectors(items, rules, "general_desk").select("line_id", "move_id", "partner_id", "partner_type", "residual", "collector")


def budget_collections(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.budget_collections(w.budget_text, w.partners, advance_share=0.3)


def roll_forward_balances(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.roll_forward_balances(_trial(w), w.ledger_accounts, classification.account_reporting_tags(w.ledger_accounts))


def impute_cost_centres(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.impute_cost_centres(w.move_lines, w.moves, w.ledger_accounts, w.analytic_accounts)


def key_account_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.key_account_scorecard(
        w.sales_fact, w.budget_text, w.partners, w.products, w.kits, list(range(1, 9)), AS_OF_COVERAGE, w.settings.commercial_prefixes
    )


def fill_invoice_headers(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.fill_invoice_headers(w.ledger, w.moves)


def backfill_line_columns(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return classification.backfill_line_columns(w.ledger_roles, w.partner_dim)


# Restatements and appends -----------------------------------------------------
PAST_CLOSE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def append_newer(spark: SparkSession, root: str) -> DataFrame:
    return jobs.append_newer_load(spark, root, PAST_CLOSE).select(
        "line_id", "origin", "move_id", "account_id", "date", "net", "residual", "write_date"
    )


def restated_months(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marts.restated_months(w.landed_before(PAST_CLOSE).net_sales, w.net_sales)


def duplicate_partners(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return dimensions.duplicate_partners(w.partners, w.net_sales)


# Market panel -------------------------------------------------------------------
def reclassify_brands(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return panel.reclassify_brands(w.market_panel, jobs.kind_of(w.rule_sheets, "brand_aliases"))


def market_panel_load(spark: SparkSession, root: str) -> DataFrame:
    return jobs.market_panel_load(spark, root)


def panel_weekly(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_weekly(panel.panel_items(reclassify_brands(spark, root)))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    weekly = panel_weekly(spark, root)
    return panel.market_share(weekly, panel.main_category_peers(weekly))


def market_growth(spark: SparkSession, root: str) -> DataFrame:
    return panel.market_growth(panel_weekly(spark, root))


# Web shop and social media --------------------------------------------------------
def _feed(w: Warehouse, kind: str) -> DataFrame:
    return jobs.kind_of(w.web_feeds, kind)


def web_daily(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return web.web_daily(_feed(w, "shop_orders"), _feed(w, "web_traffic"), _feed(w, "web_search"))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return web.channel_attribution(_feed(w, "channel_sales"), marketing.ad_spend_daily(w.ad_spend_text))


def commenter_ranking(spark: SparkSession, root: str) -> DataFrame:
    return web.commenter_ranking(_feed(_w(spark, root), "social_comments"))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Gateway payments against shop orders, and shop orders against web-shop invoices."""
    w = _w(spark, root)
    orders = _feed(w, "shop_orders")
    invoices = w.posted.filter("doc_kind = 'invoice'").select(F.col("id").alias("move_id"), "number", "ref").join(w.taxes, "move_id")
    return web.reconcile_payments(_feed(w, "gateway_payments"), orders).unionByName(web.reconcile_orders(orders, invoices))


def shipping_audit(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return web.shipping_audit(_feed(w, "shop_orders"), w.settings.commercial_prefixes)


# Filed records ----------------------------------------------------------------------
def _filed(w: Warehouse, kind: str) -> DataFrame:
    return jobs.kind_of(w.filed_records, kind)


def best_registry_record(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return records.best_registry_record(w.partners, _filed(w, "registry_records"))


def enrich_by_tax_id(spark: SparkSession, root: str) -> DataFrame:
    """Partner segment files with the partners of the same tax id; the match rate per file is written beside."""
    w = _w(spark, root)
    segments = _filed(w, "partner_segments").select("id", "source_file", "tax_id", "name", "city", "segment")
    partners = w.partners.select("id", "tax_id", "name", "city", "country")
    jobs.write_table(records.enrichment_report(segments, partners), "enrichment_report")
    return records.enrich_by_tax_id(segments, partners, "_partner")


def withholding_certificates(spark: SparkSession, root: str) -> DataFrame:
    return records.withholding_certificates(_filed(_w(spark, root), "certificate_pages"))


def payslip_lines(spark: SparkSession, root: str) -> DataFrame:
    headers = records.payslip_headers(_filed(_w(spark, root), "payslips"))
    return headers.drop("words").join(records.payslip_lines(headers), "slip_id")


def payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    headers = records.payslip_headers(_filed(_w(spark, root), "payslips"))
    return records.payroll_summary(headers, records.payslip_lines(headers))


# Every mart, each after those it builds on.
MARTS = {
    "budget_monthly": budget_monthly,
    "sales_kpis": sales_kpis,
    "sales_daily": sales_daily,
    "sales_monthly": sales_monthly,
    "sales_vs_budget": sales_vs_budget,
    "kit_sales": kit_sales,
    "customer_first_last": customer_first_last,
    "repurchase": repurchase,
    "trial_balance": trial_balance,
    "pnl_detail": pnl_detail,
    "balance_monthly": balance_monthly,
    "pnl_monthly": pnl_monthly,
    "partner_profit": partner_profit,
    "cost_centre_pnl": cost_centre_pnl,
    "channel_pnl": channel_pnl,
    "panel_weekly": panel_weekly,
    "sellout_monthly": sellout_monthly,
    "inventory_fill": inventory_fill,
    "store_catalog": store_catalog,
    "open_receivables": open_receivables,
    "spend_in_usd": spend_in_usd,
    "web_daily": web_daily,
    "channel_attribution": channel_attribution,
    "cash_flow_monthly": cash_flow_monthly,
}


def marts_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.marts_refresh(spark, root, MARTS, unlogged=("cash_flow_monthly",))
