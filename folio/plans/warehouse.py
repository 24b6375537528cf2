"""The warehouse as a lazy bundle of DataFrames over one folder of landing tables.

Each property builds a logical plan once and hands the same DataFrame to
every consumer. A materializing warehouse (``Warehouse.open``) checkpoints
the steps many queries read (ledger, bridges, net sales, exploded sales)
on first use; jobs in ``folio.plans.jobs`` write tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from folio.operators import dimensions, documents, ledger as ledger_ops, sales as sales_ops
from folio.plans.storage import materialize
from folio.settings import DEFAULT, Settings
from folio.sources.tables import read_table

TABLES = (
    "moves", "move_lines", "reconciliations", "partners", "ledger_accounts", "analytic_accounts",
    "products", "bom_lines", "budget_text", "retail_files", "fx_rates", "ad_spend_text", "events",
    "market_panel", "rule_sheets", "web_feeds", "filed_records",
)


_OPEN: dict[tuple[str, str], "Warehouse"] = {}


class KeptClose:
    """The close of a materializing warehouse: ``documents.Close``, with each step built when first read.

    What later steps read again is checkpointed. Document revenue is one row
    per sales entry; cancelled notes, reversal flags, fingerprints and the
    audits all start from it instead of re-aggregating the ledger. The closed
    ledger isn't: it is the kept ledger with marks from the small kept steps,
    so readers join these to the lines and columns they need.
    """

    def __init__(self, warehouse: Warehouse):
        self._w = warehouse

    @cached_property
    def doc_revenue(self) -> DataFrame:
        return self._w._keep(documents.document_revenue(self._w.ledger), "document_revenue")

    @cached_property
    def cancelled(self) -> DataFrame:
        return documents.cancelled_credit_notes(self.doc_revenue)

    @cached_property
    def flags(self) -> DataFrame:
        return documents.reversal_flags(self.doc_revenue, self.cancelled)

    @cached_property
    def fingerprints(self) -> DataFrame:
        return documents.document_fingerprints(self._w.ledger, self.doc_revenue)

    @cached_property
    def credit_bridge(self) -> DataFrame:
        w = self._w
        return w._keep(documents.credit_note_bridge(w.posted, w.ledger, w.reconciliations), "credit_note_bridge")

    @cached_property
    def debit_bridge(self) -> DataFrame:
        w = self._w
        return w._keep(documents.debit_note_bridge(w.posted, w.latest_moves, self.credit_bridge), "debit_note_bridge")

    @cached_property
    def void_moves(self) -> DataFrame:
        return self._w._keep(documents.mirror_reversals(self.credit_bridge, self.fingerprints, self.flags), "void_moves")

    @cached_property
    def closed(self) -> DataFrame:
        return documents.close_ledger(self._w.ledger, self.void_moves, self.credit_bridge, self.debit_bridge)


class Warehouse:
    """Lazy warehouse over ``root``.

    With ``materialized=True`` the shared expensive steps (ledger, close,
    net sales, exploded sales) are checkpointed to the shared checkpoint
    folder on first use, so every later query starts from those rows with a
    short plan instead of re-deriving the close.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT, materialized: bool = False):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.materialized = materialized
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str, refresh: bool = False) -> "Warehouse":
        """One materializing warehouse per application and folder.

        Reports share it, so they agree with each other. Load jobs ask for a
        ``refresh``: they see rows landed since, and so does every later query.
        """
        key = (spark.sparkContext.applicationId, root)
        if refresh or key not in _OPEN:
            _OPEN[key] = cls(spark, root, materialized=True)
        return _OPEN[key]

    def landed_before(self, cutoff: dt.datetime) -> "Warehouse":
        """The warehouse as it was when only entry and line versions written before ``cutoff`` had landed."""
        past = Warehouse(self.spark, self.root, self.settings, self.materialized)
        early = F.col("write_date") < F.lit(cutoff)
        lines = self.move_lines.filter(early)
        known = lines.select("id").distinct()
        reconciled = self.reconciliations
        for side in ("debit_line_id", "credit_line_id"):
            reconciled = reconciled.join(known.withColumnRenamed("id", side), side, "left_semi")
        past._tables = {**self._tables, "moves": self.moves.filter(early), "move_lines": lines, "reconciliations": reconciled}
        return past

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name, "zstd") if self.materialized else df

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    # ledger -------------------------------------------------------------
    @cached_property
    def latest_moves(self) -> DataFrame:
        return self._keep(ledger_ops.latest_moves(self.moves, self.settings), "latest_moves")

    @cached_property
    def posted(self) -> DataFrame:
        return self.latest_moves.filter(F.col("state") == "posted")

    @cached_property
    def ledger(self) -> DataFrame:
        return self._keep(ledger_ops.ledger_lines(self.move_lines, self.moves, self.ledger_accounts, self.settings), "ledger")

    @cached_property
    def ledger_roles(self) -> DataFrame:
        """Ledger lines with the analytic role columns of their distribution."""
        return self.ledger.join(self.roles, "analytic_distribution", "left")

    @cached_property
    def roles(self) -> DataFrame:
        """Role columns of each distribution that the ledger uses; many lines share one, so each is parsed once."""
        used = self.ledger.select("analytic_distribution").filter("analytic_distribution IS NOT NULL").distinct()
        # Kept before parsing: filters on what is parsed would otherwise run on every line.
        tagged = self._keep(used, "distributions").withColumn("top_key", dimensions.top_distribution_key("analytic_distribution"))
        keys = tagged.select("top_key").filter("top_key IS NOT NULL").distinct()
        found = dimensions.distribution_roles(keys, self.analytic_accounts, self.settings)
        return tagged.join(found, "top_key", "left")

    # close --------------------------------------------------------------
    @cached_property
    def close(self) -> documents.Close | KeptClose:
        if self.materialized:
            return KeptClose(self)
        return documents.run_close(self.ledger, self.posted, self.latest_moves, self.reconciliations)

    # sales --------------------------------------------------------------
    @cached_property
    def kits(self) -> DataFrame:
        return dimensions.kit_components(self.bom_lines, self.products)

    @cached_property
    def taxes(self) -> DataFrame:
        return self._keep(sales_ops.entry_taxes(self.ledger, self.settings), "entry_taxes")

    @cached_property
    def net_sales_full(self) -> DataFrame:
        """Net sales with header fields the marts need."""
        c = self.close
        return self._keep(sales_ops.net_sales(c.closed, self.products, c.credit_bridge, c.debit_bridge, self.taxes, self.settings), "net_sales")

    @cached_property
    def net_sales(self) -> DataFrame:
        return self.net_sales_full.select(*sales_ops.NET_SALES_COLUMNS)

    @cached_property
    def prices(self) -> DataFrame:
        return sales_ops.component_prices(self.net_sales, self.kits)

    @cached_property
    def exploded(self) -> DataFrame:
        return sales_ops.explode_kits(self.net_sales_full, self.kits, self.prices)

    @cached_property
    def sales_fact(self) -> DataFrame:
        """Exploded sales with the sale's customer type and the partner's country."""
        country = self.partners.select(F.col("id").alias("partner_id"), "country")
        return self._keep(self.exploded.join(country, "partner_id", "left"), "sales_fact")

    @cached_property
    def partner_dim(self) -> DataFrame:
        return dimensions.partner_dimension(self.partners, self.moves)
