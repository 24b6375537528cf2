"""Company constants as one frozen configuration object.

Operators take a ``Settings`` so a second company can run the same code
with its own journals, prefixes and rates.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Journals whose customer invoices are debit notes.
    debit_note_journals: tuple[int, ...] = (14, 15)
    # Product code prefixes of commercial (sellable) SKUs: finished goods and kits.
    commercial_prefixes: tuple[str, ...] = ("HC", "SP", "KT")
    # Product code prefix of kits under the older kit rule.
    kit_code_prefix: str = "KT"
    # Account code prefixes for VAT payable and withholding receivable.
    vat_prefix: str = "2408"
    withholding_prefix: str = "1355"
    receivable_type: str = "asset_receivable"
    depreciation_type: str = "expense_depreciation"
    # Income-tax provision rate per company.
    tax_rates: tuple[tuple[int, float], ...] = ((1, 0.39), (2, 0.35))
    # Analytic root plans (lower-case, accents removed) and the role each one gives.
    analytic_roles: tuple[tuple[str, str], ...] = (
        ("pais", "country"),
        ("canal", "channel"),
        ("cliente", "customer"),
        ("linea de producto", "product_line"),
        ("tipo de producto", "product_type"),
        ("centro de costos", "cost_centre"),
        ("centro de costo", "cost_centre"),
    )
    # Category path prefix of finished goods and the word that starts a product line.
    finished_goods_path: str = "All / Producto terminado / "
    product_line_word: str = "Línea "
    # Retailer code to partner id; partners are never matched by name.
    retailer_partners: tuple[tuple[str, int], ...] = (
        ("R01", 1), ("R02", 2), ("R03", 5), ("R04", 6), ("R05", 8), ("R06", 4),
    )
    # Countries of customers abroad by name, the first match counts: a pattern as in LIKE, without accents, in any case.
    # Names are surer than recorded countries. Add a customer here when it is new.
    customer_countries: tuple[tuple[str, str], ...] = ()
    # Customer type whose members are left out of coverage totals.
    distributor_type: str = "Distribuidor"
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT = Settings()
