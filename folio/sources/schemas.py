"""Declared schemas of the landing tables.

Reading with a declared schema keeps types stable when a landed file
drifts, and lets streaming reads start without inferring anything.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(18, 4)


def _schema(spec: str) -> StructType:
    kinds = {
        "long": LongType(), "str": StringType(), "date": DateType(),
        "ts": TimestampType(), "tsntz": TimestampNTZType(), "money": MONEY,
        "rate": DecimalType(18, 6), "bool": BooleanType(), "int": IntegerType(),
        "strs": ArrayType(StringType()),
    }
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


MOVES = _schema(
    "id:long number:str move_type:str state:str partner_id:long partner_type:str "
    "seller_id:long team:str payment_state:str reversed_entry_id:long ref:str "
    "invoice_date:date journal_id:long journal_name:str company_id:long write_date:ts date:date"
)
MOVE_LINES = _schema(
    "id:long move_id:long account_id:long account_type:str partner_id:long product_id:long "
    "journal_id:long company_id:long currency:str name:str ref:str date:date invoice_date:date "
    "due_date:date analytic_distribution:str write_date:ts quantity:money unit_price:money "
    "subtotal:money total:money debit:money credit:money balance:money residual:money"
)
RECONCILIATIONS = _schema("id:long debit_line_id:long credit_line_id:long amount:money")
PARTNERS = _schema(
    "id:long name:str tax_id:str city:str state:str country:str phone:str mobile:str email:str "
    "tag_names:strs parent_id:long is_company:bool credit_days:int"
)
LEDGER_ACCOUNTS = _schema("id:long code:str name:str account_type:str")
ANALYTIC_ACCOUNTS = _schema(
    "id:long name:str code:str plan_id:long plan_name:str root_plan_id:long root_plan_name:str "
    "company_id:long is_active:bool"
)
PRODUCTS = _schema(
    "id:long code:str name:str translated_name:str category_path:str barcode:str template_id:long "
    "launch_date:date standard_cost:money list_price:money"
)
BOM_LINES = _schema(
    "bom_id:long bom_type:str template_id:long kit_product_id:long batch_quantity:money "
    "component_id:long quantity:money"
)
BUDGET_TEXT = _schema(
    "date:str customer:str channel:str zone:str executive:str tier:str amount:str amount_with_vat:str"
)
RETAIL_FILES = _schema(
    "source_file:str row_no:long loaded_at:ts retailer:str date:str product:str store_key:str "
    "store:str city:str channel:str units:str stock:str maximum:str"
)
FX_RATES = _schema("from_date:date to_date:date rate:rate")
AD_SPEND_TEXT = _schema(
    "loaded_at:ts date:str country:str platform:str account:str currency:str fields:str"
)
SCHEMAS = {
    "moves": MOVES,
    "move_lines": MOVE_LINES,
    "reconciliations": RECONCILIATIONS,
    "partners": PARTNERS,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "analytic_accounts": ANALYTIC_ACCOUNTS,
    "products": PRODUCTS,
    "bom_lines": BOM_LINES,
    "budget_text": BUDGET_TEXT,
    "retail_files": RETAIL_FILES,
    "fx_rates": FX_RATES,
    "ad_spend_text": AD_SPEND_TEXT,
}
