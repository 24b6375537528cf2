"""Entry headers as the ERP's interface sends them: JSON records in which empty fields are ``false`` and links are pairs.

The interface answers ``false`` for any empty field, whatever its type, and
``[id, name]`` for a link to another record. A plain schema can't read that: a
number would take ``false`` for 0, and a text couldn't tell it from the word. So
records are parsed as variants, and each field is typed once its emptiness is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of an entry header in the order of the decoded table; links give an id and a name column.
ENTRY_FIELDS = {
    "id": "bigint", "number": "string", "move_type": "string", "partner": "link", "journal": "link", "company_id": "bigint",
    "reversed_entry_id": "bigint", "ref": "string", "payment_state": "string", "partner_type": "string", "seller_id": "bigint",
    "team": "string", "invoice_date": "date", "date": "date", "write_date": "timestamp", "state": "string",
}


def _field(path: str, kind: str) -> Column:
    """A typed field of ``record``; NULL if it is absent or sent as ``false``."""
    found = F.try_variant_get("record", path, "variant")
    sent = "string" if kind in ("date", "timestamp") else kind
    return F.when(F.schema_of_variant(found) != "BOOLEAN", F.try_variant_get("record", path, sent)).cast(kind)


def decode_records(records: DataFrame, fields: dict[str, str] = ENTRY_FIELDS) -> DataFrame:
    """One typed row per JSON record in column ``value``. Text that isn't JSON gives a row of NULLs."""
    parsed = records.select(F.try_parse_json("value").alias("record"))
    columns = []
    for name, kind in fields.items():
        if kind == "link":
            columns += [_field(f"$.{name}_id[0]", "bigint").alias(f"{name}_id"), _field(f"$.{name}_id[1]", "string").alias(f"{name}_name")]
        else:
            columns.append(_field(f"$.{name}", kind).alias(name))
    return parsed.select(*columns)


def read_records(spark: SparkSession, path: str, fields: dict[str, str] = ENTRY_FIELDS) -> DataFrame:
    """The records of text files that hold one to a line."""
    return decode_records(spark.read.text(path), fields)
