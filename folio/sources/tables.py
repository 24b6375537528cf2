"""Read landing tables from a folder of Parquet files.

``root`` is a folder holding one ``<name>.parquet`` per table. Tables with
a declared schema are read with it, so a batch that drifts fails loudly
instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
