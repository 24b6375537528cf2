"""Finished tables under stable names.

Every run writes to folders of its own. When they are complete, a catalog view
is pointed at them in one step: readers always find the last finished version,
and a run that fails leaves the earlier one in place. On a cluster with a shared
metastore the names hold across sessions.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans.storage import new_location

#: Database that holds the views; all names begin with ``folio_``.
DATABASE_KEY = "spark.folio.database"


def table_name(spark: SparkSession, name: str) -> str:
    return f"`{spark.conf.get(DATABASE_KEY, 'default')}`.`folio_{name}`"


def published(spark: SparkSession, name: str) -> DataFrame | None:
    """The last finished version of a table, or None before the first."""
    full = table_name(spark, name)
    return spark.table(full) if spark.catalog.tableExists(full.replace("`", "")) else None


def publish(spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
    """Let ``name`` stand for the rows of all ``folders``, which hold Parquet files with the same columns."""
    path = folders[0]
    if len(folders) > 1:  # as one path pattern, so that Spark reads them as one table
        above = posixpath.commonprefix(folders).rpartition("/")[0] + "/"
        path = f"{above}{{{','.join(f.removeprefix(above) for f in folders)}}}"
    return publish_query(spark, name, f"SELECT * FROM parquet.`{path}`")


def publish_query(spark: SparkSession, name: str, query: str) -> DataFrame:
    spark.sql(f"CREATE OR REPLACE VIEW {table_name(spark, name)} AS {query}")
    return spark.table(table_name(spark, name))


def month_folders(df: DataFrame) -> dict[str, str]:
    """Folder of each month that ``merge_months`` wrote, from the files behind a table."""
    folders = {posixpath.dirname(unquote(f)) for f in df.inputFiles()}
    return {posixpath.basename(f).removeprefix("part="): f for f in folders if posixpath.basename(f).startswith("part=")}


def merge_months(spark: SparkSession, name: str, key: str, changed: DataFrame | None, fresh: DataFrame) -> list[str]:
    """Replace the rows of the ``changed`` keys by ``fresh`` rows, and write only the months that this touches.

    The table is kept by ``month``, a date column. Folders of other months stay
    as they are. Without ``changed`` keys, or before the first version, ``fresh``
    is the whole table. Returns the months written or emptied.
    """
    current = published(spark, name) if changed is not None else None
    folders = month_folders(current) if current is not None else {}
    month = F.coalesce(F.col("month").cast("string"), F.lit("none"))
    if folders:
        old = current.join(changed, key, "left_semi").select(month.alias("month"))
        touched = [r.month for r in old.union(fresh.select(month)).distinct().collect()]  # calendar months
        reread = [folders[m] for m in touched if m in folders]
        if reread:
            fresh = fresh.unionByName(spark.read.schema(current.schema).parquet(*reread).join(changed, key, "left_anti"))
    else:
        touched = None
    path = new_location(spark, name)
    fresh.withColumn("part", month).repartitionByRange("part", key).write.partitionBy("part").parquet(path)
    written = month_folders(spark.read.schema(fresh.schema).parquet(path))
    kept = {m: f for m, f in folders.items() if touched is None or m not in touched}
    if not kept | written:
        path = new_location(spark, name)
        spark.createDataFrame([], fresh.schema).write.parquet(path)
        written = {"none": path}
    publish(spark, name, list((kept | written).values()))
    return sorted(written) if touched is None else sorted(touched)
