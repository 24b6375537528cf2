"""Retailers' sell-out files in whatever layout they come: one table of units per store.

Files are text with cells parted by semicolons or pipes, in UTF-8 or Latin-1, in
folders ``source_file=<name>/retailer=<code>``. The header, wherever it stands,
tells the layout:

* ``Fecha, Producto, Tienda, Unidades``: a row per sale, perhaps below a title, with the header repeated;
* ``Fecha, Producto`` and a column for each store, with totals;
* ``Tienda / Producto`` and a column for each date: an outline, in which a row without values names the store of the rows below it.

Lines are ordered by their place in the file, so a large file is read by many tasks.

Where retailers send very many small files, opening each takes longer than its
content. They can be landed packed instead: as Parquet files with the columns
``source_file``, ``retailer``, ``part`` and ``content``, the bytes of the file
from one line end to another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.columns import blank_to_null, fold
from folio.operators.retail import comma_decimal
from folio.plans.storage import materialize

OUTLINE = "tienda / producto"
#: How outlines, which are exported pivot tables, name an empty group.
EMPTY_GROUP = "(en blanco)"
_FILE = ["source_file", "retailer"]


def _cells(line: Column, separator: str) -> Column:
    """The cells of a line: trimmed, without their quotes, blank as NULL. Separators in quotes part nothing."""
    parts = F.split(line, rf'{separator}(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)

    def clean(cell: Column) -> Column:
        quoted = F.regexp_extract(cell, r'(?s)^\s*"(.*)"\s*$', 1)
        return blank_to_null(F.when(cell.rlike(r'(?s)^\s*".*"\s*$'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(cell))

    return F.transform(parts, clean)


def _landed(spark: SparkSession, path: str, packed: bool) -> DataFrame:
    """The files' ``bytes``, a line or several in a row, with their ``block`` and place ``at`` in it."""
    if packed:
        return spark.read.parquet(path).select(*_FILE, F.col("part").alias("block"), F.lit(0).alias("at"), F.col("content").alias("bytes"))
    lines = spark.read.text(path).select(
        *(F.col(c).cast("string") for c in _FILE), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("bytes"),
    )
    return materialize(lines, "layout_lines")


def read_cells(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Every line of the files as an array of ``cells``, with its ``block`` and its place ``at`` in it."""
    landed = _landed(spark, path, packed)
    text = F.col("bytes").cast("string")
    count = lambda sign: F.sum(F.length("bytes") - F.length(F.replace(text, F.lit(sign), F.lit("")).cast("binary")))
    files = landed.groupBy(*_FILE).agg(F.bool_and(F.is_valid_utf8(text)).alias("utf8"), (count("|") > count(";")).alias("pipes"))
    text = F.when(F.col("utf8"), text).otherwise(F.decode("bytes", "ISO-8859-1"))
    lines = landed.join(files, _FILE).select(*_FILE, "block", "at", "pipes", F.posexplode(F.split(text, "\r\n|\r|\n", -1)).alias("i", "line"))
    line = F.regexp_replace("line", "^﻿", "")
    cells = F.when(F.col("pipes"), _cells(line, r"\|")).otherwise(_cells(line, ";"))
    return lines.select(*_FILE, "block", F.struct("at", "i").alias("at"), cells.alias("cells"))


def _total(cell: Column) -> Column:
    return F.coalesce(F.upper(cell) == "TOTAL", F.lit(False))


def read_layouts(spark: SparkSession, path: str, packed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Units per file, date, product and store, and the files in which no header was found.

    Texts stay as they are but for blanks at their ends; blank is NULL. Units
    that are no number don't count, and a row without any is absent.
    """
    rows = materialize(read_cells(spark, path, packed), "layout_cells")
    names = F.transform("cells", fold)
    is_header = F.array_contains(names, "producto") & F.array_contains(names, "fecha") | (F.get(names, 0) == OUTLINE)
    place = F.struct("block", "at")
    headers = rows.where(is_header).groupBy(*_FILE).agg(F.min_by("cells", place).alias("header"), F.min(place).alias("top"))
    headers = materialize(headers.withColumn("names", F.transform("header", fold)), "layout_headers")
    unreadable = rows.select(*_FILE).distinct().join(headers, _FILE, "left_anti")

    data = rows.join(headers, _FILE).where((place > F.col("top")) & ~F.col("cells").eqNullSafe(F.col("header")))
    outline = F.get("names", 0).eqNullSafe(F.lit(OUTLINE))
    long = F.array_contains("names", "tienda") & F.array_contains("names", "unidades")
    parts = [_long(data.where(~outline & long)), _wide(data.where(~outline & ~F.coalesce(long, F.lit(False)))), _outline(data.where(outline))]
    sold = reduce(DataFrame.unionByName, parts).withColumn("units", comma_decimal("units")).where("units is not null")
    sold = sold.groupBy(*_FILE, "date", "product", "store").agg(F.sum("units").cast("decimal(18,4)").alias("units"))
    return sold, unreadable


def _named(name: str) -> Column:
    return F.get("cells", F.array_position("names", name).cast("int") - 1)


def _long(data: DataFrame) -> DataFrame:
    columns = {"date": "fecha", "product": "producto", "store": "tienda", "units": "unidades"}
    return data.select(*_FILE, *(_named(n).alias(c) for c, n in columns.items())).where(~_total(F.col("store")) & ~_total(F.col("date")))


def _wide(data: DataFrame) -> DataFrame:
    """One row for each cell under a store's name. Names are known from the file alone."""
    data = data.select(*_FILE, _named("fecha").alias("date"), _named("producto").alias("product"), "cells", F.posexplode("header").alias("i", "store"))
    fixed = F.coalesce(fold("store").isin("fecha", "producto"), F.lit(False))
    return data.where(~fixed & ~_total(F.col("store")) & ~_total(F.col("date"))).select(*_FILE, "date", "product", "store", F.get("cells", F.col("i")).alias("units"))


def _outline(data: DataFrame) -> DataFrame:
    """Each product row with the last store named above it, which may stand in an earlier block of the file."""
    first, values = F.get("cells", 0), F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0)))
    names_store = first.isNotNull() & F.forall(values, lambda v: v.isNull())
    data = data.withColumn("group", F.when(names_store, first))
    blocks = data.groupBy(*_FILE, "block").agg(F.max_by("group", F.when(names_store, F.col("at"))).alias("group"))
    earlier = Window.partitionBy(*_FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    blocks = blocks.select(*_FILE, "block", F.last("group", ignorenulls=True).over(earlier).alias("carried"))
    within = Window.partitionBy(*_FILE, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    data = data.withColumn("group", F.last("group", ignorenulls=True).over(within)).where(~names_store & ~_total(first))
    data = data.join(blocks, [*_FILE, "block"]).withColumn("store", F.coalesce("group", "carried"))
    data = data.select(*_FILE, first.alias("product"), "store", "cells", F.posexplode("header").alias("i", "date")).where((F.col("i") > 0) & ~_total(F.col("date")))
    named = (F.when(F.col(c) != EMPTY_GROUP, F.col(c)).alias(c) for c in ("date", "product", "store"))
    return data.select(*_FILE, *named, F.get("cells", F.col("i")).alias("units"))
