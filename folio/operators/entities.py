"""Entity cleaning: free-typed city names matched to a gazetteer, and mappings that people keep in sheets.

Cities are matched by distinct spelling, never by partner. Known names and
aliases are equi-joins on folded text. Only other spellings are compared with
cities of their department, and only with those whose length lets them be
similar enough. Comparisons per spelling are thus bounded by the gazetteer, a
reference table that doesn't grow with the data. They run in Arrow batches.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from folio.functions.columns import col, fold


def fold_place(c: str | Column) -> Column:
    """Plain lower-case letters with single blanks between words; NULL if there is no letter."""
    letters = F.regexp_replace(fold(col(c)), r"[^a-z\s]+", "")
    return F.nullif(F.trim(F.regexp_replace(letters, r"\s+", " ")), F.lit(""))


@pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """The standard library's sequence-matcher ratio, 2 x matches / total length."""
    return pd.Series([difflib.SequenceMatcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)], dtype="float64")


def match_cities(partners: DataFrame, gazetteer: DataFrame, aliases: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The official name of each partner's city, and the method that found it.

    ``gazetteer``: id, department, city. ``aliases``: id, alias, city. All texts
    are compared folded. The first that applies:

    - ``exact``: a city of the gazetteer, in any department;
    - ``alias``: an alias of one;
    - ``similar``: the most similar city, if its ratio reaches ``threshold``, of the department that the state
      names, or of all if it names none; among equally similar ones the last in the alphabet;
    - ``none``: the city stays as given, also where it is missing.

    Rules without city don't count; of those with equal texts the lowest id does.
    """
    official = gazetteer.select("id", fold_place("department").alias("department"), fold_place("city").alias("name"), "city").filter("name IS NOT NULL")
    other = aliases.filter("city IS NOT NULL").select("id", fold_place("alias").alias("name"), "city").filter("name IS NOT NULL")
    known = (
        official.select("id", "name", "city", F.lit("exact").alias("method"), F.lit(1).alias("rank"))
        .unionByName(other.select("*", F.lit("alias").alias("method"), F.lit(2).alias("rank")))
        .groupBy("name").agg(F.min_by(F.struct("city", "method"), F.struct("rank", "id")).alias("known"))
    )
    state = F.regexp_replace("state", r"\([A-Za-z]{2}\)\s*$", "")
    places = partners.select(F.col("id").alias("partner_id"), "city", fold_place(state).alias("department"), fold_place("city").alias("name"))
    departments = official.select("department").distinct().withColumn("is_department", F.lit(True))
    spellings = (
        places.filter("name IS NOT NULL").select("department", "name").distinct()
        .join(known, "name", "left_anti").join(departments, "department", "left").withColumn("length", F.length("name"))
    )
    # 2 x matches / (a + b) can reach the threshold only if 2 x the shorter length / (a + b) does.
    size = F.length("name")
    near = F.filter(F.sequence(F.lit(1), F.ceil(size * 2 / threshold).cast("int")), lambda n: F.least(size, n) * 2 >= (size + n) * threshold)
    sized = official.select("id", F.col("department").alias("of"), F.col("name").alias("official"), F.col("city").alias("match"), F.explode(near).alias("length"))
    within = spellings.filter("is_department").join(sized.withColumn("department", F.col("of")), ["department", "length"])
    anywhere = spellings.filter("is_department IS NULL").join(sized, "length")
    similar = (
        within.unionByName(anywhere)
        .withColumn("score", similarity("official", "name")).filter(F.col("score") >= threshold)
        .groupBy("department", "name").agg(F.max_by("match", F.struct("score", "official", -F.col("id"))).alias("similar"))
        .withColumnsRenamed({"department": "_department", "name": "_name"})
    )
    same = F.col("department").eqNullSafe(F.col("_department")) & (F.col("name") == F.col("_name"))
    return places.join(known, "name", "left").join(similar, same, "left").select(
        "partner_id", places["city"], F.coalesce("known.city", "similar", places["city"]).alias("matched_city"),
        F.coalesce("known.method", F.when(F.col("similar").isNotNull(), "similar"), F.lit("none")).alias("method"),
    )


WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def trimmed(c: str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(F.col(c), F.lit(WHITE_SPACE))


def clean_mapping(rows: DataFrame) -> DataFrame:
    """A mapping from ``name`` to ``target``, as people keep it in a sheet, with one row per name.

    White space at the ends goes, and rows without name. Of rows that repeat a
    name the one with the lowest ``id`` counts, even if its target is empty;
    ``repeats`` is the number of the others. Case and accents matter.
    """
    texts = {c: trimmed(c) for c in ("name", "target")}
    named = rows.withColumns(texts).where("name <> ''")
    first = F.min_by(F.struct(F.nullif("target", F.lit("")).alias("target")), "id")["target"]
    return named.groupBy("name").agg(first.alias("target"), (F.count("*") - 1).alias("repeats"))
