"""Reusable column expressions.

Everything here composes built-in Spark SQL functions, so expressions stay
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

# Accented lower-case letters and their plain forms, for accent folding.
ACCENTED = "áàäâãéèëêíìïîóòöôõúùüûñç"
PLAIN = "aaaaaeeeeiiiiooooouuuunc"

# Spanish month names in calendar order (January first).
SPANISH_MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Lower-case and strip accents, so 'Línea de Producto' matches 'linea de producto'."""
    return F.translate(F.lower(col(c)), ACCENTED, PLAIN)


def money(c: str | Column, scale: int = 4, precision: int = 18) -> Column:
    """Round half up to ``scale`` decimals and cast to decimal(precision, scale)."""
    return F.round(col(c), scale).cast(DecimalType(precision, scale))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(DecimalType(18, 4)))


def account_class(code: str | Column) -> Column:
    """First digit of an account code as an int; NULL when it is not a digit."""
    first = F.substring(col(code), 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int"))


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    expr = F.lit(False)
    for p in prefixes:
        expr = expr | col(c).startswith(p)
    return F.coalesce(expr, F.lit(False))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def period(c: str | Column) -> Column:
    """year x 100 + month of a date."""
    return F.year(col(c)) * 100 + F.month(col(c))


def null_key(c: str | Column) -> Column:
    """Mart convention: a NULL id becomes -1 so it groups and joins like any other."""
    return F.coalesce(col(c), F.lit(-1).cast("bigint"))


def blank_to_null(c: str | Column) -> Column:
    t = F.trim(col(c))
    return F.when(t == "", None).otherwise(t)


def parse_decimal(c: str | Column, comma_decimal: bool = False) -> Column:
    """Trimmed text to decimal(18,4); blank or unparseable gives NULL."""
    t = F.trim(col(c))
    if comma_decimal:
        t = F.regexp_replace(t, ",", ".")
    return F.when(t == "", None).otherwise(t.try_cast(DecimalType(18, 4)))


def distribution_entries(c: str | Column) -> Column:
    """Analytic distribution JSON text as an ordered array of (key, percent) structs."""
    return F.map_entries(F.from_json(col(c), "map<string,double>"))


def top_distribution_key(c: str | Column) -> Column:
    """Key with the highest percent; the first in text order wins ties."""
    entries = distribution_entries(c)
    best = F.aggregate(
        entries,
        F.element_at(entries, 1),
        lambda acc, x: F.when(x["value"] > acc["value"], x).otherwise(acc),
    )
    return best["key"]
