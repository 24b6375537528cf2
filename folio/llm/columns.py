"""Column expressions over texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words, as a character class for regular expressions.
SPACE = r"[\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def id_of(docs, id_col: str) -> Column:
    return docs[id_col].cast("long").alias("doc_id")


def text_of(docs, text_col: str) -> Column:
    """The text, with null as empty."""
    return F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
