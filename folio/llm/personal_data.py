"""Finds and masks personal data with column expressions only.

Regular expressions propose spans, checks such as Luhn and mod 97 confirm them,
and words shortly before a span adjust its score. Each pattern runs once over a
text and reads every character a bounded number of times, also in long runs of
digits or letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.columns import id_of, text_of

#: Kinds in the order in which results list them. The look-behinds keep a search from starting again inside a run
#: that has just failed; \G lets it go on right after a match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9A-Za-z+.-])[0-9](?:[\x20-]?[0-9]){6,11}(?![0-9A-Za-z.-])",
}
#: What a text must contain before a pattern is tried on it.
HINTS = {"email": "@", "phone": "+"}
#: Words that make a span likelier, looked for in the CONTEXT characters before it.
CONTEXT_WORDS = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile",
    "iban": "iban|account|bank",
    "local_phone": "phone|call|tel|mobile",
}
CONTEXT = 30
#: Score of a confirmed span before its context is read, and what a context word adds.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "local_phone": 0.2}
CONTEXT_SCORE = 0.4
#: Kinds whose confirmed spans count whatever the context says; others need LEAST_SCORE.
CERTAIN = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.5

_SPANS = "array<struct<kind:string,first:int,last:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Whether an IBAN's check digits are right."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, sign: Column) -> Column:
        letter = sign >= "A"
        return F.pmod(rest * F.when(letter, 100).otherwise(10) + F.ascii(sign) - F.when(letter, 55).otherwise(48), F.lit(97))

    return F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value)
    return F.lit(True)


def _spans(kind: str, text: Column, found: Column) -> Column:
    """The confirmed and scored spans of one kind; ``found`` has the pattern's matches in order."""
    gaps = F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(found))

    def place(done: Column, step: Column) -> Column:
        first = done["at"] + F.length(step["gap"])
        last = first + F.length(step["hit"])
        span = F.struct(first.alias("first"), last.alias("last"), step["hit"].alias("value"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,last:int,value:string>>").alias("spans"))
    placed = F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), start, place, lambda done: done["spans"])

    def score(span: Column) -> Column:
        begin = F.greatest(span["first"] - CONTEXT, F.lit(0))
        before = F.lower(F.substr(text, begin + 1, span["first"] - begin))
        points = F.lit(BASE_SCORE[kind]) + F.when(before.rlike(CONTEXT_WORDS[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), span["first"].alias("first"), span["last"].alias("last"),
            span["value"].alias("value"), F.least(points, F.lit(1.0)).alias("score"),
        )

    scored = F.transform(F.filter(placed, lambda s: _confirmed(kind, s["value"])), score)
    if kind not in CERTAIN:
        scored = F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(F.size(found) > 0, scored).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each text.

    Returns per input row ``doc_id`` and ``spans``: kind, ``first`` and ``last``
    (in characters from 0, ``last`` is behind the span), value and score,
    ordered by kind as in ``PATTERNS``, then by place. Spans of one kind don't
    overlap. A span of a kind that isn't ``CERTAIN`` counts only where it
    overlaps no certain one. A null text is empty and has no spans.
    """
    rows = docs.select(F.struct(id_of(docs, id_col)).alias("row"), text_of(docs, text_col))
    return _with_spans(rows).select("row.doc_id", "spans")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data replaced by its kind, such as ``<EMAIL>``.

    Where spans overlap, the first gives the name and all of them are replaced.
    Null texts stay null.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text_of(docs, text_col))
    rows = _with_spans(rows).withColumn(
        "spans", F.array_sort(F.transform("spans", lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"), s["kind"].alias("kind"))))
    )

    def cut(done: Column, span: Column) -> Column:
        between = F.substr("text", done["at"] + 1, span["first"] - done["at"])
        parts = F.array(between, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        return F.struct(
            F.greatest(done["at"], span["last"]).alias("at"),
            F.when(span["first"] >= done["at"], F.concat(done["parts"], parts)).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr("text", done["at"] + 1)))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col(f"row.`{text_col}`"))
    return rows.select(*((text if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def _with_spans(rows: DataFrame) -> DataFrame:
    """Adds ``spans`` to rows of ``row`` and ``text``."""
    matches = {}
    for kind, pattern in PATTERNS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        if kind in HINTS:
            found = F.when(F.contains("text", F.lit(HINTS[kind])), found).otherwise(F.array().cast("array<string>"))
        matches[f"found_{kind}"] = found
    rows = rows.withColumns(matches)
    rows = rows.select("row", "text", *(_spans(k, F.col("text"), F.col(f"found_{k}")).alias(k) for k in PATTERNS))
    more = [k for k in PATTERNS if k not in CERTAIN]
    rows = rows.select("row", "text", F.concat(*CERTAIN).alias("certain"), *more)

    def free(span: Column) -> Column:
        return ~F.exists("certain", lambda other: (span["first"] < other["last"]) & (other["first"] < span["last"]))

    return rows.select("row", "text", F.concat("certain", *(F.filter(k, free) for k in more)).alias("spans"))
