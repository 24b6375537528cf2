"""Mixes sources to target weights: how often each document goes into a training corpus.

Entropy balancing. Of all document rates that give each source its target number
of words, it takes those closest (in relative entropy over words) to the corpus
as it is. These are exponential tilts, whose multipliers solve a convex problem
by Newton's method. The sums of every iteration are taken over all documents.
The rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.columns import id_of, words_of
from folio.plans.storage import materialize

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source and no document is repeated more often.
MOST_COPIES = 3
#: Documents of a source are rounded in groups of about this many.
GROUP_ROWS = 4_000
#: The solution is exact to this share of a target.
TOLERANCE = 1e-9
#: A plan for up to this many documents is sent to all executors (32 MB); a longer one is joined by a shuffle.
BROADCAST_IDS = 1_000_000


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words each source should give, all sources together as many as there are.

    No target is above ``most`` times its source; what a source can't give is
    shared out among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets, open_names = float(sum(sizes.values())), {}, names
    while open_names:
        share = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if weight[n] * share > most * sizes[n]]
        if not full:
            return targets | {n: weight[n] * share for n in open_names}
        for n in full:
            targets[n] = float(most * sizes[n])
            left -= targets[n]
        open_names = [n for n in open_names if n not in targets]
    return targets


def _by_source(values: dict[str | None, float]) -> Column:
    """A value for each row by its source. The number of sources is small."""
    named = [F.lit(x) for name, value in values.items() if name is not None for x in (name, float(value))]
    known = F.create_map(*named)[F.col("source")] if named else F.lit(None).cast("double")
    return F.when(F.col("source").isNull(), F.lit(float(values.get(None, 0.0)))).otherwise(known)


def _balance(sizes: DataFrame, targets: dict[str | None, float]) -> dict[str | None, float]:
    """Newton's method on the dual: the log rate of each source that meets its target."""
    tilt = dict.fromkeys(targets, 0.0)
    while True:
        mass = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum(F.col("size") * F.exp(_by_source(tilt)))).collect()}
        off = {s: targets[s] - mass[s] for s in targets if targets[s] > 0}
        if all(abs(d) <= TOLERANCE * targets[s] for s, d in off.items()):
            return {s: math.exp(t) if targets[s] > 0 else 0.0 for s, t in tilt.items()}
        for s, d in off.items():  # a source's words answer to its own multiplier only, so the Hessian is diagonal
            tilt[s] += max(-1.0, min(1.0, d / mass[s]))


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies of the documents of a group. Large ones come first; each takes the copy that brings the sum closest."""
    group = group.sort_values(["size", "order", "doc_id", "row"], ascending=[False, True, True, True])
    copies, owed = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist(), strict=True):
        whole = math.floor(rate + 1e-6)
        owed += (rate - whole) * size
        more = int(whole < MOST_COPIES and size > 0 and owed >= size / 2)
        owed -= more * size
        copies.append(whole + more)
    return group.assign(copies=copies)[["doc_id", "row", "source", "size", "copies"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of each document bring the sources to their target weights.

    Returns per input row ``doc_id``, ``size`` in words, ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (size times copies). Rows
    without source form a source of their own, the last. A document without
    words takes nothing from a target and gets its source's rate rounded down.
    The same input always gives the same copies.
    """
    return _plan(docs, F.lit(0), id_col, text_col, source_col).drop("row")


def _plan(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """What ``mix_sources`` returns, and ``row``, a number that tells rows with the same id apart."""
    size = F.size(words_of(docs[text_col].cast("string"))).cast("long").alias("size")
    sizes = materialize(docs.select(id_of(docs, id_col), row.cast("long").alias("row"), docs[source_col].cast("string").alias("source"), size), "sizes")
    totals = {r[0]: (r[1], r[2]) for r in sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect()}
    source_size = {name: total for name, (total, _) in totals.items()}
    targets = source_targets(source_size)
    rates = _balance(sizes, targets)
    groups = _by_source({name: -(-n // GROUP_ROWS) for name, (_, n) in totals.items()}).cast("long")
    order = F.xxhash64("doc_id")
    rated = sizes.withColumns({"order": order, "rate": _by_source(rates), "part": F.pmod(order, F.greatest(groups, F.lit(1)))})
    rounded = rated.groupBy("source", "part").applyInPandas(_round, "doc_id long, row long, source string, size long, copies long")
    return rounded.select(
        "doc_id",
        "row",
        "size",
        _by_source(source_size).cast("long").alias("source_size"),
        _by_source(targets).alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as ``mix_sources`` says, with all its columns.

    Rows equal in id, source and text share their copies evenly; one of them is repeated for what is left over.
    """
    doc_id, source, text = docs[id_col].cast("long"), docs[source_col].cast("string"), docs[text_col].cast("string")
    row = F.xxhash64(doc_id, source, text, doc_id.isNull(), source.isNull())
    plan = _plan(docs, row, id_col, text_col, source_col).groupBy(F.col("row").alias("key"))
    plan = plan.agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    plan = materialize(plan.selectExpr("key", "copies div rows as even", "copies % rows as over"), "copies")
    # Rows travel as one column, so that theirs can have any names.
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), row.alias("key"))

    def repeated(rows: DataFrame, count: str) -> DataFrame:
        return rows.select("row", F.explode(F.sequence(F.lit(1), F.col(count).cast("int")))).select("row.*")

    even, over = plan.where("even > 0").drop("over"), plan.where("over > 0").drop("even")
    few = plan.count() <= BROADCAST_IDS
    mixed = repeated(keyed.join(F.broadcast(even) if few else even, "key"), "even")
    if over.isEmpty():
        return mixed
    return mixed.unionByName(repeated(keyed.join(over, "key").dropDuplicates(["key"]), "over"))
