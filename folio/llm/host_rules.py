"""Rule-based quality filter that judges documents by their own text and by their host.

Column expressions only. Each text is measured in one pass; how often the
documents of a host fail the rules, pulled towards the usual rate where a host
has few documents, decides about the rest of that host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.columns import SPACE, id_of, text_of, words_of
from folio.plans.storage import materialize

#: A text with fewer words fails.
LEAST_WORDS = 50
#: So does one with a larger percentage of its words in repeated runs of three words.
MOST_REPEATED = 50
#: A host whose expected failure rate is above this is rejected as a whole.
MOST_FAILURES = 0.7


def _repeated_words(runs: Column) -> Column:
    """Words covered by the runs of three in ``runs``, an ascending array of where they start."""

    def add(done: Column, start: Column) -> Column:
        return F.struct(start.alias("last"), (done["words"] + F.least(start - done["last"], F.lit(3))).alias("words"))

    return F.aggregate(runs, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")), add, lambda done: done["words"])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """What the rules look at, per document: word count, letters in words, signs, repeated lines and repeated words."""
    rows = docs.select(id_of(docs, id_col), docs[host_col].cast("string").alias("host"), text_of(docs, text_col))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^" + SPACE[1:]))
    rows = rows.select("doc_id", "host", "text", words_of(F.col("text")).alias("words"), lines.alias("lines"))
    after = [F.slice("words", k, F.greatest(F.size("words"), F.lit(1))) for k in (2, 3)]
    triples = F.slice(F.arrays_zip(F.col("words").alias("a"), after[0].alias("b"), after[1].alias("c")), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    rows = rows.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"])).alias("runs"),
    )
    # Only texts in which a run repeats need the runs in order.
    order = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), order)).drop("runs")

    def twice(entry: Column, i: Column) -> Column:
        near = [F.get("sorted", i + k)["run"] for k in (-1, 1)]
        return F.coalesce(entry["run"] == near[0], F.lit(False)) | F.coalesce(entry["run"] == near[1], F.lit(False))

    again = F.array_sort(F.transform(F.filter("sorted", twice), lambda entry: entry["at"]))
    return rows.withColumn("n_repeat_words", F.coalesce(_repeated_words(again), F.lit(0)).cast("long")).drop("sorted")


def host_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document by the rules and by its host.

    Returns per input row ``doc_id``, the measures, ``base_failed``, the host's
    ``host_rate`` and ``kept``. Null texts are empty and fail. Documents without
    host form one host. The expected failure rate of a host is the mean of a
    beta distribution fitted to all hosts and updated with the host's documents.
    """
    measured = measure_texts(docs, id_col, text_col, host_col)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    measured = materialize(measured.withColumn("base_failed", failed), "measures")
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failures"))
    spread = hosts.select((F.col("failures") / F.col("n")).alias("rate")).agg(F.avg("rate").alias("mean"), F.var_pop("rate").alias("var"))
    # Moments of the beta distribution; hosts that all fail alike make a strong prior.
    certain = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.greatest("var", F.lit(1e-6)) - 1, F.lit(1.0))
    prior = spread.select("mean", certain.alias("weight"))
    rates = hosts.crossJoin(F.broadcast(prior)).select(
        F.col("host").alias("judged"), ((F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate")
    )
    kept = ~F.col("base_failed") & (F.col("host_rate") <= MOST_FAILURES)
    return measured.join(rates, F.col("host").eqNullSafe(F.col("judged"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host_rate"
    )
