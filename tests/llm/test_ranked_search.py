"""Ranked search against scores worked out for every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from folio.llm import ranked_search
from folio.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(w.translate(UPPER) for w in TERM.findall(text or ""))


def expected(docs, queries, k):
    counted = [(i, c, sum(c.values())) for i, t in docs if (c := terms(t))]
    n, total = len(counted), sum(size for *_, size in counted)
    df = Counter(w for _, c, _ in counted for w in c)
    for item, text in queries:
        scored = []
        for i, c, size in counted:
            m = 75 + 25 * size * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m))
                for w, times in terms(text).items() if w in c
            )
            if score:
                scored.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(80)] + ["É", "é", "Über1"]
    pick = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.07)), 82)] for _ in range(n))
    rows = [(i, pick(rng.randint(1, 60)).title()) for i in range(3000)]
    return rows + [(3000 + i, t) for i, t in enumerate([None, "", " .,! ", "w1", "w1", "w1-w2_w3", "w5 " * 5000])]


@pytest.mark.parametrize("at_once", [ranked_search.QUERIES, 3])
def test_best_documents_of_all(spark, monkeypatch, docs, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES", at_once)
    queries = [(1, "w1 w2 w3"), (2, "W70 w71 w72 w1 w1 w1"), (3, "é É über1"), (4, None), (5, "unknown"), (6, docs[5][1]), (7, "w1")]
    found = search(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(7),
        spark.createDataFrame(queries, "item_id long, text string"), k=9,
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, queries, 9))


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0
    assert search(docs.withColumn("doc_id", docs.doc_id + None), queries).select("doc_id").collect() == [(None,)]
