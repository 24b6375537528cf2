"""Similarity joins against every pair compared directly, on small made-up rows."""

import math
import random

import numpy as np
import pytest

from folio.llm.components import connected_components
from folio.llm.jaccard_join import keep_one_each, near_duplicates
from folio.llm.pivot_index import near_vectors


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


@pytest.fixture(scope="module")
def texts():
    """Groups of copies with a few changed words, a passage shared by many, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 5)))
    passage = [word() for _ in range(60)]
    rows = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([4, 30, 90]))] + passage * (group % 3 == 0)
        for _ in range(50 if group == 0 else 6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t ", "one", "ONE", "one two", "É x y", "é x y", "long " * 3000 + "end"]
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 75)])
def test_all_links_and_no_others(spark, texts, size, percent):
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), size, percent).collect()}
    sets = {i: shingles(t, size) for i, t in texts}
    want = components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == want


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(1, "a b c d e f", "x"), (1, "g h i j k l", "x"), (2, "g h i j k l", "y"), (None, "a b c d e f", "z"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert {r.component_id for r in got if r.doc_id in (1, 2)} == {1}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == [
        ("1", "a b c d e f"), ("1", "g h i j k l"), ("3", ""), ("None", "a b c d e f"),
    ]
    assert sorted(str(r.doc_id) for r in keep_one_each(docs.union(docs)).collect()) == ["1", "1", "3", "None", "None"]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 1)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_vectors_link_by_label_and_cosine(spark):
    rng = random.Random(5)
    rows = []
    for group in range(8):
        base = [rng.gauss(0, 1) for _ in range(16)]
        rows += [([x + rng.gauss(0, 0.08) for x in base], group % 2) for _ in range(30)]
    rows += [(None, 1), ([0.0] * 16, 1), ([math.nan] * 16, 1), ([None] * 16, 1), ([1.0], 1), ([], 0), (rows[0][0], None), (rows[0][0], 0)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    def linked(a, b):
        (_, x, k), (_, y, m) = rows[a], rows[b]
        return bool(usable(x, k) and usable(y, m) and k == m and len(x) == len(y) and cosine(x, y) >= 0.98)

    links = {i: sum(linked(i, j) for j, *_ in rows if j != i) for i, *_ in rows}
    assert all(r.n_links <= links[i] for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.9 * sum(links.values()) > 0
    assert len(got) == len(rows) and all(r.kept == (r.component_id == i) for i, r in got.items())


def test_two_equal_vectors_link(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_links_among_many_near_copies_of_one_vector(spark):
    rng = np.random.default_rng(7)
    others, copies = rng.normal(size=(4000, 64)), rng.normal(size=64) + rng.normal(size=(2000, 64)) * 0.1
    vectors = np.concatenate([others, copies])
    got = near_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r for r in got.collect()}
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    assert all(r.n_links <= links[i] for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.9 * links.sum() > 0
    assert {found[i].component_id for i in np.flatnonzero(links)} == {4000}


def test_rows_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7, "p"), (2, "a b c d e f", 8, "q"), (3, "g", 9, "r")], "doc_id long, text string, _row long, key string")
    assert sorted(map(tuple, keep_one_each(docs).collect())) == [(1, "a b c d e f", 7, "p"), (3, "g", 9, "r")]
