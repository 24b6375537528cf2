"""The trie of conversations against one built turn by turn. All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from folio.llm import prefix_trie as module
from folio.llm import uneven
from folio.llm.prefix_trie import prefix_trie
from folio.llm.uneven import join_uneven, numbered

SCHEMA = "conv_id long, turn long, role string, text string, name string"


def trie(conversations):
    nodes = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(c)
    children = Counter(p[:-1] for p in nodes if p)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members) - 1) * len(path[-1][1]) if path else 0
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield min(members), len(path), parent, len(members), children[path], leaves[path], saved[path], digest


@pytest.mark.parametrize("shallow", [module.SHALLOW, 1])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, shallow):
    monkeypatch.setattr(module, "SHALLOW", shallow)
    rng = random.Random(1)
    turns = [("user", "hi"), ("assistant", "hello there"), ("user", "é"), ("user", "hihello"), ("userhi", ""), ("", "")]
    conversations = {i: [turns[min(int(rng.expovariate(1)), 5)] for _ in range(rng.randint(1, 9))] for i in range(-3, 60)}
    conversations[200] = conversations[3] = turns * 6
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    conversations[300] = []
    rows.append((None, 0, "user", "without conversation", "x"))
    ids = spark.createDataFrame([(300,), (3,), (None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=str) == sorted(trie(conversations), key=str)


def test_turns_that_tie_and_empty_tables(spark):
    rows = [(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", "")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = trie({1: [("user", "a"), ("user", "a"), ("user", "b")]})
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_busy_keys_join_and_count_like_others(spark, monkeypatch):
    monkeypatch.setattr(uneven, "SORTED", 100)
    rows = spark.range(20000).selectExpr("if(id % 3 = 0, 0, id) as k", "id")
    keys = rows.groupBy("k").count().selectExpr("k", "k + 1 as v", "count as n").where("k % 2 = 0")
    got = {(r.id, r.v) for r in join_uneven(rows, keys, ["k"]).collect()}
    assert got == {(i, k + 1) for i in range(20000) for k in [0 if i % 3 == 0 else i] if k % 2 == 0}
    places = {r.id: r.position for r in numbered(rows, "k", [rows.id.desc()]).where("k = 0").collect()}
    assert places == {i: n for n, i in enumerate(sorted(range(0, 20000, 3), reverse=True), 1)}
