"""Repeated passages against a search for every string of the given size, on texts made up for the test."""

import random
from collections import Counter

import pytest

from folio.llm import repeats
from folio.llm.repeats import remove_repeats


def expected(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for text in texts:
        gone = {j for i in range(len(text) - size + 1) if seen[text[i : i + size]] > 1 for j in range(i, i + size)}
        yield len(text), bytes(b for i, b in enumerate(text) if i not in gone), sum(i - 1 not in gone for i in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    plain = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [plain(n) for n in (99, 100, 101, 150, 700)]
    found = []
    for _ in range(60):
        text = plain(rng.randint(0, 300))
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            start = rng.randint(0, 30)
            text += passage[start:] + plain(rng.choice([0, 1, 40]))
        found.append(text)
    copy = list(plain(900))
    for _ in range(15):  # near copies, each with a character changed somewhere
        changed = list(copy)
        changed[rng.randrange(900)] = "#"
        found.append("".join(changed))
    return [*found, None, "", "x" * 99, "y" * 101, "z" * 100, "ab" * 700, "same " * 30, "same " * 30, "\0" * 130 + "q"]


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_removes_every_repeated_byte_and_no_other(spark, monkeypatch, texts, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans)) for r in remove_repeats(docs, 100).collect()}
    assert got == dict(enumerate(expected(texts, 100)))


def test_rows_without_or_with_repeated_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short"), (None, text[:120])], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.kept)) for r in remove_repeats(docs, 100).collect()) == [("1", 0), ("1", 0), ("2", 5), ("None", 0)]
    assert [len(r.kept) for r in remove_repeats(docs.limit(1), 100).collect()] == [150]
    assert remove_repeats(docs.limit(0), 100).count() == 0


def test_equal_windows_choose_equal_anchors():
    rng = random.Random(2)
    for text in (bytes(rng.choices(b"ab", k=3000)), b"x" * 900 + bytes(rng.choices(b"abc", k=500)) + b"word " * 300):
        chosen = {}
        for place, first, last in zip(*repeats.anchors(text, 100), strict=True):
            for start in range(first, last + 1):
                chosen.setdefault(text[start : start + 100], set()).add(int(place) - start)
        windows = {text[i : i + 100] for i in range(len(text) - 99)}
        assert windows == set(chosen)
        alone = {w: repeats.anchors(w, 100)[0].tolist() for w in windows}
        assert all(set(alone[w]) <= offsets for w, offsets in chosen.items())
