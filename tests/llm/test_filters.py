"""Classifiers, rules, personal data and mixing on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio.llm import quality
from folio.llm.host_rules import host_quality
from folio.llm.mixing import mix_sources, repeat_documents, source_targets
from folio.llm.personal_data import CERTAIN, find_personal_data, mask_personal_data
from folio.llm.quality import keep_good, score_quality, train_quality
from folio.llm.toxicity import score_toxicity, train_toxicity

DOCS = "doc_id long, text string, source string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, good) in kinds.items() for m in re.finditer(p, text) if good(m[0])]


def test_personal_data_matches_a_plain_search(spark):
    # Addresses and numbers are made up for the test.
    texts = [
        "1.2.3.4.5.6.7.8 a@b.c@d.e x@y.com_z@q.org é+1 (234) 567-8901. 4111 1111 1111 1111", "😀 +12345678 😀a.b@c-d.e..f 256.1.1.1 001.1.1.1",
        "9" * 20000 + " " + "a" * 20000, None, "", "1.2.3.4 " * 500, "+1 22 333 4444 5555 and 4111-1111-1111-1112",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in find_personal_data(docs).collect():
        want = [] if row.doc_id == 2 else plain_spans(texts[row.doc_id] or "")
        assert [(s.kind, s.first, s.last) for s in row.spans if s.kind in CERTAIN] == want


def test_checks_context_and_masks(spark):
    # Numbers are made up for the test.
    rows = [(1, "to GB82 WEST 1234 5698 7654 32 now"), (2, "to GB83 WEST 1234 5698 7654 32 now"), (3, "call 555 123 4567"), (4, "lot 555 123 4567"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    want = {1: "to <IBAN> now", 2: rows[1][1], 3: "call <LOCAL_PHONE>", 4: rows[3][1], 5: None}
    assert {r.doc_id: r.text for r in masked.collect()} == want


def test_rules_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab cd ef g# |h".split(), k=rng.randint(1, 90))) + rng.choice(["", "\na b\n \na b\n\n a b"]) for _ in range(60)]
    texts += [None, "", "\n \n", "a a a a", "word " * 3000]
    hosts = ["good", "bad", None]
    docs = spark.createDataFrame([(i, t, hosts[i % 3], "en") for i, t in enumerate(texts)], DOCS)
    for row in host_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == want
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_a_bad_host_takes_its_good_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 20 == 0 else "short", "bad", "en") for i in range(200)] + [(1000 + i, good, f"h{i % 4}", "en") for i in range(200)]
    kept = {r.doc_id for r in host_quality(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == set(range(1000, 1200))


def test_targets_are_capped_and_reshared():
    assert source_targets({"a": 10, "b": 100, None: 90}, (5.0, 2.0, 1.0)) == pytest.approx({"a": 30, "b": 170 * 2 / 3, None: 170 / 3})
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0.0}


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", None]), "en") for i in range(600)] + [(600, None, "c", None), (None, "x y", "a", "en")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 3 * r.size for r in mixed)
    for source in {(r.source_size, r.target) for r in mixed}:
        assert abs(sum(r.taken for r in mixed if (r.source_size, r.target) == source) - source[1]) <= 40
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    copies = {r.doc_id: r.copies for r in mixed}
    assert Counter(r.doc_id for r in repeated.collect()) == Counter({i: n for i, n in copies.items() if n})
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose; bad texts are full of signs, and toxic ones have some of a few invented insults."""
    rng = random.Random(4)
    names = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(400)]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(names, k=rng.randint(20, 120))
        toxic, good = i % 6 == 0, i % 5 != 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zorgwit", "blagfid", "quonk"])
        rows.append((i, " ".join(w if good else w + "###" for w in words), f"s{i % 7}", "en"))
        labels.append((i, int(good), int(toxic)))
    rows += [(2000, None, None, None), (2001, "", "s1", "en"), (2002, "nothing of note " * 4000, "s1", "en")]
    labels += [(2000, None, None), (5000, 1, 0)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    model = train_quality(docs, labels.where("doc_id % 3 > 0"))
    scored = score_quality(docs, model)
    held = scored.join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = held.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97 and scored.count() == docs.count()
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == scored.where("kept").count()


def test_toxicity_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    scored = score_toxicity(docs, train_toxicity(docs, labels.where("doc_id % 5 > 0")))
    held = scored.join(docs, "doc_id").join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in held) > 0.97 * len(held)
    found = {r.text[s.first : s.last] for r in held for s in r.spans if " " not in r.text[s.first : s.last]}
    assert found == {"zorgwit", "blagfid", "quonk"}
    odd = {r.doc_id: r for r in scored.where("doc_id >= 2000").collect()}
    assert len(odd) == 3 and all(r.score < 0.3 and not r.spans for r in odd.values())


def test_without_labels_everything_stays(spark, corpus):
    docs, labels = corpus
    assert train_quality(docs, labels.limit(0)) is None
    assert score_quality(docs, None).where("kept and score is null").count() == docs.count()
    assert score_toxicity(docs, train_toxicity(docs, labels.limit(0))).where("score between 0 and 0.3").count() == docs.count()
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels)).count() == 0


def test_mix_reaches_targets_without_ids(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 1]), f"{i % 150} " * 10, "a" if i < 100 else "b", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    words = Counter()
    for r in repeat_documents(docs).collect():
        words[r.source] += len(r.text.split())
    assert words == pytest.approx(source_targets({"a": 1000, "b": 5000}), abs=10)


def test_labelled_documents_fill_the_pool(spark, corpus, monkeypatch):
    docs, labels = corpus
    seen = []
    monkeypatch.setattr(quality, "LABELLED_DOCS", 200)
    monkeypatch.setattr(quality, "POOL_DOCS", 100)
    monkeypatch.setattr(quality, "co_train", lambda views, truth: seen.extend(truth))
    quality.train_quality(docs, labels)
    assert sum(map(math.isnan, seen)) == 100
