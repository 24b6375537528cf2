"""Hand-built cases of city matching against a gazetteer."""

import difflib

from folio.operators import entities

PARTNERS = "id bigint, state string, city string"
GAZETTEER = "id bigint, department string, city string"
ALIASES = "id bigint, alias string, city string"


def _matched(spark, partners, gazetteer, aliases=()):
    found = entities.match_cities(
        spark.createDataFrame(partners, PARTNERS), spark.createDataFrame(gazetteer, GAZETTEER), spark.createDataFrame(list(aliases), ALIASES)
    )
    assert found.columns == ["partner_id", "city", "matched_city", "method"]
    return {r.partner_id: (r.matched_city, r.method) for r in found.collect()}


def test_exact_alias_similar_and_none(spark):
    gazetteer = [
        (1, "ANTIOQUIA", "Medellín"), (2, "ANTIOQUIA", "Envigado"), (3, "CUNDINAMARCA", "Bogotá"), (4, "CUNDINAMARCA", "Chía"),
        (5, "CUNDINAMARCA", "CHIA"), (6, "CUNDINAMARCA", None),
    ]
    aliases = [(7, "Bogota DC", "Bogotá"), (8, "Envigado", "Medellín"), (9, "Capital", None)]
    partners = [
        (1, "Antioquia ", "MEDELLIN."),  # exact once folded
        (2, "ANTIOQUIA (CO)", "Envigad"),  # similar within the department
        (3, "CUNDINAMARCA", "bogota  d.c."),  # alias
        (4, "CUNDINAMARCA", "Envigado"),  # exact in another department, before the alias
        (5, "NARIÑO", "Bogta"),  # a department without cities: similar anywhere
        (6, "ANTIOQUIA", "Bogot"),  # similar only to a city of another department
        (7, "ANTIOQUIA", None),
        (8, None, " 12 "),  # no letter
        (9, None, "chia"),  # two equal names: the first
        (10, None, "capital"),  # an alias of nothing
    ]
    assert _matched(spark, partners, gazetteer, aliases) == {
        1: ("Medellín", "exact"), 2: ("Envigado", "similar"), 3: ("Bogotá", "alias"), 4: ("Envigado", "exact"), 5: ("Bogotá", "similar"),
        6: ("Bogot", "none"), 7: (None, "none"), 8: (" 12 ", "none"), 9: ("Chía", "exact"), 10: ("capital", "none"),
    }


def test_similarity_is_the_sequence_matcher_ratio(spark):
    pairs = [("envigad", "envigado"), ("ab", "axb"), ("soledad", "soacha"), ("", "x")]
    df = spark.createDataFrame(pairs, "a string, b string").select(entities.similarity("a", "b").alias("s"))
    assert [r.s for r in df.collect()] == [difflib.SequenceMatcher(None, a, b).ratio() for a, b in pairs]


def test_equally_similar_names_go_to_the_last_in_the_alphabet(spark):
    assert _matched(spark, [(1, "X", "abc")], [(1, "X", "Abcd"), (2, "X", "Abce"), (3, "X", "ABCÉ")]) == {1: ("Abce", "similar")}


def test_every_pair_that_reaches_the_threshold_is_compared(spark):
    names = ["a" * n for n in range(1, 14)]
    found = _matched(spark, [(100 + n, "Y", "a" * n + "b") for n in range(1, 13)], [(len(a), "X", a) for a in names])
    for n in range(1, 13):
        text = "a" * n + "b"
        score, best = max((difflib.SequenceMatcher(None, a, text).ratio(), a) for a in names)
        assert found[100 + n] == ((best, "similar") if score >= 0.8 else (text, "none"))
