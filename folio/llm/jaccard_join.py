"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

Two sets whose Jaccard similarity reaches the threshold can differ in few
tokens only. Order all tokens of the corpus alike, rare ones before frequent
ones, and the first few tokens of two similar sets must already have something
in common. So each set is indexed by a short prefix:

* rare tokens one by one;
* once those run out, the prefix is extended over frequent tokens, which are
  indexed as combinations of two neighbours, so that a passage many documents
  share doesn't bring all of them together.

Sets that meet in the index are compared exactly. Which tokens are frequent is
counted over the whole corpus and kept as two bit maps of fixed size. A wrong
bit there costs time, never a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from folio.llm.components import connected_components
from folio.llm.words import bound_batches, chain, in_parts, shingle_sets, text_bytes
from folio.plans.storage import materialize

#: A token in more sets than this is frequent.
FREQUENT = 32
#: Bits of each bit map: 16 MB.
MAP_BITS = 27
#: Tokens counted in one group at most, about.
GROUP_TOKENS = 2_000_000
#: A list of document ids up to this length is sent to all executors (16 MB); a longer one is joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: 256 bits of each set, in four columns: whether an odd number of its tokens begins with each byte.
PARITY = ("odd0", "odd1", "odd2", "odd3")
_PARITY_TYPES = ", ".join(f"{c} long" for c in PARITY)


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``similarity`` percent alike.

    Returns a row per input row: the id as ``doc_id``, ``n_shingles`` (size of
    the set) and ``component_id``, the smallest id reachable over links.

    Words are separated by white space and A-Z count as a-z. A text shorter than
    ``words`` is one shingle. A null or blank text has an empty set and links
    with nothing. A row without id is returned with a null component. Rows that
    repeat an id are all returned; they count as one document that has the
    shingles of each. ``similarity`` is a whole number from 75 to 100.
    """
    if not 75 <= similarity <= 100:
        raise ValueError("similarity must be from 75 to 100 percent")
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = materialize(rows.mapInArrow(_describe(words), "doc_id long, n_shingles long, digest binary, outline binary, " + _PARITY_TYPES), "shingles")
    # Documents with equal sets are linked; the one with the smallest id stands for them.
    filled = described.where("doc_id is not null and digest is not null").drop("outline", *PARITY)
    sets = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    index = materialize(_index(rows, sets, words, similarity, _token_maps(rows, words, total)), "index")

    # First each set meets the most central set under the same entry. That settles most groups of copies in one step.
    entry = F.struct((F.col("n") - F.col("rest")).alias("apart"), "doc_id", "n", "rest")
    hubs = index.groupBy("entry").agg(F.min(entry).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    near_hub = (
        index.join(hubs, "entry")
        .where(F.col("doc_id") != F.col("hub.doc_id"))
        .where(_may_reach(similarity, "n", "rest", "hub.n", "hub.rest"))
        .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
        .distinct()
    )
    tried = materialize(_plausible(described, near_hub, similarity), "pairs")
    links = materialize(_linked(rows, tried, words, similarity), "links")
    # Then only sets under one entry that are still in different components can add anything.
    labels = connected_components(links)
    placed = (
        index.join(labels, index.doc_id == labels.node, "left")
        .select("entry", "doc_id", "n", "rest", F.coalesce("component", "doc_id").alias("component"))
    )
    split = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    parity = described.where("digest is not null").select("doc_id", *PARITY)
    open_sets = materialize(placed.join(split.select("entry"), "entry").join(parity, "doc_id"), "open")
    x, y = open_sets.alias("x"), open_sets.alias("y")
    others = (
        x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.doc_id") < F.col("y.doc_id"))
               & (F.col("x.component") != F.col("y.component")) & _may_reach(similarity, "x.n", "x.rest", "y.n", "y.rest")
               & _may_be_close(similarity))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    others = materialize(_plausible(described, others, similarity), "pairs")
    links = materialize(links.union(_linked(rows, others, words, similarity)), "links")
    # Rows that repeat an id with different texts tie their sets together.
    same_id = filled.join(sets, "digest").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    repeated = same_id.where("a <> b").groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("c")).where("b < c or a < b")
    repeated = repeated.select("a", F.explode(F.array("b", "c")).alias("b"))
    labels = connected_components(links.union(repeated))
    named = sets.join(labels, sets.first_id == labels.node, "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    return described.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def _may_reach(similarity: int, n: str, rest: str, other_n: str, other_rest: str):
    """Whether two sets can have enough in common. ``rest`` bounds what a set can share with any set it first meets here."""
    return F.least(rest, other_rest) * (100 + similarity) >= (F.col(n) + F.col(other_n)) * similarity


def _may_be_close(similarity: int):
    """Whether sets x and y can be similar by their parity: each bit that differs takes a token that only one of them has."""
    apart = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in PARITY)
    return apart * (100 + similarity) <= (F.col("x.n") + F.col("y.n")) * (100 - similarity)


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, digests, outlines, parity = [], [], [], []
            for tokens in shingle_sets(text_bytes(batch["text"]), words):
                sizes.append(len(tokens))
                digests.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                uses = np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256)
                outlines.append(uses.astype(np.uint8).tobytes() if len(tokens) and uses.max() < 256 else None)
                parity.append(np.packbits(uses & 1).view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(outlines, pa.binary())]
            columns += [pa.array(bits) for bits in np.stack(parity, axis=1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "digest", "outline", *PARITY])

    return describe


def _token_maps(rows: DataFrame, words: int, total: int):
    """Bit maps over token hashes, broadcast: tokens in two sets or more, and tokens in more than FREQUENT.

    The tokens travel as packed arrays, dealt by their leading bits into groups
    of a bounded size, four bytes each.
    """
    group_bits = min(MAP_BITS - 3, max(5, int(total // GROUP_TOKENS).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = list(shingle_sets(text_bytes(batch["text"]), words))
            tokens = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
            cuts = np.searchsorted(tokens, np.arange(1, 1 << group_bits, dtype=np.uint64) << np.uint64(64 - group_bits))
            packed = (tokens >> np.uint64(32 - group_bits)).astype("<u4")
            found = [(i, part.tobytes()) for i, part in enumerate(np.split(packed, cuts)) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int32()), pa.array([p for _, p in found], pa.binary())], ["part", "tokens"]
            )

    def count(table: pa.Table) -> pa.Table:
        tokens = np.sort(np.concatenate([np.frombuffer(x, "<u4") for x in table["tokens"].to_pylist()]))
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        counts = np.diff(np.append(starts, len(tokens)))
        slots = tokens[starts] >> np.uint32(32 - (MAP_BITS - group_bits))
        maps = []
        for least in (2, FREQUENT + 1):
            bits = np.zeros(1 << (MAP_BITS - group_bits), bool)
            bits[slots[counts >= least]] = True
            maps.append(np.packbits(bits, bitorder="little").tobytes())
        return pa.table({"part": table["part"][:1], "shared": pa.array(maps[:1], pa.binary()), "frequent": pa.array(maps[1:], pa.binary())})

    dealt = rows.mapInArrow(deal, "part int, tokens binary")
    # Written first, so that the parts are counted side by side and the driver only reads maps.
    parts = materialize(dealt.groupBy("part").applyInArrow(count, "part int, shared binary, frequent binary"), "maps")
    maps = np.zeros((2, 1 << (MAP_BITS - 3)), np.uint8)
    width = 1 << (MAP_BITS - group_bits - 3)
    for part, shared, frequent in parts.toLocalIterator():
        maps[0, part * width : (part + 1) * width] = np.frombuffer(shared, np.uint8)
        maps[1, part * width : (part + 1) * width] = np.frombuffer(frequent, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(maps)


def _marked(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    slots = tokens >> np.uint64(64 - MAP_BITS)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _entries(tokens: np.ndarray, maps: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set, and for each how many tokens the set can share with one it first meets there."""
    n = len(tokens)
    frequent = _marked(maps[1], tokens)
    rare, often = tokens[~frequent], tokens[frequent]
    spare = n - -(-similarity * n // 100)  # what a similar set may lack of this one
    head = rare[: spare + 1]
    shared = _marked(maps[0], head)
    entries, rest = head[shared], n - np.flatnonzero(shared)
    if len(rare) <= spare and len(often) > 1:
        # A similar set may have none of the rare tokens. Then both sets differ in at most ``errors`` frequent ones.
        # Each difference parts one pair of common neighbours, so among the first errors + 1 such pairs one is whole.
        errors = (100 - similarity) * n // similarity - len(rare)
        run = often[: 2 * errors + 2]
        entries = np.concatenate([entries, chain(run[:-1], run[1:])])
        rest = np.concatenate([rest, np.full(len(run) - 1, n - len(rare))])
    return entries, rest


def _index(rows: DataFrame, sets: DataFrame, words: int, similarity: int, maps) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = []
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), shingle_sets(text_bytes(batch["text"]), words), strict=True):
                if len(tokens) and doc_id is not None:
                    entries, rest = _entries(tokens, maps.value, similarity)
                    if len(entries):
                        found.append((doc_id, len(tokens), entries.view(np.int64), rest.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x[0] for x in found], pa.int64()),
                    pa.array([x[1] for x in found], pa.int32()),
                    pa.array([x[2] for x in found], pa.list_(pa.int64())),
                    pa.array([x[3] for x in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "n", "entries", "rests"],
            )

    packed = rows.mapInArrow(index, "doc_id long, n int, entries array<long>, rests array<int>")
    packed = packed.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    return packed.select("doc_id", "n", F.explode(F.arrays_zip("entries", "rests")).alias("e")).select(
        "doc_id", "n", F.col("e.entries").alias("entry"), F.col("e.rests").alias("rest")
    )


def _plausible(described: DataFrame, pairs: DataFrame, similarity: int) -> DataFrame:
    """Leaves out pairs that can't be similar by their outlines: how many tokens of a set begin with each byte.

    The smaller of two counts bounds what the sets share there. Very large sets have no outline and stay.
    """

    @pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            if a is None or b is None:
                found.append(True)
                continue
            x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            found.append(int(np.minimum(x, y).sum()) * (100 + similarity) >= similarity * (int(x.sum()) + int(y.sum())))
        return pd.Series(found, dtype=bool)

    outlines = described.where("digest is not null")
    left = outlines.select(F.col("doc_id").alias("a"), F.col("outline").alias("x"))
    right = outlines.select(F.col("doc_id").alias("b"), F.col("outline").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(possible("x", "y")).select("a", "b").distinct()


def _linked(rows: DataFrame, pairs: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared token by token."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    few = ids.count() <= BROADCAST_IDS
    texts = rows.join(F.broadcast(ids) if few else ids, "doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [x.tobytes() for x in shingle_sets(text_bytes(batch["text"]), words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "tokens"])

    @pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * common >= similarity * (len(both) - common))
        return pd.Series(found, dtype=bool)

    tokens = materialize(texts.select("doc_id", "text").mapInArrow(pack, "doc_id long, tokens binary"), "tokens")
    left = tokens.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x"))
    right = tokens.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(similar("x", "y")).select("a", "b").distinct()


def keep_one_each(docs: DataFrame, words: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays, with all its columns.

    Rows without id stay. Rows that repeat an id are compared as rows: those with different texts all stay.
    """
    # A key of each id and text, as an id alone may stand for several texts.
    key = F.when(docs[id_col].isNotNull(), F.xxhash64(docs[id_col].cast("long"), docs[text_col].cast("string")))
    # Rows travel as one column, so that theirs can have any names.
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), key.alias("key"), docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    ids = keyed.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    groups = near_duplicates(keyed.select("key", "text"), words, similarity, "key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    groups = materialize(groups.join(ids, "key"), "groups")
    heads = groups.groupBy("component_id").agg(F.min(F.struct("id", "key", "rows")).alias("head")).select("head.*")
    heads = materialize(heads.select("key", "rows"), "heads")
    twice = heads.where("rows > 1").select("key")
    dropped = materialize(groups.select("key").join(heads.where("rows = 1"), "key", "left_anti"), "dropped")
    few = dropped.count() <= BROADCAST_IDS
    kept = keyed.select("key", "row").join(F.broadcast(dropped) if few else dropped, "key", "left_anti")
    if not twice.isEmpty():
        kept = kept.unionByName(keyed.select("key", "row").join(twice, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
