"""Ranked lexical search: the best documents of a corpus for each query, found with MaxScore and bounds on pairs of terms.

The documents are indexed in blocks. A block holds, for each term of the
queries, the documents with it and its impact there, the term's share of a
score. For neighbouring terms of a query it also holds the highest impact that
both reach together in one document. Two terms seldom peak in the same document,
so pair bounds add up to a lower limit than the terms' own peaks, and a search
can pass over more: whole blocks, and within a block all documents that only
have terms which together can't lift them over the scores already found.

Bounds only save work. The documents returned are the best of all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.columns import id_of, text_of
from folio.llm.words import Words, in_parts, text_bytes
from folio.plans.storage import materialize

#: Runs of ASCII letters and digits and of all other characters beyond ASCII are terms.
TERMS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Queries searched for at once. Their terms are sent to all executors.
QUERIES = 2000
#: Blocks searched first, to find scores that documents elsewhere have to beat.
FIRST_BLOCKS = 16

_BLOCK = "docs array<long>, lengths binary, bounds binary, found binary, uses binary, filled long, tokens long"
_IMPACTS = "docs array<long>, bounds binary, found binary, impacts binary, pairs binary"
_HITS = "query int, doc_id long, score long"


class Queries:
    """Queries as numbers of terms in ``vocabulary``, with every two neighbours in order of rarity as a pair."""

    def __init__(self, texts: list[str | None]):
        words = Words([(t or "").encode() for t in texts], TERMS)
        self.vocabulary, terms = np.unique(words.hashes, return_inverse=True)
        self.counts = [Counter(terms[a:b].tolist()) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]

    def weigh(self, weights: np.ndarray) -> None:
        """Pairs (term, its repeats, other term, its repeats); a last single term has no other."""
        self.weights = weights
        numbers: dict[tuple, int] = {}
        self.pairs = []
        for counts in self.counts:
            ordered = sorted(counts.items(), key=lambda x: (-weights[x[0]], x[0]))
            pairs = [(*a, *b) for a, b in zip(ordered[::2], ordered[1::2], strict=False)]
            if len(ordered) % 2:
                pairs.append((*ordered[-1], -1, 0))
            self.pairs.append([(numbers.setdefault(p, len(numbers)), p) for p in pairs])
        self.all_pairs = list(numbers)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``query_col`` and ``text``).

    Returns ``query_col``, ``rank`` from 1, ``doc_id`` and ``score``, the highest
    score first and equal ones by ascending id, null last. Scores are whole
    numbers above 0; a query gets fewer than ``k`` documents if fewer have any of
    its terms, and none if it is null or empty. Null and blank texts are never
    found. Rows that repeat an id are ranked one by one.

    A-Z count as a-z. A term weighs ``1000 * ln((2N + 2) / (2df + 1))``, rounded
    down, where df of the N documents with terms have it; its impact grows with
    its uses in the document and shrinks with the document's length.
    """
    rows = docs.select(id_of(docs, id_col), text_of(docs, text_col))
    asked = queries.select(query_col, F.col("text").cast("string")).toLocalIterator()
    found = None
    while batch := list(islice(asked, QUERIES)):
        hits = _search(rows, Queries([r[1] for r in batch]), k)
        names = [(i, r[0]) for i, r in enumerate(batch)]
        names = docs.sparkSession.createDataFrame(names, f"query int, {query_col} {queries.schema[query_col].dataType.simpleString()}")
        hits = hits.join(F.broadcast(names), "query").select(query_col, "rank", "doc_id", "score")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return queries.limit(0).select(query_col, F.lit(0).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")))
    return found


def _search(rows: DataFrame, queries: Queries, k: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    blocks = materialize(rows.mapInArrow(_file(context.broadcast(queries.vocabulary)), _BLOCK), "blocks")
    docs, tokens = blocks.agg(F.sum("filled"), F.sum("tokens")).first()
    queries.weigh(_weights(blocks, len(queries.vocabulary), docs or 0))
    shared = context.broadcast(queries)
    index = materialize(blocks.mapInArrow(_weigh(shared, docs or 0, tokens or 1), _IMPACTS), "index")

    mark = F.xxhash64("pairs")
    lowest = [r[0] for r in index.select(mark.alias("mark")).orderBy("mark").limit(FIRST_BLOCKS).collect()]
    some = index.where(mark.isin(lowest)).limit(FIRST_BLOCKS)
    first = some.repartition(FIRST_BLOCKS).mapInArrow(_find(shared, context.broadcast(np.ones(len(queries.counts), np.int64)), k), _HITS)
    floors = np.ones(len(queries.counts), np.int64)
    for query, floor in _best(first, k).where(F.col("rank") == k).select("query", "score").collect():  # one row a query
        floors[query] = floor
    return _best(index.mapInArrow(_find(shared, context.broadcast(floors), k), _HITS), k)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _file(vocabulary):
    """Blocks of documents: for each query term the places of documents with it, and its uses there."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in in_parts(batches):
            words = Words(text_bytes(batch["text"]), TERMS)
            places = np.repeat(np.arange(len(words.counts)), words.counts)
            at = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            hit = known[at] == words.hashes if len(known) else np.zeros(len(places), bool)
            keys, uses = np.unique(at[hit] * len(words.counts) + places[hit], return_counts=True)
            terms, found = np.divmod(keys, max(len(words.counts), 1))
            bounds = np.searchsorted(terms, np.arange(len(known) + 1))
            yield _row(
                [batch["doc_id"].to_pylist(), *(x.astype("<i4").tobytes() for x in (words.counts, bounds, found, uses)),
                 int(np.count_nonzero(words.counts)), int(words.counts.sum())],
                _BLOCK,
            )

    return file


def _row(values: list, schema: str) -> pa.RecordBatch:
    kinds = {"array<long>": pa.list_(pa.int64()), "binary": pa.binary(), "long": pa.int64()}
    names, types = zip(*(c.split(" ") for c in schema.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[t]) for v, t in zip(values, types, strict=True)], list(names))


def _ints(column: pa.Array, row: int, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(column[row].as_py(), kind)


def _weights(blocks: DataFrame, size: int, docs: int) -> np.ndarray:
    """The weight of every term, from the number of documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                df += np.diff(_ints(batch["bounds"], i))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(df)), pa.array(df[df > 0])], ["term", "df"])

    counts = blocks.select("bounds").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(size, np.int64)
    for term, df in counts.collect():  # no more rows than the queries have terms
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))
    return weights


def _weigh(queries, docs: int, tokens: int):
    """Turns uses into impacts, and finds the most that each pair of terms reaches in one document of the block."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, bounds, found, uses = (_ints(batch[c], i) for c in ("lengths", "bounds", "found", "uses"))
                penalty = 100 - 25 + (25 * lengths.astype(np.int64) * docs) // tokens
                uses = uses.astype(np.int64)
                impacts = (1_000_000_000 * uses) // (1000 * uses + 12 * penalty[found])
                impacts *= np.repeat(asked.weights, np.diff(bounds))
                both = np.zeros(len(lengths), np.int64)
                most = np.zeros(len(asked.all_pairs), np.int64)
                for number, (a, times_a, b, times_b) in enumerate(asked.all_pairs):
                    one, other = slice(bounds[a], bounds[a + 1]), slice(bounds[b], bounds[b + 1]) if b >= 0 else slice(0)
                    both[found[one]] = impacts[one] * times_a
                    both[found[other]] += impacts[other] * times_b
                    most[number] = max(both[found[one]].max(initial=0), both[found[other]].max(initial=0))
                    both[found[one]] = 0
                    both[found[other]] = 0
                yield _row([batch["docs"][i].as_py(), *(batch[c][i].as_py() for c in ("bounds", "found")), impacts.tobytes(), most.tobytes()], _IMPACTS)

    return weigh


def _find(queries, floors, k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = [_ints(batch["bounds"], i), _ints(batch["found"], i), _ints(batch["impacts"], i, "<i8")]
                docs = np.array(batch["docs"][i].as_py(), object)
                order = np.array([np.iinfo(np.int64).max if d is None else d for d in docs], np.int64)
                most = _ints(batch["pairs"], i, "<i8")
                hits = []
                for query, pairs in enumerate(queries.value.pairs):
                    places, scores = best_in_block(block, len(docs), pairs, most, int(floors.value[query]), k)
                    top = np.lexsort((order[places], -scores))[:k]
                    hits += zip([query] * len(top), docs[places[top]], scores[top].tolist(), strict=True)
                columns = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)], ["query", "doc_id", "score"]
                )

    return find


def best_in_block(block: list[np.ndarray], size: int, pairs: list[tuple], most: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of documents that may be among the k best: all with ``floor`` or more that the block's own k-th best doesn't beat."""
    none = np.zeros(0, np.int64)
    pairs = sorted(pairs, key=lambda p: -most[p[0]])
    bound = sum(int(most[number]) for number, _ in pairs)
    if bound < floor:
        return none, none
    bounds, found, impacts = block
    scores = np.zeros(size, np.int64)
    alive = None
    for number, (a, times_a, b, times_b) in pairs:
        if not most[number]:
            break
        for term, times in ((a, times_a), (b, times_b)):
            if term < 0:
                continue
            places, gains = found[bounds[term] : bounds[term + 1]], impacts[bounds[term] : bounds[term + 1]]
            if alive is None:
                scores[places] += gains * times
            elif len(places):  # only documents still in the running are looked up
                at = np.minimum(np.searchsorted(places, alive), len(places) - 1)
                hit = places[at] == alive
                scores[alive[hit]] += gains[at[hit]] * times
        bound -= int(most[number])
        if alive is None and size > k:
            floor = max(floor, int(np.partition(scores, size - k)[size - k]))
        if alive is not None or bound < floor:
            # What no term so far has lifted can't reach the floor any more.
            running = np.flatnonzero(scores) if alive is None else alive
            alive = running[scores[running] + bound >= floor]
            if not len(alive):
                return none, none
    alive = np.flatnonzero(scores) if alive is None else alive
    alive = alive[scores[alive] >= max(floor, 1)]
    return alive, scores[alive]
