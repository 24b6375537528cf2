"""Finds passages that occur more than once in a corpus, byte by byte, with enhanced suffix arrays.

A suffix array of every byte of a corpus would be many times its size. But of
every ``size`` bytes one place can be chosen by content alone, so that equal
passages choose equal places. Only suffixes from these anchors are sorted, and
only if the bytes at the anchor occur elsewhere too:

* the anchors with the same bytes form a group; its suffix array with the common
  prefixes of neighbours is scanned with a stack, which yields the tree of
  common-prefix intervals, the deepest first;
* wherever intervals meet, their members have that many bytes in common to the
  right. How far they also agree to the left, and where that differs, gives the
  maximal repeats: each as far as it goes, with all its occurrences.

Groups too large for one task are settled by halving instead: a range of starts
whose outermost string is repeated is settled as a whole, one whose common core
is unique drops out, and the rest is cut in two.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.uneven import join_uneven
from folio.llm.words import in_parts, text_bytes
from folio.plans.storage import materialize

#: Bytes at an anchor that a group has in common.
GRAM = 64
#: Members of a group that one task compares at most, about 40 MB.
GROUP = 50_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_ANCHORS = "key binary, at int, anchor long, first int, last int"
_AROUND = "anchor long, busy boolean, key binary, at int, before binary, after binary"
_SPANS = "key binary, first int, last int"


def anchors(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places chosen in every window of ``size`` bytes by its content, and for each the first and last window that chose it.

    A window takes the smallest hash of 8 bytes. Where those bytes occur several
    times, it takes the first place that they don't follow again within ``GRAM``
    bytes, so all windows over the end of a word said over and over agree on one.
    """
    if len(text) < size:
        return (np.zeros(0, np.int64),) * 3
    width = size - GRAM + 1
    grams = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = ((grams[: len(text) - GRAM + 1] * _PRIME) >> np.uint64(32)).astype(np.uint32)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    # Smallest hash of each window, from running minima of blocks as wide as a window.
    blocks = np.full(-(-len(hashes) // width) * width, np.uint32(0xFFFFFFFF))
    blocks[: len(hashes)] = hashes
    blocks = blocks.reshape(-1, width)
    until = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = len(hashes) - width + 1
    smallest = np.minimum(since[:windows], until[width - 1 : width - 1 + windows])
    # The choice can only change where the smallest hash does, or where a place with it enters or leaves the window.
    before = smallest[:-1]
    changed = (smallest[1:] != before) | (hashes[: windows - 1] == before) | (hashes[width:] == before)
    starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    views = np.lib.stride_tricks.sliding_window_view(hashes, width)
    chosen = np.concatenate([_choose(grams, views, smallest, part) for part in np.split(starts, range(2048, len(starts), 2048))])
    ends = np.append(starts[1:], windows) - 1
    order = np.argsort(chosen, kind="stable")
    places, cuts = np.unique(chosen[order], return_index=True)
    return places, np.minimum.reduceat(starts[order], cuts), np.maximum.reduceat(ends[order], cuts)


def _choose(grams: np.ndarray, views: np.ndarray, smallest: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The place that each of the windows at ``starts`` takes."""
    equal = views[starts] == smallest[starts, None]
    chosen = starts + equal.argmax(axis=1)
    several = np.flatnonzero(np.count_nonzero(equal, axis=1) > 1)
    if len(several):
        rows, columns = np.nonzero(equal[several])
        places, back = np.unique(starts[several][rows] + columns, return_inverse=True)
        near = places[:, None] + np.arange(1, GRAM - 7)
        followed = (grams[near] == grams[places, None]).any(axis=1)[back]
        best = np.minimum.reduceat(columns + followed * views.shape[1], np.searchsorted(rows, np.arange(len(several))))
        chosen[several] = starts[several] + best % views.shape[1]
    return chosen


def repeated_spans(docs: DataFrame, size: int = 400) -> DataFrame:
    """Spans of bytes that belong to a string of ``size`` bytes which also starts elsewhere in the corpus.

    ``docs`` has ``key`` (binary) and ``text``. Rows that repeat a key must
    repeat the text; they count as separate texts. Returns ``key`` and
    ``spans``, in order and apart from each other, for texts with any.
    """

    placed = materialize(docs.select("key", "text").mapInArrow(_place(size), _ANCHORS), "anchors")
    # Rows without anchor are spans that repeat within their text.
    within, placed = placed.where("anchor is null"), placed.where("anchor is not null")
    groups = materialize(placed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").withColumn("busy", F.col("n") > GROUP), "groups")
    shared = join_uneven(placed, groups, ["anchor"]).distinct()
    wanted = materialize(shared.groupBy("key").agg(F.collect_list(F.struct("at", "anchor", "busy", "first", "last")).alias("places")), "wanted")
    around = materialize(docs.select("key", "text").join(wanted, "key").mapInArrow(_around(size), _AROUND), "around")

    few = around.where("not busy").drop("busy").repartition("anchor").sortWithinPartitions("anchor")
    spans = few.mapInArrow(_compare(size), _SPANS).unionByName(within.select("key", "first", "last"))
    if not groups.where("busy").isEmpty():
        spans = spans.unionByName(_halve(around.where("busy").drop("busy"), size))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = [_joined(np.array([(s["first"], s["last"]) for s in spans])) for spans in batch["spans"].to_pylist()]
            spans = pa.array(([{"first": a, "last": b} for a, b in s] for s in joined), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch["key"], spans], ["key", "spans"])

    per_text = spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return per_text.mapInArrow(join, "key binary, spans array<struct<first int, last int>>")


def remove_repeats(docs: DataFrame, size: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes that belong to a string of ``size`` bytes which also starts elsewhere.

    Elsewhere is any other place, in the same text too. Every occurrence goes,
    not all but one. Strings are judged on the whole input, never across texts.

    Returns a row per input row: the id as ``doc_id``, ``n_bytes`` of the UTF-8
    text, the removed ``spans`` (``first``, and ``last`` exclusive) and ``kept``,
    the bytes that stay. Null texts are empty. Ids may be null or repeat.
    """
    key = F.unhex(F.md5(F.concat_ws(" ", docs[id_col].cast("string"), F.coalesce(docs[text_col].cast("string"), F.lit("")))))
    rows = docs.select(key.alias("key"), docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    found = materialize(repeated_spans(rows.select("key", "text"), size), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = text_bytes(batch["text"])
            kept = []
            for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True):
                ends = [0] + [s["last"] for s in spans or ()]
                starts = [s["first"] for s in spans or ()] + [len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts, strict=True)))
            columns = [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), batch["spans"], pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<first int, last int>>, kept binary"
    cut_texts = rows.join(found, "key", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
    return cut_texts.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")))


def _place(size: int):
    """The anchors of each text, with the bytes from ``first`` to ``last`` that matter around them.

    Anchors of one text with equal surroundings are repeats already. They give
    spans, and only one of them is left to be compared with other texts.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows, counts = [], []
            for text in text_bytes(batch["text"]):
                at, first, last = anchors(text, size)
                last = last + size
                anchor = _gram_hashes(text, at)
                _, back, uses = np.unique(anchor, return_inverse=True, return_counts=True)
                again, spans, seen = np.zeros(len(at), bool), [], {}
                for i in np.flatnonzero(uses[back] > 1).tolist():
                    a, b = int(first[i]), int(last[i])
                    one = seen.setdefault((int(at[i]) - a, text[a:b]), i)
                    if one != i:
                        again[i] = True
                        spans += ((int(first[one]), int(last[one])), (a, b))
                spans = np.array(_joined(np.array(spans)) if spans else np.zeros((0, 2)), np.int64)
                kept = ~again
                none = np.zeros(len(spans), np.int64)
                rows.append((np.append(at[kept], none), np.append(anchor[kept].view(np.int64), none),
                             np.append(first[kept], spans[:, 0]), np.append(last[kept], spans[:, 1]), np.repeat([False, True], [kept.sum(), len(spans)])))
                counts.append(int(kept.sum()) + len(spans))
            if rows:
                at, anchor, first, last, settled = map(np.concatenate, zip(*rows, strict=True))
                keys = batch["key"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
                columns = [pa.array(at, pa.int32()), pa.array(anchor, pa.int64(), mask=settled), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
                yield pa.RecordBatch.from_arrays([keys, *columns], ["key", "at", "anchor", "first", "last"])

    return place


def _gram_hashes(text: bytes, places: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes at each place."""
    hashes = np.zeros(len(places), np.uint64)
    if len(places):
        words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
        for at in range(0, GRAM, 8):
            hashes = (hashes ^ words[places + at]) * _PRIME
            hashes ^= hashes >> np.uint64(29)
    return hashes


def _around(size: int):
    """The bytes on both sides of each anchor."""

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, size=1 << 20):
            found = []
            for key, text, places in zip(batch["key"].to_pylist(), text_bytes(batch["text"]), batch["places"].to_pylist(), strict=True):
                for p in places:
                    at = p["at"]
                    found.append((p["anchor"], p["busy"], key, at, text[p["first"] : at], text[at : p["last"]]))
                    if len(found) == 4096:
                        yield _batch(found, _AROUND)
                        found = []
            yield _batch(found, _AROUND)

    return around


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    names, types = zip(*(c.split(" ") for c in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def _compare(size: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("anchor", "key", "at", "before", "after")), strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, group in groupby(members(batches), key=lambda m: m[0]):
            alike: dict[tuple[bytes, bytes], list[tuple[bytes, int]]] = {}
            for _, key, at, before, after in group:
                alike.setdefault((before, after), []).append((key, at))
            for places, (left, right) in zip(alike.values(), extents(alike, size), strict=True):
                if right:
                    found += ((key, at - left, at + right) for key, at in places)
            if len(found) > 8192:
                yield _batch(found, _SPANS)
                found = []
        yield _batch(found, _SPANS)

    return compare


def extents(group: dict[tuple[bytes, bytes], list], size: int) -> list[tuple[int, int]]:
    """How far repeats of ``size`` bytes or more reach before and after the anchor, for each distinct surrounding; (0, 0) without any."""
    sides = list(group)
    reach = [(len(b), len(a)) if len(group[b, a]) > 1 and len(b) + len(a) >= size else (0, 0) for b, a in sides]
    if len(sides) == 1:
        return reach
    before = [int.from_bytes(b[::-1].ljust(size, b"\0"), "big") for b, _ in sides]
    after = [int.from_bytes(a.ljust(size, b"\0"), "big") for _, a in sides]

    def common(numbers: list[int], side: int, i: int, j: int) -> int:
        same = size - ((numbers[i] ^ numbers[j]).bit_length() + 7) // 8
        return min(same, len(sides[i][side]), len(sides[j][side]))

    by_left = sorted(range(len(sides)), key=lambda i: (before[i], i))
    rank = [0] * len(sides)
    for place, i in enumerate(by_left):
        rank[i] = place

    def meet(one: list[int], other: list[int], depth: int) -> list[int]:
        """Members of two intervals, by rank of their left sides, agree in ``depth`` bytes to the right. The nearest ranks agree most to the left."""
        small, large = sorted((one, other), key=len)
        for r in small:
            at = bisect_left(large, r)
            for near in large[max(0, at - 1) : at + 1]:
                i, j = by_left[r], by_left[near]
                left = common(before, 0, i, j)
                if left + depth >= size:
                    for k in (i, j):
                        reach[k] = (max(reach[k][0], left), max(reach[k][1], depth))
        if len(small) < 8:
            for r in small:
                insort(large, r)
        else:
            large += small
            large.sort()
        return large

    suffixes = sorted(range(len(sides)), key=lambda i: (after[i], i))
    stack: list[tuple[list[int], int]] = []
    for i, following in zip(suffixes, [*suffixes[1:], None], strict=True):
        depth = -1 if following is None else common(after, 1, i, following)
        interval = [rank[i]]
        while stack and stack[-1][1] >= depth:
            below, shared = stack.pop()
            interval = meet(below, interval, shared)
        stack.append((interval, depth))
    return reach


def _halve(around: DataFrame, size: int) -> DataFrame:
    """The spans of groups of any size, by equality of strings alone.

    A string of ``size`` bytes may start from 0 to ``size - GRAM`` bytes before
    an anchor. Each step takes a range of such starts and compares the longest
    string they cover and the core they all share.
    """
    rows = around.select("anchor", "key", "at", F.length("before").alias("before"), F.concat("before", "after").alias("bytes"))
    rows = rows.withColumn("near", F.lit(0)).withColumn("far", F.lit(size - GRAM))
    spans = None
    while not rows.isEmpty():
        def string(first, last):
            inside = (first >= 0) & (last <= F.length("bytes"))
            return F.when(inside, F.md5(F.concat(F.substring(F.col("bytes"), first + 1, last - first), F.encode(F.concat_ws(" ", "anchor", "near"), "utf-8"))))

        rows = rows.withColumn("core", string(F.col("before") - F.col("near"), F.col("before") - F.col("far") + size))
        rows = materialize(rows.withColumn("whole", string(F.col("before") - F.col("far"), F.col("before") - F.col("near") + size)).where("core is not null"), "starts")
        cores = materialize(rows.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "cores")
        rows = materialize(join_uneven(rows, cores, ["core"]), "starts")
        wholes = rows.where("whole is not null").groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one")).where("n > 1")
        wholes = materialize(wholes, "wholes")
        settled = materialize(join_uneven(rows, wholes, ["whole"]), "settled")
        more = settled.select("key", (F.col("at") - F.col("far")).alias("first"), (F.col("at") - F.col("near") + size).alias("last"))
        spans = more if spans is None else spans.unionByName(more)
        # One of each set of equal strings goes on, for others to meet it in a shorter string.
        open_rows = rows.join(settled.select("anchor", "key", "at", "near").distinct(), ["anchor", "key", "at", "near"], "left_anti")
        open_rows = open_rows.unionByName(settled.where(F.struct("key", "at") == F.col("one")).drop("one")).where("near < far").drop("core", "whole")
        middle = F.floor((F.col("near") + F.col("far")) / 2).cast("int")
        halves = F.array(F.struct(F.col("near"), middle.alias("far")), F.struct((middle + 1).alias("near"), F.col("far")))
        rows = open_rows.withColumn("half", F.explode(halves)).drop("near", "far").select("*", "half.near", "half.far").drop("half")
        rows = materialize(rows, "starts")
    return spans


def _joined(spans: np.ndarray) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch as one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    opens = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > ends[:-1]]))
    return list(zip(spans[opens, 0].tolist(), ends[np.append(opens[1:], len(ends)) - 1].tolist(), strict=True))
