"""Vectorized word hashing: the words of many texts become one array of 64-bit hashes.

A text is UTF-8 bytes. A rolling polynomial over the bytes gives every word its
hash with a few numpy passes and no Python object per word. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: White space that separates words.
SPACES = b" \t\n\x0b\x0c\r"

#: Texts are hashed in buffers of about this many bytes, which bounds the memory a worker needs.
BUFFER = 1 << 17

#: Documents that travel to a Python worker together.
BATCH_ROWS = 1_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two values in order."""
    return mix(left * _FOLD + right)


def separated_by(spaces: bytes) -> np.ndarray:
    """Which byte values belong to words when ``spaces`` separate them."""
    table = np.ones(256, bool)
    table[list(spaces)] = False
    return table


#: Runs of anything but white space.
PLAIN_WORDS = separated_by(SPACES)
#: Runs of letters: ASCII letters and every byte of a longer UTF-8 character.
LETTER_WORDS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])

_BYTES = mix(np.arange(256, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0x5851F42D4C957F2D
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BUFFER * 2)
        _powers[:] = [np.full(size, value, np.uint64) for value in (_BASE, pow(_BASE, -1, 1 << 64))]
        for table in _powers:
            table[0] = 1
            np.cumprod(table, out=table)
    return _powers


def _pieces(texts: Sequence[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """(text number, offset, bytes), long texts cut at a space."""
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > BUFFER:
            cut = text.rfind(b" ", at, at + BUFFER)
            if cut <= at:
                cut = text.find(b" ", at + BUFFER)
            if cut < 0:
                break
            yield i, at, text[at:cut]
            at = cut
        yield i, at, text[at:] if at else text


class Words:
    """The words of a batch of texts, in order.

    ``counts`` has the words of each text, ``hashes`` one value per word,
    ``starts`` and ``ends`` its bytes within its text, and ``heads`` the hash of
    its first ``head`` bytes if that was asked for.
    """

    def __init__(self, texts: Sequence[bytes], belongs: np.ndarray = PLAIN_WORDS, head: int = 0):
        self.counts = np.zeros(len(texts), np.int64)
        self._belongs, self._head = belongs, head
        found: list[tuple[np.ndarray, ...]] = []
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for piece in _pieces(texts):
            if held and size + len(piece[2]) > BUFFER:
                found.append(self._hash(held))
                held, size = [], 0
            held.append(piece)
            size += len(piece[2]) + 1
        if held:
            found.append(self._hash(held))
        empty = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        self.hashes, self.starts, self.ends, self.heads = map(np.concatenate, zip(*found)) if found else empty
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def _hash(self, held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        buffer = np.frombuffer(b" ".join(p[2] for p in held) + b" ", np.uint8)
        inside = np.concatenate([[False], self._belongs[buffer]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _power_tables(len(buffer))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[buffer] * power[: len(buffer)])])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        heads = hashes
        if self._head:
            heads = mix((sums[np.minimum(ends, starts + self._head)] - sums[starts]) * inverse[starts] + _STEP)
        bounds = np.cumsum([0] + [len(p[2]) + 1 for p in held])
        per_piece = np.diff(np.searchsorted(starts, bounds))
        np.add.at(self.counts, [p[0] for p in held], per_piece)
        shift = np.repeat(bounds[:-1] - np.array([p[1] for p in held]), per_piece)
        return hashes, starts - shift, ends - shift, heads


def shingle_sets(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words.

    A text with fewer words has one run, the whole text; one without words has none.
    """
    words = Words(texts)
    runs = words.hashes
    for k in range(1, size):
        runs = chain(runs[: len(words.hashes) - k], words.hashes[k:])
    for start, count in zip(words.offsets[:-1].tolist(), words.counts.tolist(), strict=True):
        if count >= size:
            yield np.unique(runs[start : start + count - size + 1])
        elif count:
            whole = np.array([count], np.uint64)
            for h in words.hashes[start : start + count]:
                whole = chain(whole, h)
            yield whole
        else:
            yield np.zeros(0, np.uint64)



def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of ``BATCH_ROWS`` in this session, unless it has a setting of its own.

    Spark's default is ten times as many, and both sides of the transfer hold whole batches of texts.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_ROWS))


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that long texts don't add up in a worker."""
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        parts = lengths // size
        starts = np.flatnonzero(np.diff(parts, prepend=-1)) if len(parts) else np.zeros(0, int)
        for start, end in zip(starts, np.append(starts[1:], len(parts)), strict=True):
            yield batch.slice(int(start), int(end - start))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null reads as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]
