"""Byte-pair encoding and decoding that encodes text shared by documents once.

A rolling hash cuts each text where its last few bytes have a certain pattern,
so a passage is cut alike wherever it stands, and its chunks are found in a memo
by every document after the first. A cut can fall inside a word, whose tokens
then differ from those of its halves. Such a join is repaired: the piece to
encode anew grows in both directions until it ends at white space, where the
ids of both sides are those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.columns import id_of, text_of
from folio.llm.encoder import shared_definition, word_encoder
from folio.llm.words import PLAIN_WORDS, bound_batches, in_parts, mix, text_bytes

#: Chunks have 2 ** CHUNK_BITS bytes on average.
CHUNK_BITS = 7
#: Chunks a worker remembers, at about 600 bytes each. When they are more, it starts afresh.
MEMO_CHUNKS = 20_000
#: Words it remembers besides, for chunks that are new.
MEMO_WORDS = 100_000

_GEAR = (mix(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cut_places(text: np.ndarray) -> np.ndarray:
    """Where a rolling hash over the last eight bytes cuts a text."""
    rolled = _GEAR[text]
    for width in (1, 2, 4):
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    return np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def chunk_bounds(text: bytes) -> np.ndarray:
    """Bounds of the chunks and of the repaired joins between them; all lie at white space or at an end."""
    signs = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero(~PLAIN_WORDS[signs])
    edges = np.concatenate([[0], spaces, [len(text)]])
    cuts = cut_places(signs)
    after = np.searchsorted(edges, cuts)
    after = np.minimum(after, len(edges) - 1)
    return np.unique(np.concatenate([[0], edges[np.maximum(after - 1, 0)], edges[after], [len(text)]]))


class ChunkEncoder:
    """Encodes and decodes texts exactly as the library does, one after the other."""

    def __init__(self, definition: str):
        self._words = word_encoder(definition, MEMO_WORDS)
        self._memo: dict[bytes, bytes] = {}
        self._plain = self._words.tokenizer.decoder is None
        vocabulary = self._words.tokenizer.get_vocab(with_added_tokens=True)
        self._tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._tokens[i] = token

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self._words.drops_spaces or not text:
            return self._words.encode(text)  # white space is no safe place for a join
        found = []
        bounds = chunk_bounds(text).tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            chunk = text[start:end]
            ids = self._memo.get(chunk)
            if ids is None:
                if len(self._memo) >= MEMO_CHUNKS:
                    self._memo.clear()
                ids = self._memo[chunk] = self._words.encode(chunk)
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self._plain:  # without a decoder, the library joins tokens with blanks
            return " ".join(map(self._tokens.__getitem__, numbers))
        return self._words.tokenizer.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """The encoder of this worker process, which keeps its chunks from one task to the next."""
    return ChunkEncoder(definition)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """Encode every whole text with the tokenizer file ``tokenizer`` and decode the ids again.

    Returns per input row ``doc_id``, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``, which is null if ``decode`` is
    off. Null texts are empty; an empty text has no ids.
    """
    bound_batches(docs.sparkSession)
    definition = shared_definition(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(definition.value)
        for batch in in_parts(batches):
            ids = [encoder.encode(t) for t in text_bytes(batch["text"])]
            columns = [
                batch["doc_id"],
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([encoder.decode(x) if decode else None for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(id_of(docs, id_col), text_of(docs, text_col))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
