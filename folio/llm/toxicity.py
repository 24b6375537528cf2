"""Tags toxic spans with a linear-chain conditional random field and scores documents by them.

Labels mark whole documents, so token labels come first: in a toxic document,
the words that toxic documents have and others hardly do are toxic tokens. The
field has two states, clean and toxic. It learns a weight for each word and for
its beginning, and how states follow each other. Forward and backward passes
give each token's probability, and those add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.columns import id_of, text_of
from folio.llm.words import LETTER_WORDS, Words, in_parts, shingle_sets, text_bytes

#: Labelled documents the model is fitted on, at most, and the longest text among them.
SAMPLE_DOCS = 8_000
SAMPLE_CHARS = 20_000
#: A word is a toxic token if this many toxic documents have it and so small a share of its documents is clean.
LEAST_DOCS = 3
MOST_CLEAN = 0.2
#: Documents the field itself is trained on, half of them toxic if there are enough.
FIELD_DOCS = 1_500
STEPS = 60
#: Hashed weights: a word and the first bytes of a word each have one.
WEIGHT_BITS = 18
HEAD_BYTES = 8
#: Tokens at least this likely to be toxic form the spans.
SPAN_PROBABILITY = 0.5
#: Log odds of a word the field knows nothing about. Fixed, so that long texts of rare words stay clean.
UNKNOWN_WORD = -8.0


@dataclass
class ToxicityModel:
    """``words`` and ``heads`` are log odds by hash, ``moves`` the odds of toxic after clean, and after toxic."""

    words: np.ndarray
    heads: np.ndarray
    moves: tuple[float, float]
    scale: float
    shift: float

    def token_odds(self, words: Words) -> np.ndarray:
        slots = [(h >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64) for h in (words.hashes, words.heads)]
        return self.words[slots[0]] + self.heads[slots[1]] + UNKNOWN_WORD

    def probabilities(self, words: Words) -> np.ndarray:
        """Probability of each token to be toxic, given its whole text."""
        ahead, behind = passes(np.exp(np.clip(self.token_odds(words), -30, 30)), words.offsets, self.moves)
        odds = ahead * behind
        return odds / (1 + odds)

    def score(self, words: Words, tokens: np.ndarray) -> np.ndarray:
        """Per text, from its tokens' probabilities: how likely the text counts as toxic."""
        clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(tokens, 1 - 1e-9)))])
        clean = np.minimum(clean[words.offsets[1:]] - clean[words.offsets[:-1]], 0)
        return 1 / (1 + np.exp(-(self.scale * _evidence(clean) + self.shift)))


def _evidence(clean: np.ndarray) -> np.ndarray:
    """Log odds that some token is toxic, within bounds; ``clean`` is the log probability that none is."""
    return np.clip(np.log(-np.expm1(np.minimum(clean, -1e-9))) - clean, -8, 8)


def passes(odds: np.ndarray, offsets: np.ndarray, moves: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state at each token, for all texts at once.

    ``odds`` are those of the tokens alone. The first has them included, the second has not.
    """
    enter, stay = moves
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, ends = offsets[:-1][order], offsets[1:][order] - 1
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    before = after = np.zeros(0)
    for t, n in enumerate(active.tolist()):
        at = starts[:n] + t
        before = odds[at] * ((enter + stay * before[:n]) / (1 + before[:n]) if t else enter)
        ahead[at] = before
        at = ends[:n] - t
        if t:
            after = (1 + stay * after[:n]) / (1 + enter * after[:n])
            behind[at] = after
            after = after * odds[at]
        else:
            after = odds[at]
    return ahead, behind


def _distinct(texts: list[bytes]) -> list[int]:
    """Texts without near copies, which would make all of their words look telling."""
    seen: set[int] = set()
    kept = []
    for i, shingles in enumerate(shingle_sets(texts, 5)):
        marks = shingles[:4].tolist()
        if seen.isdisjoint(marks):
            kept.append(i)
        seen.update(marks)
    return kept


def fit(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Learn from texts and their 0/1 labels. Without both labels, every text scores the share of toxic ones."""
    size = 1 << WEIGHT_BITS
    kept = _distinct(texts)
    texts, toxic = [texts[i] for i in kept], toxic[kept].astype(bool)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.01
    model = ToxicityModel(np.zeros(size), np.zeros(size), (0.01, 0.05), 0.0, float(np.log(rate / (1 - rate))))
    if toxic.all() or not toxic.any():
        return model
    words = Words(texts, LETTER_WORDS, HEAD_BYTES)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    tokens, which = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(which * len(texts) + owner)
    of_toxic = np.bincount(pairs // len(texts), toxic[pairs % len(texts)], len(tokens))
    documents = np.bincount(pairs // len(texts), minlength=len(tokens))
    telling = (of_toxic >= LEAST_DOCS) & (documents - of_toxic <= MOST_CLEAN * documents)
    # Of many words, some are in toxic documents by chance. Fewer than one of them passes this test.
    found, clean = of_toxic[telling], (documents - of_toxic)[telling]
    share, total = toxic.mean(), documents[telling]
    surprise = found * np.log(found / total / share) + clean * np.log(np.maximum(clean, 1) / total / (1 - share))
    telling[telling] = surprise >= np.log(max(1, np.count_nonzero(documents >= LEAST_DOCS)))
    truth = telling[which] & toxic[owner]

    # The field learns from toxic texts and as many others as there is room for.
    picked = np.concatenate([np.flatnonzero(toxic)[: FIELD_DOCS // 2], np.flatnonzero(~toxic)])[:FIELD_DOCS]
    sample = Words([texts[i] for i in picked], LETTER_WORDS, HEAD_BYTES)
    labels = np.concatenate([truth[words.offsets[i] : words.offsets[i + 1]] for i in picked]).astype(float)
    _train(model, sample, labels)

    probabilities = model.probabilities(words)
    model.scale = 1.0
    clean = np.add.reduceat(np.append(np.log1p(-np.minimum(probabilities, 1 - 1e-9)), 0), words.offsets[:-1])
    _calibrate(model, _evidence(np.where(words.counts > 0, clean, 0)), toxic)
    return model


def _train(model: ToxicityModel, words: Words, labels: np.ndarray) -> None:
    """Gradient steps on the likelihood of the labels: each weight moves by observed minus expected toxic tokens."""
    size = 1 << WEIGHT_BITS
    slots = [(h >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64) for h in (words.hashes, words.heads)]
    follows = np.ones(len(labels), bool)
    follows[words.offsets[:-1][words.counts > 0]] = False
    second = np.flatnonzero(follows)
    logs = np.log(model.moves)
    grown = [np.full(size, 1e-3), np.full(size, 1e-3)]
    moves_grown = np.full(2, 1e-3)
    for _ in range(STEPS):
        odds = np.exp(np.clip(model.token_odds(words), -30, 30))
        ahead, behind = passes(odds, words.offsets, model.moves)
        expected = ahead * behind / (1 + ahead * behind)
        off = labels - expected
        for table, slot, sums in zip((model.words, model.heads), slots, grown, strict=True):
            slope = np.bincount(slot, off, size) - 0.01 * table
            sums += slope**2
            table += slope / np.sqrt(sums)
        # Expected moves into toxic, from clean and from toxic.
        before, here = ahead[second - 1], odds[second] * behind[second]
        enter, stay = model.moves
        weights = np.stack([np.ones(len(second)), enter * here, before, before * stay * here])
        weights /= weights.sum(axis=0)
        seen = np.array([((1 - labels[second - 1]) * labels[second]).sum(), (labels[second - 1] * labels[second]).sum()])
        slope = seen - weights[[1, 3]].sum(axis=1) - 0.1 * logs
        moves_grown += slope**2
        logs = np.clip(logs + 0.1 * slope / np.sqrt(moves_grown), -10, 3)
        model.moves = (float(np.exp(logs[0])), float(np.exp(logs[1])))


def _calibrate(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression from evidence to label, by Newton steps."""
    x = np.stack([evidence, np.ones(len(evidence))])
    fitted = np.array([0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(fitted @ x, -30, 30)))
        slope = x @ (toxic - p) - [0.1 * fitted[0], 0.01 * fitted[1]]
        bend = (x * (p * (1 - p))) @ x.T + np.diag([0.1, 0.01])
        fitted = fitted + np.clip(np.linalg.solve(bend, slope), -1, 1)
    model.scale, model.shift = float(max(fitted[0], 0)), float(fitted[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on a sample of the documents that ``labels`` (``doc_id`` and 0/1 in ``label_col``) marks.

    The sample has up to SAMPLE_DOCS documents of up to SAMPLE_CHARS characters,
    chosen by a hash of their id. Null labels, ids and texts are passed over.
    """
    marked = labels.select(F.col("doc_id").cast("long").alias("of"), F.col(label_col).cast("int").alias("mark")).dropna()
    marked = marked.orderBy(F.xxhash64("of"), "mark").limit(SAMPLE_DOCS)
    rows = docs.select(id_of(docs, id_col), text_of(docs, text_col)).where(F.length("text") <= SAMPLE_CHARS)
    sample = rows.join(F.broadcast(marked), F.col("doc_id") == F.col("of")).select("doc_id", "text", "mark").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return fit([t.encode() for t in sample["text"]], sample["mark"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns per input row ``doc_id``, ``score`` from 0 to 1, and ``spans``, the
    runs of toxic words as ``first`` and ``last`` character (``last`` is behind
    the run) and ``probability``. Null texts are empty; a text without letters
    has no spans and the score of no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("probability", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = text_bytes(batch["text"])
            words = Words(texts, LETTER_WORDS, HEAD_BYTES)
            tokens = shared.value.probabilities(words)
            scores = shared.value.score(words, tokens)
            spans = _spans(texts, words, tokens)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(spans, pa.list_(span))], ["doc_id", "score", "spans"])

    rows = docs.select(id_of(docs, id_col), text_of(docs, text_col))
    return rows.mapInArrow(score, "doc_id long, score double, spans array<struct<first:int,last:int,probability:double>>")


def _spans(texts: list[bytes], words: Words, tokens: np.ndarray) -> list[list[dict]]:
    spans: list[list[dict]] = [[] for _ in texts]
    toxic = np.flatnonzero(tokens >= SPAN_PROBABILITY)
    owners = np.searchsorted(words.offsets, toxic, side="right") - 1
    last, at = (-1, -2), (0, 0)
    for word, owner in zip(toxic.tolist(), owners.tolist(), strict=True):
        text, start, end = texts[owner], int(words.starts[word]), int(words.ends[word])
        known, chars = at if last[0] == owner else (0, 0)
        first = chars + len(text[known:start].decode())
        behind = first + len(text[start:end].decode())
        if last == (owner, word - 1):
            spans[owner][-1].update(last=behind, probability=max(spans[owner][-1]["probability"], float(tokens[word])))
        else:
            spans[owner].append({"first": first, "last": behind, "probability": float(tokens[word])})
        last, at = (owner, word), (end, behind)
    return spans
