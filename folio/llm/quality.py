"""Document quality by co-training: two classifiers teach each other.

One sees only the text's content, the other only what is known about the page:
source, language, length and layout. Each starts from the labelled documents. In
every round, each hands the documents it is surest about, with its verdicts, to
the other. Then both are calibrated on labelled documents they haven't seen and
combined into one probability, so a view that says little weighs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import PLAIN_WORDS, Words, bound_batches, in_parts, mix, text_bytes

#: Documents the classifiers are fitted on, at most: labelled ones, and unlabelled ones that they label for each other.
LABELLED_DOCS = 6_000
POOL_DOCS = 6_000
ROUNDS = 5
#: Share of the pool that a classifier hands over in a round, and how sure it must be.
HANDED_OVER = 0.05
SURE = 0.95
#: Documents less likely to be good are rejected.
LEAST_QUALITY = 0.5

_CONTENT = 8
_NAME_SLOTS = 32
_COLUMNS = ("doc_id", "text", "source", "lang")


def _classes() -> np.ndarray:
    """Per byte value, whether it is a capital, a digit, a letter, one of the signs of markup, or another sign."""
    codes = np.arange(256)
    signs = np.array([33 <= c < 127 and not chr(c).isalnum() for c in codes])
    markup = np.isin(codes, list(b"#*$%&|<>{}[]_=\\^~"))
    letters = np.array([chr(c).isalpha() if c < 128 else True for c in codes])
    return np.stack([(codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57), letters, markup, signs & ~markup])


_CLASSES = _classes()


def content_features(texts: list[bytes], words: Words) -> np.ndarray:
    """What the text says about itself: shares of sign classes, repeated words and the length of words."""
    rows = np.zeros((len(texts), _CONTENT))
    for i, text in enumerate(texts):
        n = max(1, len(text))
        uses = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
        count = max(1, len(own))
        pairs = own[1:] * np.uint64(3) + own[:-1]
        repeated = 1 - len(np.unique(pairs)) / max(1, len(pairs)) if len(pairs) else 0.0
        same_next = np.count_nonzero(own[1:] == own[:-1]) / count
        rows[i] = [*np.sqrt(_CLASSES @ uses / n), repeated, np.sqrt(same_next), np.log(n / count)]
    return rows


def page_features(texts: list[bytes], words: Words, sources: list[str | None], langs: list[str | None]) -> np.ndarray:
    """What is known about the page: length, lines, words per line, and hashed source and language."""
    rows = np.zeros((len(texts), 4 + 2 * _NAME_SLOTS))
    for i, (text, count) in enumerate(zip(texts, words.counts.tolist(), strict=True)):
        lines = text.count(b"\n") + 1
        rows[i, :4] = [np.log1p(len(text)), np.log1p(count), np.log(lines), np.log1p(count / lines)]
    for k, names in enumerate((sources, langs)):
        hashes = Words([(name or "").replace(" ", "_").encode() or b"-" for name in names]).hashes
        rows[np.arange(len(texts)), 4 + k * _NAME_SLOTS + (mix(hashes) % np.uint64(_NAME_SLOTS)).astype(int)] = 1
    return rows


@dataclass
class Logistic:
    """Logistic regression on standardized features, fitted by Newton steps with a penalty on weights."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    spread: np.ndarray = field(default_factory=lambda: np.ones(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def fit(self, rows: np.ndarray, truth: np.ndarray, penalty: float = 1.0) -> Logistic:
        self.mean, self.spread = rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-3)
        x = self._ready(rows)
        self.weights = np.zeros(x.shape[1])
        cost = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            bend = (x.T * (p * (1 - p))) @ x + np.diag(cost)
            self.weights += np.clip(np.linalg.solve(bend, x.T @ (truth - p) - cost * self.weights), -2, 2)
        return self

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds, within bounds."""
        return np.clip(self._ready(rows) @ self.weights, -12, 12)

    def _ready(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((rows - self.mean) / self.spread, -8, 8), np.ones(len(rows))])


@dataclass
class QualityModel:
    content: Logistic
    page: Logistic
    both: Logistic

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Odds by content and by page, and the probability that a document is good."""
        odds = self.content.odds(views[0]), self.page.odds(views[1])
        return *odds, 1 / (1 + np.exp(-self.both.odds(np.column_stack(odds))))


def co_train(views: tuple[np.ndarray, np.ndarray], truth: np.ndarray) -> QualityModel | None:
    """Fit on rows whose ``truth`` is 1 or 0, with those of NaN as the pool. None if there aren't two labels to learn from."""
    labelled = np.flatnonzero(~np.isnan(truth))
    third = np.arange(len(labelled)) % 3 == 0
    fitting, held = labelled[~third], labelled[third]
    if any(len(np.unique(truth[part])) < 2 for part in (fitting, held)):
        return None
    known = [dict(zip(fitting.tolist(), truth[fitting].tolist(), strict=True)) for _ in views]
    pool = set(np.flatnonzero(np.isnan(truth)).tolist())
    share = truth[fitting].mean()
    most = max(1, int(HANDED_OVER * len(pool)))

    def fitted(view: int) -> Logistic:
        rows = np.fromiter(known[view], int)
        return Logistic().fit(views[view][rows], np.fromiter(known[view].values(), float))

    models = [fitted(0), fitted(1)]
    for _ in range(ROUNDS):
        for view, other in ((0, 1), (1, 0)):
            rows = np.array(sorted(pool.difference(known[other])), int)
            if not len(rows):
                continue
            odds = models[view].odds(views[view][rows])
            order = np.argsort(odds, kind="stable")
            bad, good = order[: max(1, int(most * (1 - share)))], order[::-1][: max(1, int(most * share))]
            limit = np.log(SURE / (1 - SURE))
            known[other].update((int(rows[i]), 1.0) for i in good if odds[i] >= limit)
            known[other].update((int(rows[i]), 0.0) for i in bad if odds[i] <= -limit)
        models = [fitted(0), fitted(1)]
    odds = np.column_stack([m.odds(v[held]) for m, v in zip(models, views, strict=True)])
    return QualityModel(*models, Logistic().fit(odds, truth[held]))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = text_bytes(batch["text"])
    words = Words(texts, PLAIN_WORDS)
    return content_features(texts, words), page_features(texts, words, batch["source"].to_pylist(), batch["lang"].to_pylist())


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on documents (``doc_id``, ``text``, ``source``, ``lang``) and labels (``doc_id``, ``quality`` 0 or 1).

    Uses up to LABELLED_DOCS labelled and POOL_DOCS other documents, chosen by a
    hash of their id; only their features reach the driver. Labelled documents
    beyond the first serve as others, without their labels. Null labels count as
    none, null texts as empty.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(*(docs[c] for c in _COLUMNS)).where("doc_id is not null")
    marked = labels.select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("truth")).dropna()
    order = F.xxhash64("of")
    chosen = marked.orderBy(order, "truth").limit(LABELLED_DOCS)
    others = rows.select(F.col("doc_id").alias("of")).join(F.broadcast(chosen), "of", "left_anti").orderBy(order).limit(POOL_DOCS).withColumn("truth", F.lit(float("nan")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            views = [pa.array(list(v), pa.list_(pa.float64())) for v in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["truth"], *views], ["doc_id", "truth", "content", "page"])

    sample = rows.join(F.broadcast(chosen.union(others)), F.col("doc_id") == F.col("of")).select(*_COLUMNS, "truth")
    found = sample.mapInArrow(measure, "doc_id long, truth double, content array<double>, page array<double>").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["doc_id", "truth"])
    return co_train((np.stack(found["content"].to_list()), np.stack(found["page"].to_list())), found["truth"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole document.

    Returns per input row ``doc_id``, the log odds ``content_odds`` and
    ``page_odds``, ``score`` (probability to be good) and ``kept``. Without a
    model, scores are null and everything is kept. Null texts are empty; null
    sources and languages are names of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "content_odds", "page_odds", "score", "kept"]
        for batch in in_parts(batches):
            if shared.value is None:
                found = [pa.nulls(batch.num_rows, pa.float64())] * 3 + [pa.array([True] * batch.num_rows)]
            else:
                scores = shared.value.scores(_views(batch))
                found = [*map(pa.array, scores), pa.array(scores[2] >= LEAST_QUALITY)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], names)

    rows = docs.select(*(docs[c] for c in _COLUMNS))
    return rows.mapInArrow(score, "doc_id long, content_odds double, page_odds double, score double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that aren't rejected, with all their columns."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield batch.filter(pa.array(shared.value.scores(_views(batch))[2] >= LEAST_QUALITY))

    return docs.mapInArrow(keep, docs.schema)
