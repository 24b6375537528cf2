"""Near-duplicate embeddings through a pivot-permutation index.

Reference vectors, the pivots, are drawn from the data, well apart from each
other: among pivots that are almost equal, which ones are nearest would be
chance. Each vector is described by the pivots nearest to it, and filed under
them in inverted lists. Vectors
that share enough pivots are candidates, and their cosine decides. Alike vectors
have almost the same nearest pivots, so few links are missed. Long lists are
split into blocks which are compared block by block, so one crowded region of
the space is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.plans.storage import materialize

#: Pivots for n vectors: their root, within these bounds; fewer if the vectors drawn are close to each other.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 1024
#: Vectors drawn for each pivot wanted, and the cosine from which on two of them are too close for both to be pivots.
DRAWN = 4
CLOSE = 0.9
#: Nearest pivots that describe a vector, and how many of them candidates share.
NEAREST = 8
SHARED = 3
#: Vectors in a block.
BLOCK = 1000

_FILED = "vec_id long, label string, size int, vector binary, nearest array<int>"
_FOUND = "vec_id long, n_links long, root long"


def near_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns per input row ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest id reachable over links) and ``kept``, whether
    that is its own id. No pair below ``cosine`` is linked; a pair above it is
    missed only if fewer than ``SHARED`` of its nearest pivots agree.

    A vector that is null, empty or zero, or that has null, infinite or NaN
    components, links with nothing, nor does one without label or id, or one of
    another length. Rows that repeat an id are compared as rows and share the
    id's component; each gets the links of all of them.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    usable = F.size("vector") > 0
    usable &= ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable &= F.exists("vector", lambda x: x != 0)
    good = rows.where("vec_id is not null and label is not null and vector is not null").where(usable)
    filed = materialize(_file(good), "filed")
    found = materialize(_compare(filed, cosine), "found")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(links, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def _file(good: DataFrame) -> DataFrame:
    """Each vector with unit length and its nearest pivots, in ascending order of their numbers."""
    count = good.count()
    pivots = min(MOST_PIVOTS, max(FEWEST_PIVOTS, int(count**0.5)))
    drawn = [r[0] for r in good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DRAWN * pivots).select("vector").collect()]
    width = max(map(len, drawn), default=1)
    units = np.zeros((len(drawn), width))
    for i, vector in enumerate(drawn):
        units[i, : len(vector)] = vector
        units[i] /= np.abs(units[i]).max()
        units[i] /= np.linalg.norm(units[i])
    shared = good.sparkSession.sparkContext.broadcast(_apart(units, pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        for batch in batches:
            units, nearest = [], []
            for vector in batch["vector"]:
                x = vector.values.to_numpy()
                x = x / np.abs(x).max()  # first, so that squares neither vanish nor overflow
                x /= np.linalg.norm(x)
                common = min(len(x), pivots.shape[1])
                order = np.argsort(-(pivots[:, :common] @ x[:common]), kind="stable")
                units.append(x)
                nearest.append(np.sort(order[:NEAREST]).astype(np.int32))
            columns = [
                batch["vec_id"], batch["label"], pa.array([len(x) for x in units], pa.int32()),
                pa.array([x.tobytes() for x in units], pa.binary()), pa.array(nearest, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "size", "vector", "nearest"])

    return good.mapInArrow(describe, _FILED)


def _apart(units: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the vectors, each the farthest from those before it, until all others are close to one."""
    chosen = [0] if len(units) else []
    closest = np.full(len(units), -1.0)
    while chosen and len(chosen) < most:
        closest = np.maximum(closest, units @ units[chosen[-1]])
        if closest.min() >= CLOSE:
            break
        chosen.append(int(closest.argmin()))
    return units[chosen]


def _compare(filed: DataFrame, cosine: float) -> DataFrame:
    """Per list and block: links of each vector, and a smaller id it is connected to."""
    # Two vectors that share SHARED of NEAREST pivots also share one of the first NEAREST - SHARED + 1.
    lists = filed.withColumn("pivot", F.explode(F.slice("nearest", 1, NEAREST - SHARED + 1)))
    key = ["label", "size", "pivot"]
    blocks = lists.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = lists.join(F.broadcast(blocks) if blocks.count() <= 100_000 else blocks, key)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high, pivot = group["low"].iloc[0], group["high"].iloc[0], group["pivot"].iloc[0]
        group = group.sort_values("vec_id", kind="stable")
        left, right = group[group["block"] == low], group[group["block"] == high]
        x, y = (np.stack([np.frombuffer(v) for v in side["vector"]]) if len(side) else np.zeros((0, 1)) for side in (left, right))
        if not len(x) or not len(y):
            return pd.DataFrame({"vec_id": [], "n_links": [], "root": []})
        agree = _shared_pivots(left["nearest"], right["nearest"], pivot)
        linked = agree & (x @ y.T >= cosine)
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        if low == high:
            np.fill_diagonal(linked, False)
            return _summary(ids, linked.sum(axis=1), _roots(linked, ids))
        both = np.zeros((len(ids) + len(others),) * 2, bool)
        both[: len(ids), len(ids) :] = linked
        both |= both.T
        ids = np.concatenate([ids, others])
        return _summary(ids, both.sum(axis=1), _roots(both, ids))

    keep = ["vec_id", "vector", "nearest", "block", "low", "high", *key]
    return placed.select(keep).groupBy(*key, "low", "high").applyInPandas(compare, _FOUND)


def _shared_pivots(left: pd.Series, right: pd.Series, pivot: int) -> np.ndarray:
    """Pairs that share enough pivots, ``pivot`` being the first of them: so each pair counts in one list only.

    Where there are fewer than ``SHARED`` pivots in all, sharing each of them is enough.
    """
    sides = []
    for side in (left, right):
        uses = np.zeros((len(side), MOST_PIVOTS), np.float32)
        uses[np.arange(len(side))[:, None], np.stack(side.to_list())] = 1
        sides.append(uses)
    x, y = (side[:, (sides[0].any(axis=0)) & (sides[1].any(axis=0))] for side in sides)
    first = (sides[0][:, :pivot] @ sides[1][:, :pivot].T) == 0
    return first & (x @ y.T >= min(SHARED, len(left.iloc[0])))


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id in each vector's connected group."""
    roots = ids.copy()
    busy = np.flatnonzero(linked.any(axis=1))
    while len(busy):
        reached = np.where(linked[busy], roots, np.iinfo(np.int64).max).min(axis=1)
        better = np.minimum(roots[busy], reached)
        if (better == roots[busy]).all():
            break
        roots[busy] = better
    return roots


def _summary(ids: np.ndarray, links: np.ndarray, roots: np.ndarray) -> pd.DataFrame:
    some = links > 0
    return pd.DataFrame({"vec_id": ids[some], "n_links": links[some], "root": roots[some]})
