"""The trie of turns that conversations begin with, built by halving the depth as a van Emde Boas layout does.

Conversations that begin alike share a path from the root, and a model needs to
read each shared turn once only. The trie is cut at half its depth into an upper
trie and the forest below it, and each half is cut again. All parts of one size
are worked on at once, so the number of steps grows with the logarithm of the
longest conversation:

* going up in size, every prefix in a lower half is renamed by the prefix at the
  cut above it; in the end equal names mean equal beginnings;
* then the totals of each lower forest are grafted onto the node at its cut and
  all that node's ancestors in the upper half.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.uneven import join_uneven, numbered
from folio.plans.storage import materialize

#: In parts up to this depth a conversation has too few turns to be a busy key.
SHALLOW = 4096


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, in_order: bool = False) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for a sequence of (role, text); its members are the
    conversations that begin with it. The root, of depth 0, has all of them,
    also those that only ``conversations`` (``conv_id``) lists because they have
    no turns. Returns per node:

    * ``conv_id`` (smallest member) and ``depth``, which together name it, and ``parent_conv_id`` (null at the root);
    * ``n_convs`` members, ``n_children`` children, ``n_leaves`` childless nodes in its subtree, itself included;
    * ``saved_chars``: characters of its subtree's last turns that need not be read again, as the first member's are;
    * ``ends_sha256``: digest of the members that end here: their ids in ascending order, comma-joined.

    Turns are ordered by ``turn``, null first, then by role and text. Null roles
    and texts are empty. Rows without ``conv_id`` are left out. Without any
    conversation there is no node. Say ``in_order`` if ``turn`` already counts
    1, 2, ... in each conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), text.alias("text")
    )
    by = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = rows.withColumn("position", F.col("turn").cast("long")) if in_order else numbered(rows, "conv", by)
    turn = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    placed = placed.select("conv", F.col("position").alias("depth"), turn.alias("name"), F.length("text").cast("long").alias("chars"))
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("conv", F.lit(0).cast("long").alias("depth"), F.lit("").alias("name"), F.lit(0).cast("long").alias("chars"))
    steps = materialize(placed.unionByName(roots), "turns")
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    halves = [1 << i for i in range(deepest.bit_length())]

    # Conversations are cut into blocks that hold all parts up to SHALLOW, so one shuffle serves these.
    steps = steps.withColumn("block", F.floor(F.col("depth") / (2 * SHALLOW))).repartition("conv", "block")
    for half in halves:
        steps = _renamed(steps, half)
    steps = materialize(steps.drop("block"), "prefixes")
    # A node's smallest member names it among the nodes of its depth.
    heads = steps.groupBy("depth", "name").agg(F.min("conv").alias("head"), F.count("*").alias("n"), F.min("chars").alias("chars"))
    heads = materialize(heads, "heads")
    paths = materialize(join_uneven(steps.select("conv", "depth", "name"), heads.drop("chars"), ["depth", "name"]).drop("name"), "paths")
    above = paths.select(F.col("conv").alias("head"), (F.col("depth") + 1).alias("depth"), F.col("head").alias("parent"))
    nodes = heads.select("depth", "head", F.col("n").alias("n_convs"), "chars").join(above, ["depth", "head"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("head")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "head"], "left").fillna(0, ["n_children"])
    nodes = materialize(
        nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes"
    )
    for half in halves:
        nodes = materialize(_grafted(nodes, paths, half), "nodes")
    return nodes.join(_ends(paths), ["depth", "head"], "left").select(
        F.col("head").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _part(half: int):
    """Which part of depth 2 * half a row lies in."""
    return F.floor(F.col("depth") / (2 * half)).alias("part")


def _within(half: int):
    return F.col("depth") % (2 * half)


def _renamed(steps: DataFrame, half: int) -> DataFrame:
    """Names in the lower half of each part take in the name at the cut above them."""
    renamed = F.md5(F.concat("upper", F.lit("/"), "name"))
    if half <= SHALLOW:
        part = Window.partitionBy("conv", "block", _part(half))
        upper = F.max(F.when(_within(half) == half - 1, F.col("name"))).over(part)
        named = steps.withColumn("upper", upper)
        return named.withColumn("name", F.when(_within(half) >= half, renamed).otherwise(F.col("name"))).drop("upper")
    steps = materialize(steps, "prefixes")
    lower = steps.where(_within(half) >= half).withColumn("part", _part(half))
    cuts = steps.where(_within(half) == half - 1).select("conv", _part(half), F.col("name").alias("upper"))
    cuts = materialize(cuts.join(lower.groupBy("conv", "part").agg(F.count("*").alias("n")), ["conv", "part"]), "cuts")
    lower = join_uneven(lower, cuts, ["conv", "part"]).withColumn("name", renamed).drop("upper", "part")
    return steps.where(_within(half) < half).unionByName(lower)


def _grafted(nodes: DataFrame, paths: DataFrame, half: int) -> DataFrame:
    """Adds the totals of the forests in the lower half of each part to all nodes above them in the upper half."""
    forests = nodes.where(_within(half) == half).groupBy(F.col("parent").alias("conv"), _part(half))
    forests = forests.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    upper = paths.where(_within(half) < half).withColumn("part", _part(half))
    if half > SHALLOW:
        upper = materialize(upper, "upper")
        forests = materialize(forests.join(upper.groupBy("conv", "part").agg(F.count("*").alias("n")), ["conv", "part"]), "forests")
        reached = join_uneven(upper, forests, ["conv", "part"])
    else:
        reached = upper.join(forests, ["conv", "part"])
    more = reached.groupBy("depth", "head").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    return (
        nodes.join(more, ["depth", "head"], "left")
        .withColumn("leaves", F.col("leaves") + F.coalesce("more_leaves", F.lit(0)))
        .withColumn("saved", F.col("saved") + F.coalesce("more_saved", F.lit(0)))
        .drop("more_leaves", "more_saved")
    )


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node. Ids stream through in order; none are held."""
    last = paths.groupBy("conv").agg(F.max(F.struct("depth", "head")).alias("last")).select("last.*", "conv")
    names = ["depth", "head", "ends_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            depth, head, conv = (batch[c].to_numpy(zero_copy_only=False) for c in ("depth", "head", "conv"))
            starts = np.flatnonzero((np.diff(depth, prepend=-1) != 0) | (np.diff(head, prepend=0) != 0) | (np.arange(len(head)) == 0))
            found = []
            for start, end in zip(starts, np.append(starts[1:], len(head)), strict=True):
                ids = ",".join(map(str, conv[start:end].tolist())).encode()
                if (depth[start], head[start]) == node:
                    state.update(b"," + ids)
                    continue
                if node is not None:
                    found.append((*node, state.hexdigest()))
                node, state = (depth[start], head[start]), hashlib.sha256(ids)
            yield _rows(found, names)
        if node is not None:
            yield _rows([(*node, state.hexdigest())], names)

    ordered = last.repartition("depth", "head").sortWithinPartitions("depth", "head", "conv")
    return ordered.mapInArrow(digest, "depth long, head long, ends_sha256 string")


def _rows(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names)
