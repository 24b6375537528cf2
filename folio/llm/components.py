"""Connected components of a graph given as an edge table, with every step distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.plans.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats, loops and
    nulls don't matter. Returns ``node`` and ``component``, one row per node
    that has an edge to another.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to the node's smallest neighbour, then the same for smaller
    neighbours. The number of steps grows with the logarithm of the graph, a
    busy node is only ever reduced to a minimum, and each step is written to
    the shared checkpoint folder.
    """
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges"
    )
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node <> root").distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
            .select("e.*")
        )
        stars = materialize(small.where("node <> root").distinct(), "edges")
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).union(roots)


def _state(stars: DataFrame) -> tuple:
    """Number of edges and a checksum of them: equal only when a step changed nothing."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
