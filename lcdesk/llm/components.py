"""Connected components of large graphs in few rounds.

Every round first links each node's larger neighbours to the smallest one it
knows, then each node's smaller neighbours. Both steps keep the components and turn them
into stars around their smallest node, in a number of rounds that grows with
the logarithm of the longest path. Minima are combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcdesk.llm.common import join_small, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges ``a``, ``b`` (long): each node of an edge as ``node`` with its smallest reachable node as ``root``.

    Edges with a null end and loops are ignored; an edge may be given in either
    or both directions, and repeatedly.
    """
    now = saved(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(edges["a"].isNotNull() & edges["b"].isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        now = saved(join_small(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = saved(now.groupBy("a").agg(F.min("b").alias("root")))
        lower = join_small(now, least, ["a"]).where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        now = saved(lower.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        last, state = state, _state(now)
        if state == last:
            break
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and hardly ever for others."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first())
