"""Mixing sources to target weights over a tree such as domain, language, source.

The token budget flows from the root to the leaves. At every node it is divided
among the children by weight. A child that has too few tokens takes what it
has, and the rest goes to its siblings by their weights. Only when a whole
branch is short does its parent's level make up for it, because a node never gets more than
its branch can give.

A leaf spends its budget on epochs: whole passes over its documents, then
the beginning of one more pass in a seeded order. The order is that of a hash, so
the end of that beginning is found from sums over ranges of the hash, and a document
is selected by comparing its own hash: no document is sorted or moved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lcdesk.llm.common import join_small, saved

#: Documents of a leaf that are put in order and summed one by one, about.
MOST_SUMMED = 100_000
_SEPARATOR = "\x1f"


def word_count(text: str | Column) -> Column:
    """Words between white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def divide(nodes: DataFrame, parent: str, budget: str, capacity: str, weight: str, name: str) -> Column:
    """Each row's part of its parent's budget, by weight and never above its capacity.

    Ordered by capacity for its weight, a child is filled up if its capacity is below its part of
    what the children before it have left. The first that is not sets the rate for all that follow.
    """
    need = F.when(F.col(weight) > 0, F.col(capacity) / F.col(weight)).otherwise(F.lit(float("inf")))
    order = Window.partitionBy(parent).orderBy(need, name)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight_left = F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    rate = F.when(weight_left > 1e-12, (F.col(budget) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))) / weight_left)
    rated = nodes.withColumn("rate", F.greatest(rate, F.lit(0.0))).withColumn("full", need <= F.col("rate"))
    common = F.first(F.when(~F.coalesce("full", F.lit(False)), F.coalesce("rate", F.lit(0.0))), ignorenulls=True).over(every)
    return rated.withColumn("budget", F.when(F.col("full"), F.col(capacity)).otherwise(F.col(weight) * common)).drop("rate", "full")


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple[str, ...], float], tokens: int, epochs: int) -> DataFrame:
    """Budget of each leaf. ``leaves`` has ``p1`` to ``p<depth>``, the paths of its nodes, and ``tokens``.

    ``weights`` maps paths from the root to weights; a node without one weighs 1.
    """
    pairs = [F.lit(x) for path, w in weights.items() for x in (_SEPARATOR.join(path), float(w))]
    held = leaves.withColumn("capacity", F.col("tokens").cast("double") * epochs)
    root = min(float(tokens), held.agg(F.sum("capacity")).first()[0] or 0.0)
    held, level = held.withColumn("p0", F.lit("")), None
    for d in range(1, depth + 1):
        node, parent = f"p{d}", f"p{d - 1}"
        weight = F.coalesce(F.create_map(*pairs)[F.col(node)], F.lit(1.0)) if pairs else F.lit(1.0)
        children = held.groupBy(parent, node).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        given = children.join(level.withColumnRenamed("budget", "given"), parent) if level else children.withColumn("given", F.lit(root))
        divided = divide(given, parent, "given", "capacity", "weight", node)
        level = divided.select(node, "budget")
    return leaves.join(level, f"p{depth}")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    tokens: int | None = None,
    share: float = 0.5,
    epochs: int = 1,
    seed: int = 17,
) -> DataFrame:
    """Select documents by weight; the result has the columns of ``docs`` and ``mix_epoch``.

    ``levels`` names the levels of the tree from the root and how a document gets its
    value (null counts as ``''``). The budget is ``tokens``, or else ``share`` of all tokens. A document is
    returned once for each epoch in which it is selected, ``epochs`` at most. A leaf's last epoch ends before or after the
    document that crosses its budget, whichever comes nearer to it. Rows with equal ids are selected together. Documents without
    words take no budget and follow their leaf's order like others. An empty table gives an
    empty result. An input column named ``mix_epoch`` is replaced.
    """
    values = [F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()]
    depth, leaf = len(values), F.concat_ws(_SEPARATOR, *values)
    paths = [F.concat_ws(_SEPARATOR, *values[: d + 1]).alias(f"p{d + 1}") for d in range(depth)]
    slim = saved(docs.select("doc_id", *paths, word_count("text").alias("tokens")))
    leaves = saved(slim.groupBy(*[f"p{d + 1}" for d in range(depth)]).agg(F.sum("tokens").alias("tokens")))
    if tokens is None:
        tokens = int(share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    own = F.greatest("tokens", F.lit(1))
    # A hair above, so that a budget of all tokens is not rounded down.
    whole = F.floor(F.col("budget") / own + 1e-9)
    plan = saved(
        leaf_budgets(leaves, depth, weights, tokens, epochs).select(
            F.col(f"p{depth}").alias("leaf"), F.least(whole, F.lit(epochs)).cast("int").alias("whole"), (F.col("budget") - whole * own).alias("rest")
        )
    )

    def order(doc_id: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, doc_id)

    placed = join_small(slim.select("doc_id", F.col(f"p{depth}").alias("leaf"), "tokens"), plan, ["leaf"])
    placed = placed.withColumn("h", order(F.col("doc_id"), F.col("whole")))
    # The range of hashes where the budget ends is divided again until few documents are left in it.
    near, shift = placed.withColumn("before", F.lit(0).cast("long")), 64
    while shift == 64 or (shift > 10 and (last.agg(F.max("rows")).first()[0] or 0) > MOST_SUMMED):
        shift -= 10
        ranges = near.withColumn("range", F.shiftright("h", shift)).groupBy("leaf", "rest", "before", "range")
        sums = ranges.agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
        sums = sums.withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("range")))
        ended = F.struct("range", "rows", (F.col("upto") - F.col("tokens")).alias("before"))
        last = saved(sums.where(F.col("upto") > F.col("rest")).groupBy("leaf").agg(F.min_by(ended, "range").alias("last")).select("leaf", "last.*"))
        near = join_small(placed.withColumn("range", F.shiftright("h", shift)), last, ["leaf", "range"])
    # Within that range, documents are summed one by one.
    near = near.groupBy("leaf", "rest", "before", "h").agg(F.sum("tokens").alias("tokens"))
    near = near.withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("h")))
    crosses = F.col("upto") - F.col("rest") < F.col("rest") - (F.col("upto") - F.col("tokens"))
    end = near.where(F.col("upto") > F.col("rest")).groupBy("leaf").agg(F.min_by(F.struct("h", crosses.alias("crosses")), "h").alias("end"))
    ends = saved(plan.join(end, "leaf", "left").select(F.col("leaf").alias("mix_leaf"), F.col("whole").alias("mix_whole"), F.col("end.h").alias("mix_end"), F.col("end.crosses").alias("mix_crosses")))
    chosen = join_small(docs.withColumn("mix_leaf", leaf), ends, ["mix_leaf"])
    own_place = order(F.col("doc_id"), F.col("mix_whole"))
    partly = (F.col("mix_whole") < epochs) & (F.col("mix_end").isNull() | (own_place < F.col("mix_end")) | (F.col("mix_crosses") & (own_place == F.col("mix_end"))))
    times = F.col("mix_whole") + partly.cast("int")
    kept = [c for c in docs.columns if c != "mix_epoch"]
    return chosen.where(times > 0).select(*kept, F.explode(F.sequence(F.lit(0), times - 1)).alias("mix_epoch"))
