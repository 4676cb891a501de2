"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation: every node starts with its own id as label; each
round, a node takes the smallest label among itself and its neighbours. The
labels only decrease, so the loop ends exactly when a round changes nothing,
after at most (diameter + 1) rounds; there is no round limit.

Each round is one join of edges with labels and one aggregation, which
combines per task before the shuffle, so a node with a very large number of
edges does not overload one reducer. The label table is checkpointed to the
cluster's checkpoint folder every round so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcdesk.sources.tables import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``node``, ``group_id`` (smallest node id in its component) and ``group_size``."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        msgs = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        new = labels.unionByName(msgs).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("group_id"), "group_size")
