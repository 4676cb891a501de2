"""Gap-free global ranks without funnelling rows through one task.

``row_number()`` over a window with no partitioning moves every row into a
single partition. Here the rows are range-partitioned on the sort key and
sorted within each partition; each row's position inside its partition comes
from ``monotonically_increasing_id`` (consecutive within a partition), and a
per-partition offset is added from a table with one row per partition, whose
size is bounded by the number of partitions and is therefore broadcast.

A gap-free rank needs two passes over the sorted rows (count, then number).
The range-partitioned rows with their partition and position are written
once to the cluster's checkpoint folder (a reliable ``checkpoint()``), so
both passes read the same rows and the upstream plan runs only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lcdesk.sources.tables import checkpoint_root


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str = "sort_rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, 3 ... in ``order_by`` order (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ided = (
        ranged.withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ided.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    out = ided.join(F.broadcast(offsets), "__pid", "inner")
    return out.withColumn(rank_col, (F.col("__off") + F.col("__pos") + 1).cast("long")).drop(
        "__pid", "__pos", "__off"
    )
