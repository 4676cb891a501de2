"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcdesk.sources.tables import checkpoint_root

#: The most rows a side may have to be broadcast in a join.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def in_parts(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """Smaller parts of each batch of texts, so that a task never holds the results of a whole one."""
    for batch in batches:
        for start in range(0, max(1, len(batch)), rows):
            yield batch.iloc[start : start + rows]


def join_small(df: DataFrame, side: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join with a side that is expected to be small, broadcasting it only if it is.

    The side is counted up to one row past ``BROADCAST_ROWS``. A larger side
    takes part in an ordinary join, with the same result.
    """
    if side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return df.join(side, on, how)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` labelled documents: ``doc_id``, ``text``, ``label`` (0 or 1).

    The rows are picked by a hash of their id, so the choice does not depend
    on the order or partitioning of the tables. Null labels are left out; an
    id that is labelled twice takes its largest label. Only the chosen ids and
    labels are sent to the tasks that read the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    picked = (
        known.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
