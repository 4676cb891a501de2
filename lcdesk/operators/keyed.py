"""Keyed table maintenance: picking one row per key, upserts, deletes, event replay.

"One row per key" is written as a hash aggregate, ``groupBy(key)`` with
``max_by(struct(row), struct(order))``, rather than as a ``row_number``
window. The aggregate combines partially before the shuffle, so a key that
holds a large share of the rows (an empty invoice number, a redelivered
batch) is reduced to one candidate per map task instead of being shipped and
sorted in full inside a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order(order_by: Sequence[str | Column]) -> Column:
    parts = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[p.alias(f"o{i}") for i, p in enumerate(parts)])


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Rows that tie on the whole tuple must be identical (exact copies), since
    any one of them may be kept.
    """
    return _pick(df, key, order_by, F.max_by)


def _pick(df: DataFrame, key, order_by, pick) -> DataFrame:
    # The key columns are taken from the grouping itself, not from the picked
    # struct, so Spark knows the result stays hash-partitioned on the key and
    # a later join or aggregation on it needs no further shuffle.
    keys = _names(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(pick(F.struct(*others), _order(order_by)).alias(_ROW))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` tuple."""
    return _pick(df, key, order_by, F.min_by)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Insert-or-replace whole rows by key; the last write wins.

    Within the update batch the greatest ``order_by`` row per key wins; any
    update row then replaces the target row of the same key. Applying the
    same batch twice gives the same table as applying it once.
    """
    phase = "__phase"
    t = target.select(*target.columns).withColumn(phase, F.lit(0))
    u = updates.select(*target.columns).withColumn(phase, F.lit(1))
    merged = latest_per_key(t.unionByName(u), key, [F.col(phase), *order_by])
    return merged.drop(phase)


def replay_last_event(
    events: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    is_delete: str = "is_delete",
) -> DataFrame:
    """Replay upsert and delete events per key; keep keys whose last event is an upsert.

    ``events`` carries the new row values, a boolean ``is_delete`` column and
    the columns named in ``order_by``, which put the events in time order.
    """
    last = latest_per_key(events, key, order_by)
    return last.where(~F.col(is_delete))


def apply_deletions(rows: DataFrame, key: str, written_at: str, deletions: DataFrame, kind: str, how: str = "left_anti") -> DataFrame:
    """Drop rows that a deletion request of ``kind`` for their key, at or after ``written_at``, removes.

    An anti join on the key with the time condition attached: no aggregate
    over the requests is needed, and a repeated request changes nothing. With ``how="left_semi"`` the removed
    rows are returned instead.
    """
    dels = deletions.where(F.upper(F.col("doc_kind")) == F.lit(kind.upper())).select(
        F.col("doc_key").alias("__del_key"), F.col("requested_at").alias("__del_at")
    )
    cond = (rows[key] == dels["__del_key"]) & (dels["__del_at"] >= rows[written_at])
    return rows.join(dels, cond, how)


def spread_unmatched(key: Column | str, row_id: Column | str, unmatched: Column | None = None) -> Column:
    """Join key for the preserved side of an outer or anti join, with hopeless rows spread out.

    Rows whose key can match nothing (null, or ``unmatched``) would all hash
    to one partition. They get a distinct key that no real key can equal,
    ``"\\u0000" + row_id``, so they spread over all partitions and still
    match nothing. ``row_id`` must be unique per row (e.g. the invoice number).
    """
    k = F.col(key) if isinstance(key, str) else key
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    hopeless = k.isNull() if unmatched is None else (k.isNull() | unmatched)
    return F.when(hopeless, F.concat(F.lit("\u0000"), rid.cast("string"))).otherwise(k)
