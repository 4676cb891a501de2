"""Shards of near-equal size that never split a group of equal texts.

The groups are put in the order of a hash of their text and cut into contiguous
shards. The smallest feasible capacity is found by binary search: a capacity is
feasible if filling shards greedily, group after group, needs no more shards than there are.

The search needs no sorted table of all groups. The driver holds blocks of groups, at
first those that share the leading 8 bits of the hash. Taking the blocks once as liquid and once
as solid bounds the capacity and the places where a cut can fall. Only the blocks
at such places are split by the next 8 bits, until every place is a single group. So
the driver sees a few thousand sums at a time, whatever the size of the corpus.

A group larger than an even share gets a shard of its own beforehand; otherwise it
would set the capacity for all, and the last shards would stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lcdesk.llm.common import saved

#: Bits of the hash by which a block is split at a time.
STEP = 8
#: Parts in which the rows of a shard are numbered.
CELLS = 256


@dataclass(frozen=True)
class Block:
    """Groups with hashes from ``first`` to ``last`` and their total size."""

    first: int
    last: int
    size: int

    @property
    def single(self) -> bool:
        return self.first == self.last


def greedy_ends(blocks: Sequence[Block], capacity: int, shards: int, liquid: bool) -> list[int]:
    """Total size up to the end of each shard, filled greedily to the capacity.

    A solid block goes into one shard. A liquid one is poured, unless it is a single group.
    """
    ends, at, room = [], 0, capacity
    for b in blocks:
        left = b.size
        while left:
            if left <= room:
                at, room, left = at + left, room - left, 0
            else:
                if liquid and not b.single:
                    at, left = at + room, left - room
                ends.append(at)
                room = capacity
                if len(ends) == shards:
                    return ends
    return ends + [at] * (shards - len(ends))


def smallest_capacity(blocks: Sequence[Block], shards: int, liquid: bool) -> int:
    """Binary search for the least capacity with which the shards hold all blocks."""
    total = sum(b.size for b in blocks)
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(blocks, middle, shards, liquid)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def unsettled(blocks: Sequence[Block], shards: int) -> list[Block]:
    """Blocks of several groups in which a cut may have to fall."""
    least, most = smallest_capacity(blocks, shards, True), smallest_capacity(blocks, shards, False)
    spans = list(zip(greedy_ends(blocks, least, shards, False), greedy_ends(blocks, most, shards, True)))[:-1]
    out, at = [], 0
    for b in blocks:
        if not b.single and any(at <= high and at + b.size > low for low, high in spans):
            out.append(b)
        at += b.size
    return out


def cuts(groups: DataFrame, shards: int) -> list[int]:
    """The last hash of each shard but the final one, for rows of ``h`` (long) and ``size``."""

    def blocks(rows: DataFrame, bits: int) -> list[Block]:
        found = rows.groupBy(F.shiftright("h", 64 - bits).alias("b")).agg(F.min("h").alias("first"), F.max("h").alias("last"), F.sum("size").alias("size"))
        return [Block(r["first"], r["last"], r["size"]) for r in found.collect()]

    bits = STEP
    held = sorted(blocks(groups, bits), key=lambda b: b.first)
    while bits < 64 and (open_blocks := unsettled(held, shards)):
        inside = F.shiftright("h", 64 - bits).isin([b.first >> (64 - bits) for b in open_blocks])
        bits += STEP
        held = sorted([*set(held).difference(open_blocks), *blocks(groups.where(inside), bits)], key=lambda b: b.first)
    ends, at, sums = greedy_ends(held, smallest_capacity(held, shards, False), shards, False), 0, []
    for b in held:
        at += b.size
        sums.append(at)
    last = [b.last for b in held]
    return [last[i - 1] for e in ends[:-1] if (i := bisect_right(sums, e)) and e < at]


def shard_column(groups: DataFrame, shards: int) -> Column:
    """The shard of a row as an expression of its text hash ``h``."""
    totals = groups.groupBy("h").agg(F.sum("size").alias("size"))
    total, own, rest = groups.agg(F.sum("size")).first()[0] or 0, [], shards
    # At most one group fewer than there are shards can exceed an even share.
    for r in totals.where(F.col("size") * shards > total).orderBy(F.desc("size"), "h").limit(shards).collect():
        if rest > 1 and r["size"] * rest > total:
            own.append(r["h"])
            total, rest = total - r["size"], rest - 1
    others = groups.where(~F.col("h").isin(own)) if own else groups
    shard = F.lit(len(own))
    for cut in cuts(others, rest) if total else []:
        shard = shard + (F.col("h") > cut).cast("int")
    for i, h in enumerate(own):
        shard = F.when(F.col("h") == h, F.lit(i)).otherwise(shard)
    return shard.cast("int")


def assign(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    The size is the UTF-8 length of the text plus 1; a null text counts as an
    empty one. Slots number the rows of a shard from 0 without gaps.
    Repeated rows each get a slot. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("h")))
    placed = rows.withColumn("shard", shard_column(rows, shards)).withColumn("cell", F.pmod(F.xxhash64("doc_id", "h"), F.lit(CELLS)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "h"))
    # One row for each shard and cell, so at most shards * CELLS rows.
    numbered = placed.withColumn("place", inside).join(F.broadcast(starts), ["shard", "cell"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot"))
