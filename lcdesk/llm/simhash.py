"""Near-duplicate texts by SimHash, found with the generalised pigeonhole principle.

A text's fingerprint has 64 bits; two texts are linked when few bits differ.
Comparing all pairs is out of the question, so the bits are split into ``m``
partitions with a threshold ``t_i`` each. If the thresholds sum to
``distance - m + 1``, then any two fingerprints within the distance differ by at
most ``t_i`` bits in some partition ``i``; a threshold of -1 leaves a partition
out. Bits that are correlated go into one partition, so that the skew is
gathered there and the other partitions tell fingerprints apart. The thresholds
come from dynamic programming over the number of candidates that a bounded sample
predicts for the whole table. Candidates are then probed with one join and
verified on all 64 bits.

Nothing is dropped where many different fingerprints agree in a partition. Two
fingerprints differ by at most two bits exactly if they share a value that
is at most one bit away from both, so such crowded groups are linked through these 65
values each, which cannot become crowded themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.llm.common import join_small, saved
from lcdesk.llm.components import connected_components

BITS = 64
#: Fingerprints that the driver looks at to choose the partitions.
SAMPLE = 5_000
#: Different fingerprints that may agree in a partition before they are linked by shared neighbours.
CROWD = 2_000


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles, repeats included; 0 for a null text or one without words.

    A-Z are lower-cased and words are separated by ASCII white space. A bit is
    set if more than half of the shingles' hashes have it. A text with fewer words than a shingle is
    hashed as one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count, digest, blank = max(1, len(words) - shingle + 1), xxhash.xxh64_intdigest, b" "
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 65_536):
        part = range(start, min(count, start + 65_536))
        hashes = np.array([digest(blank.join(words[i : i + shingle]), seed) for i in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a bigint that holds the 64 bits."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash.asNondeterministic()(text)


def signed(mask: int) -> int:
    """A 64-bit mask as the value that a bigint holds."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def correlated_groups(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Split the columns of a 0/1 matrix into groups of near-equal size, correlated ones together."""
    x = bits - bits.mean(axis=0)
    norm = np.sqrt((x * x).sum(axis=0))
    related = np.abs(x.T @ x) / np.maximum(np.outer(norm, norm), 1e-12)
    related[norm == 0] = related[:, norm == 0] = 1.0  # a constant bit tells nothing apart
    np.fill_diagonal(related, 0.0)
    left, out = set(range(bits.shape[1])), []
    for g in range(groups, 0, -1):
        size = -(-len(left) // g)
        group = [max(left, key=lambda b: (related[b, sorted(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.discard(group[-1])
        out.append(sorted(group))
    return out


def expected_cost(values: np.ndarray, width: int, threshold: int, rows: int) -> float:
    """Rows to shuffle plus weighted candidate pairs, for one partition over the whole table."""
    if threshold < 0:
        return 0.0
    found, count = np.unique(values, return_counts=True)
    pairs = float((count * (count - 1) // 2).sum())
    if threshold == 1:
        at = {int(v): int(c) for v, c in zip(found, count)}
        pairs += sum(c * at.get(v ^ (1 << b), 0) for v, c in at.items() for b in range(width)) / 2
    probes = 1 + width * threshold
    chance = rows * rows / 2 * probes / 2.0**width
    return rows * probes * (1 if threshold == 0 else 2) + 0.1 * max(pairs * (rows / max(1, len(values))) ** 2, chance)


def allocate(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """Thresholds, one for each partition, that sum to ``total`` at the least cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, c in options.items():
                if spent + t not in step or cost + c < step[spent + t][0]:
                    step[spent + t] = (cost + c, [*chosen, t])
        best = step
    return best.get(total, (float("inf"), []))


@dataclass(frozen=True)
class Partition:
    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return signed(sum(1 << b for b in self.bits))


def choose_partitions(sample: np.ndarray, rows: int, distance: int) -> list[Partition]:
    """The cheapest partitions and thresholds for ``rows`` different fingerprints."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    best: tuple[float, list[Partition]] = (float("inf"), [])
    for m in range(max(2, distance), distance + 4):
        groups = correlated_groups(bits.astype(float), m)
        costs = []
        for g in groups:
            values = (bits[:, g] << np.arange(len(g), dtype=np.uint64)).sum(axis=1)
            costs.append({t: expected_cost(values, len(g), t, rows) for t in (-1, 0, 1)})
        cost, thresholds = allocate(costs, distance - m + 1)
        if cost < best[0]:
            best = cost, [Partition(tuple(g), t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def links(prints: DataFrame, partitions: list[Partition], distance: int, crowd: int = CROWD) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (distinct, column ``fp``) within the distance."""
    flips = [p for p in partitions if p.threshold == 1]

    def keys(probe: bool) -> DataFrame:
        made = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(p.mask)).alias("key")) for i, p in enumerate(partitions)]
        if probe:
            made += [
                F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(signed(1 << b))).alias("key"))
                for i, p in enumerate(partitions)
                if p.threshold == 1
                for b in p.bits
            ]
        return prints.select("fp", F.explode(F.array(*made)).alias("k")).select("fp", "k.part", "k.key")

    held = keys(probe=False)
    crowded = saved(held.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("part", "key"))
    probes = keys(probe=True) if flips else held
    some = distance == 2 and crowded.limit(1).count() > 0
    if some:
        held = join_small(held, crowded, ["part", "key"], "left_anti")
    near = (F.col("l.fp") != F.col("r.fp")) if flips else (F.col("l.fp") < F.col("r.fp"))
    found = (
        held.alias("l")
        .join(probes.alias("r"), ["part", "key"])
        .where(near & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= distance))
        .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))
    )
    if some:
        dense = join_small(keys(probe=True), crowded, ["part", "key"], "left_semi").select("fp").distinct()
        around = F.explode(F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(signed(1 << b))) for b in range(BITS)]))
        shared = dense.select("fp", around.alias("value")).groupBy("value").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
        found = found.unionByName(shared.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b"))
    return found


def near_duplicates(prints: DataFrame, distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    It is the smallest ``doc_id`` that can be reached over fingerprints which differ in
    at most ``distance`` bits. Equal fingerprints are compared once, however many rows share them.
    Repeated ids stay repeated; an empty table gives an empty result.
    """
    rows = saved(prints.select("doc_id", "fingerprint"))
    groups = saved(rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    total = groups.count()
    sample = [r["fp"] for r in groups.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).collect()]
    if total < 2:
        smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
        return join_small(rows, smallest, ["fingerprint"]).select("doc_id", "fingerprint", "component_id")
    partitions = choose_partitions(np.array(sample, np.int64).view(np.uint64), total, distance)
    linked = connected_components(links(groups.select("fp"), partitions, distance, crowd))
    known = groups.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    known = saved(known)
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("size")).where("size > 1")
    named = saved(known.join(smallest, "root").select(F.col("fp").alias("fingerprint"), "component_id"))
    return join_small(rows, named, ["fingerprint"], "left").select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
