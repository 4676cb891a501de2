"""Document quality from rule statistics and an isolation forest.

``rule_statistics`` counts, for one text, what hand-written quality rules look
at: words, symbols, repeated lines, repeated passages, capitals and so on. A
base rule rejects texts that are too short or mostly repetition. For the rest,
an isolation forest judges the statistics taken together: random splits
isolate an unusual document after few steps, so a short mean path means an
anomaly. All labelled documents teach the forest: half of the good ones are
counted in the nodes of its trees, and the score above which a document is
rejected is calibrated on all others. Spark adds up the counts, so only
numbers that do not grow with the documents reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.llm.common import in_parts, saved

SYMBOLS = "#*$%&|<>"
#: Words are separated by these characters only.
SEPARATORS = " \t\n\v\f\r"
WINDOW = 8
_NO_CAPITALS = dict.fromkeys(c for c in range(0x250) if chr(c).isupper())
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["symbols", "word_length", "dup_lines", "repeats", "capitals", "marks", "stutter"]
SCHEMA = "struct<" + ", ".join(f"{c} bigint" for c in COUNTS) + ", features array<double>>"
#: Features are counted in steps of 1 / FEATURE_STEPS to find their bounds, anomaly scores in steps of 1 / SCORE_STEPS to find the threshold.
FEATURE_STEPS, SCORE_STEPS = 1_000, 10_000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (ids[i : i + n] ^ (ids[i : i + n] >> np.uint64(29)))
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    start = np.zeros(len(words) + 1, np.int64)
    hit = np.zeros(n, bool)
    hit[order[1:][same]] = True
    hit[order[:-1][same]] = True
    start[:n] += hit
    start[window:] -= hit
    return int(np.count_nonzero(np.cumsum(start[:-1])))


def rule_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the ratios named in ``FEATURES``; a null text has none."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split on exactly the characters in SEPARATORS
    n = len(words)
    chars = len(text) - sum(text.count(c) for c in SEPARATORS)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    w = max(1, n)
    letters = text.translate(_NO_CAPITALS) if n else ""
    features = [
        min(1.0, 2.0 * symbols / w),
        min(12.0, chars / w),
        dup / max(1, len(lines)),
        repeats / w,
        1.0 - len(letters) / max(1, len(text)),
        min(1.0, sum(text.count(x) for x in "!?;:") / w),
        sum(map(eq, words, words[1:])) / w,
    ]
    return [n, chars, symbols, dup, repeats], features


def statistics(text: str | Column) -> Column:
    """Struct column of the counts and the features of a text column."""

    @F.pandas_udf(SCHEMA)
    def rule_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_parts(batches):
            yield pd.DataFrame([(*counts, features) for counts, features in map(rule_statistics, texts)], columns=[*COUNTS, "features"])

    return rule_counts.asNondeterministic()(text)


def base_failed(n_words: Column, n_repeat_words: Column, least_words: int = 20, most_repeated: int = 30) -> Column:
    """Too short, or more than ``most_repeated`` percent of the words lie in repeated passages."""
    return (n_words < least_words) | (100 * n_repeat_words > most_repeated * n_words)


@dataclass
class IsolationForest:
    """Random binary trees over feature vectors, each stored as flat arrays.

    Node ``i`` has the children ``2i + 1`` and ``2i + 2``. A leaf has the
    feature -1, and its ``depth`` adds the expected path for the rows it holds.
    ``rows`` is the number of rows counted in each tree.
    """

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    rows: int = 0
    threshold: float = 1.0

    @staticmethod
    def plant(low: np.ndarray, high: np.ndarray, trees: int = 100, height: int = 8, seed: int = 11) -> IsolationForest:
        """Complete trees without rows; splits are drawn between ``low`` and ``high`` of each feature.

        The bounds come from all labelled rows, good or bad. A value that the
        good rows never take is then cut off near the root, even where they
        all share one value, such as no symbols at all.
        """
        rng = np.random.default_rng(seed)
        size, inner = 2 ** (height + 1) - 1, 2**height - 1
        forest = IsolationForest(np.full((trees, size), -1, np.int8), np.zeros((trees, size), np.float32), np.zeros((trees, size), np.float32))
        usable = np.flatnonzero(high > low)
        if len(usable):
            chosen = rng.choice(usable, (trees, inner))
            forest.feature[:, :inner], forest.split[:, :inner] = chosen, rng.uniform(low[chosen], high[chosen])
        return forest

    def prune(self, counts: np.ndarray) -> None:
        """Set the depths by the rows that reached each leaf; a node with fewer than two rows becomes a leaf."""
        counts = counts.copy()
        for node in reversed(range((counts.shape[1] - 1) // 2)):
            counts[:, node] += counts[:, 2 * node + 1] + counts[:, 2 * node + 2]
        self.rows = int(counts[0, 0])
        level = np.floor(np.log2(np.arange(counts.shape[1]) + 1))
        self.feature[counts < 2] = -1
        self.depth[:] = level + np.vectorize(expected_path, otypes=[float])(counts)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row reaches."""
        every = np.arange(len(rows))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(rows), np.int64)
            while True:
                f = feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                node = np.where(inner, 2 * node + 1 + (rows[every, f] >= split[node]), node)
            yield node

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score in 0..1: 2 to the power of minus the mean path over the expected path."""
        total = np.zeros(len(rows))
        for depth, node in zip(self.depth, self.leaves(rows)):
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / max(1e-9, expected_path(self.rows)))


def expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` rows."""
    if n < 2:
        return 0.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n if n > 2 else 1.0


def fit(labelled: DataFrame, most_good_rejected: float = 0.01) -> IsolationForest | None:
    """:func:`learn` from all rows of ``doc_id``, ``text`` and ``label`` (1 = good)."""
    return learn(labelled.select("doc_id", "label", statistics("text").alias("statistics")), most_good_rejected)


def learn(labelled: DataFrame, most_good_rejected: float = 0.01) -> IsolationForest | None:
    """Grow and calibrate the forest on all rows of ``doc_id``, ``statistics`` and ``label`` (1 = good).

    Rows that fail the base rule are left out. Half of the good rows, by their id, are counted in the trees. The threshold is the one
    that separates the labels best on all other rows, among those that reject at most
    ``most_good_rejected`` of the good ones. Returns None, and so no verdict, without good rows to count.
    """
    s = F.col("statistics")
    passed = labelled.where(~base_failed(s["n_words"], s["n_repeat_words"]))
    grows = (F.col("label") == 1) & (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    rows = saved(passed.select("label", s["features"].alias("features"), F.coalesce(grows, F.lit(False)).alias("grows")))
    if rows.where("grows").isEmpty():
        return None
    forest = IsolationForest.plant(*bounds(rows))
    forest.prune(leaf_counts(rows.where("grows"), forest))
    forest.threshold = calibrated(rows.where("not grows"), forest, most_good_rejected)
    return forest


def bounds(rows: DataFrame, share: float = 0.99) -> tuple[np.ndarray, np.ndarray]:
    """The smallest value of each feature, and the one that ``share`` of the rows do not exceed."""
    values = rows.select(F.posexplode("features").alias("feature", "value"))
    step = F.round(F.col("value") * FEATURE_STEPS).cast("int").alias("step")
    counted = values.groupBy("feature", step).agg(F.count(F.lit(1)).alias("n")).toPandas()  # features are bounded, and so are their steps
    low, high = np.zeros(len(FEATURES)), np.zeros(len(FEATURES))
    for feature, found in counted.sort_values("step").groupby("feature"):
        upto = found.n.cumsum().to_numpy()
        low[feature], high[feature] = found.step.iloc[0], found.step.iloc[np.searchsorted(upto, share * upto[-1])]
    return low / FEATURE_STEPS, high / FEATURE_STEPS


def leaf_counts(rows: DataFrame, forest: IsolationForest) -> np.ndarray:
    """How many of all rows reach each leaf of each tree."""
    shape = forest.feature.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            if len(batch):
                for tree, leaves in enumerate(forest.leaves(np.array(batch["features"].tolist()))):
                    total[tree] += np.bincount(leaves, minlength=shape[1])
        tree, node = np.nonzero(total)
        yield pd.DataFrame({"tree": tree, "node": node, "n": total[tree, node]})

    parts = rows.select("features").mapInPandas(add_up, "tree int, node int, n bigint")
    found = parts.groupBy("tree", "node").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each leaf
    counts = np.zeros(shape, np.int64)
    counts[found.tree, found.node] = found.n
    return counts


def calibrated(rows: DataFrame, forest: IsolationForest, most_good_rejected: float) -> float:
    """The score above which to reject: the best gain of bad over good rows rejected."""

    @F.pandas_udf("int")
    def step(features: pd.Series) -> pd.Series:
        return pd.Series(np.ceil(forest.score(np.array(features.tolist())) * SCORE_STEPS) if len(features) else [], dtype="int32")

    label = F.col("label")
    counted = rows.groupBy(step("features").alias("step")).agg(F.count_if(label == 1).alias("good"), F.count_if(label == 0).alias("bad"))
    found = counted.orderBy("step").toPandas()  # at most one row for each step
    if not found.bad.sum():
        return 1.0
    lost = 1.0 - found.good.cumsum() / found.good.sum() if found.good.sum() else 0.0 * found.good
    gain = (1.0 - found.bad.cumsum() / found.bad.sum() - lost).where(lost <= most_good_rejected, 0.0)
    return float(found.step[gain.idxmax()] / SCORE_STEPS) if gain.max() > 0 else 1.0


def judge(text: str | Column, forest: IsolationForest | None) -> Column:
    """:func:`verdict` on a text column. Null and empty texts have no words and fail the base rule."""
    return verdict(statistics(text), forest)


def verdict(statistics: str | Column, forest: IsolationForest | None) -> Column:
    """Struct column: the counts, ``base_failed``, ``anomaly`` (0..1) and ``kept``, from a column of :func:`statistics`."""

    @F.pandas_udf("struct<" + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean>")
    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        out = rows[COUNTS].copy()
        out["base_failed"] = base_failed(out.n_words, out.n_repeat_words)
        out["anomaly"] = forest.score(np.array(rows.features.tolist())) if forest and len(rows) else 0.0
        out["kept"] = ~out.base_failed & ~((out.anomaly > forest.threshold) if forest else False)
        return out

    return judged.asNondeterministic()(statistics)
