"""Document quality from a Gaussian kernel over document statistics.

Every text is read once and reduced to a few ratios. Random Fourier features turn
them into a vector whose dot products approximate a Gaussian kernel, so a linear model over them is a
kernel model whose size does not grow with the number of labelled documents. Ridge regression needs only sums
over those documents: every partition adds up its own part of the normal equations, and Spark adds the
parts. Isotonic regression on labelled documents that the sums left out turns the
ridge scores into the share of good documents that score alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcdesk.llm.common import in_parts, saved

#: What ``document_statistics`` returns, in order.
STATISTICS = [
    "words", "word_length", "distinct_words", "top_word", "repeated_next", "distinct_lines", "line_words",
    "symbols", "stops", "loud_marks", "digits", "capitals", "started_words",
]
_SYMBOLS = "#*$%&|<>{}[]=_~^\\/@+"
#: Score of a text when nothing is known, and the steps in which ridge scores are calibrated.
UNKNOWN, STEPS = 0.5, 1_000


def document_statistics(text: str | None) -> list[float]:
    """The ratios named in ``STATISTICS`` for a whole text; a null text counts as empty."""
    text = text or ""
    words = text.split()
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    n, chars = max(1, len(words)), max(1, len(text))
    seen = Counter(words)
    lower = text.lower()
    return [
        math.log1p(len(words)),
        min(30.0, sum(map(len, seen.elements())) / n),
        # Long texts repeat more words; the root takes most of that away.
        len(seen) / math.sqrt(n),
        max(seen.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        math.log1p(len(words) / max(1, len(lines))),
        sum(map(text.count, _SYMBOLS)) / n,
        sum(map(text.count, ".,")) / n,
        sum(map(text.count, "!?;:")) / n,
        sum(map(text.count, "0123456789")) / chars,
        sum(a != b for a, b in zip(text, lower)) / chars if len(lower) == len(text) else sum(map(str.isupper, text)) / chars,
        sum(map(str.istitle, seen)) / max(1, len(seen)),
    ]


def statistics(text: str | Column) -> Column:
    """Array column of the statistics of a text column."""

    @F.pandas_udf("array<double>")
    def reduce_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([document_statistics(t) for part in in_parts(iter([batch])) for t in part], dtype=object)

    return reduce_texts.asNondeterministic()(text)


@dataclass
class KernelModel:
    """What ``fit`` learned; its size depends on the number of features only."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        standard = np.clip((rows - self.mean) / self.scale, -6.0, 6.0)
        waves = np.cos(standard @ self.directions + self.phases) * math.sqrt(2.0 / len(self.phases))
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    def ridge_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated scores in 0..1."""
        return np.clip(np.interp(self.ridge_scores(rows), self.steps, self.shares), 0.0, 1.0)


def normal_equations(rows: DataFrame, model: KernelModel) -> np.ndarray:
    """Sums over all rows of the products of every two features, and of each feature with the label."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(model.phases) + 1, len(model.phases) + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.array(batch["statistics"].tolist()))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy(np.float64)])
        yield pd.DataFrame({"feature": np.arange(len(total)), "products": list(total)})

    parts = rows.select("statistics", "label").mapInPandas(add_up, "feature int, products array<double>")
    summed = parts.groupBy("feature").agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("products")))).alias("products"))
    return np.array([r["products"] for r in summed.orderBy("feature").collect()])  # as many rows as features


def ridge_score(statistics: str | Column, model: KernelModel, calibrated: bool = True) -> Column:
    """Score of each row of statistics: the calibrated one, or the ridge regression's own."""

    @F.pandas_udf("double")
    def apply(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=float)
        x = np.array(rows.tolist())
        return pd.Series(model.scores(x) if calibrated else model.ridge_scores(x))

    return apply(statistics)


def fit(rows: DataFrame, features: int = 256, ridge: float = 1e-4, width: float = 1.0, seed: int = 5) -> KernelModel | None:
    """Learn from all rows of ``doc_id``, ``statistics`` and ``label`` (1 = good, 0 = bad).

    ``width`` is the kernel's width, in standard deviations for each statistic. A fourth of the ids calibrates the scores
    and takes no part in the sums. Returns None where either part has no rows.
    """
    rows = saved(rows.withColumn("calibrates", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(4)) == 0))
    learns, calibrates = rows.where("not calibrates"), rows.where("calibrates")
    if learns.isEmpty() or calibrates.isEmpty():
        return None
    vector = array_to_vector(F.col("statistics"))
    mean, deviation = learns.select(Summarizer.mean(vector), Summarizer.std(vector)).first()
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((len(mean), features)) / (width * math.sqrt(len(mean)))
    model = KernelModel(
        mean.toArray(), np.maximum(deviation.toArray(), 1e-6), directions, rng.uniform(0, 2 * math.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([UNKNOWN]),
    )
    sums = normal_equations(learns, model)
    products, count = sums[:, :-1], sums[-1, -2]
    model.weights = np.linalg.solve(products + ridge * count * np.eye(len(products)), sums[:, -1])
    # The scores are gathered in steps first, so that the regression sees a bounded number of rows.
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), ridge_score("statistics", model, calibrated=False))) * STEPS) / STEPS
    gathered = calibrates.select(step.alias("step"), "label").groupBy("step").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    curve = IsotonicRegression(featuresCol="steps", labelCol="label", weightCol="rows").fit(VectorAssembler(inputCols=["step"], outputCol="steps").transform(gathered))
    model.steps, model.shares = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score(statistics: str | Column, model: KernelModel | None) -> Column:
    """Quality in 0..1 for a column of statistics; ``UNKNOWN`` for every text without a model."""
    return F.lit(UNKNOWN) if model is None else ridge_score(statistics, model)


def labelled(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``statistics`` and ``label`` of all labelled documents.

    Null labels and ids are left out; an id that is labelled twice takes its largest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return documents.select("doc_id", "statistics").join(known, "doc_id")
