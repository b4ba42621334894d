"""Rating documents with an ordinal regression on graded examples.

Grades are ordered: 0 harmful, 1 poor, 2 good. A cumulative-link model gives each
text one score from weights of hashed text features, shared by all grades, and
compares it with ordered thresholds: P(grade > k) = sigmoid(score - threshold_k).
From these come the expected grade and the probability of the best grade.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from flowtally.llm.texts import keep_where, text_function

FEATURE_BITS = 20
SAMPLE_ROWS = 8_000
GRADES = 3
KEEP_FROM = 0.5

_UPPER, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}")


def features(text: bytes) -> np.ndarray:
    """Distinct hashed features: words, repeated punctuation, and coarse shares of capitals, letters and distinct words."""
    words = text.lower().split()
    distinct = set(words)
    letters = len(text) - len(text.translate(None, _LETTERS))
    capitals = len(text) - len(text.translate(None, _UPPER))
    shape = (b"capitals %d" % (10 * capitals // max(1, letters)), b"letters %d" % (10 * letters // max(1, len(text))),
             b"distinct %d" % (10 * len(distinct) // max(1, len(words))), b"length %d" % min(6, len(words).bit_length()))
    found = {*map(crc32, distinct), *map(crc32, shape), *map(crc32, set(_MARKS.findall(text)))}
    return np.unique(np.fromiter(found, np.int64, len(found)) & ((1 << FEATURE_BITS) - 1))


@dataclass(frozen=True)
class GradeModel:
    """Weights of the features that matter, and the thresholds between grades."""
    places: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scorer(self) -> Callable[[bytes], tuple[float, float]]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.places] = self.weights

        def rate(text: bytes) -> tuple[float, float]:
            above = _sigmoid(table[features(text)].sum(dtype=np.float64) - self.thresholds)
            return float(above.sum()), float(above[-1])

        return rate


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.3,
        least_rows: float = 1.5) -> GradeModel:
    """Maximise the likelihood of the grades by proximal AdaGrad steps over all given rows.

    ``least_rows`` is the penalty on weights: a feature must pull that many rows
    one way before it counts, which leaves rare words at zero. Without rows, every
    text is rated the same.
    """
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    place = np.concatenate([np.zeros(0, np.int64), *rows])
    weights, thresholds = np.zeros(1 << FEATURE_BITS), np.linspace(-3, -1, GRADES - 1)
    seen, seen_thresholds = np.full(len(weights), 1e-8), np.full(GRADES - 1, 1e-8)
    penalty = least_rows / max(1, len(rows))
    for _ in range(steps if rows else 0):
        scores = np.bincount(row_of, weights[place], len(rows))
        # Likelihood of grade g: P(grade > g - 1) - P(grade > g); its slope in the score is 1 - both sums.
        above = _sigmoid(scores[:, None] - thresholds)
        edges = np.column_stack([np.ones(len(rows)), above, np.zeros(len(rows))])
        at = np.arange(len(rows))
        upper, lower = edges[at, grades], edges[at, grades + 1]
        slope = 1 - upper - lower
        chance = np.maximum(upper - lower, 1e-9)
        pull = np.zeros((len(rows), GRADES + 1))
        pull[at, grades] -= upper * (1 - upper) / chance
        pull[at, grades + 1] += lower * (1 - lower) / chance
        step = np.bincount(place, slope[row_of], len(weights)) / len(rows)
        seen += step ** 2
        size = rate / np.sqrt(seen)
        weights += size * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - size * penalty, 0)
        step = pull[:, 1:-1].mean(axis=0)
        seen_thresholds += step ** 2
        thresholds = np.sort(thresholds + rate * step / np.sqrt(seen_thresholds))
    kept = np.flatnonzero(weights)
    return GradeModel(kept, weights[kept].astype(np.float32), thresholds)


def grade(quality: Column, toxic: Column) -> Column:
    """0 for toxic, 1 for poor, 2 for good documents."""
    return F.when(toxic > 0, 0).when(quality > 0, 2).otherwise(1)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; rows with a null are
    left out. Only the sample's features reach the driver.
    """
    sample = (labels.dropna(subset=["doc_id", "quality", "toxic"])
              .select(F.col("doc_id").alias("labelled"), grade(F.col("quality"), F.col("toxic")).alias("grade"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))
    found = text_function(lambda: lambda text: (features(text),), "places array<bigint>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
            .select("grade", found(F.col("text"))["places"].alias("places")).toArrow())
    places = [np.asarray(row.values) for row in rows["places"].combine_chunks()] if rows.num_rows else []
    return fit(places, np.asarray(rows["grade"], np.int64))


def rate(text: Column, model: GradeModel) -> Column:
    """``expected_grade`` (0 to 2) and ``good`` (probability of grade 2). Null counts as the empty text."""
    return text_function(model.scorer, "expected_grade double, good double")(text)


def keep_good(docs: DataFrame, model: GradeModel, text: str = "text", least: float = KEEP_FROM) -> DataFrame:
    """Rows whose text is good with probability ``least`` or more."""
    return keep_where(docs, rate(F.col(text), model), lambda rating: rating["good"] >= least)


def quality_report(spark, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough for training."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    rated = docs.select("doc_id", rate(F.col("text"), train(docs, labels)).alias("rating"))
    return rated.select("doc_id", "rating.*", (F.col("rating.good") >= KEEP_FROM).alias("selected"))
