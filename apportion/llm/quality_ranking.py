"""Text quality learned from preferences between documents.

In the Bradley-Terry model the chance that one document is preferred to another is the
logistic function of the difference of their scores.  Scores are linear in features of
the text, learned from all pairs of a good and a bad document.  A quantile of the scores
is the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 1e-2
STEPS = 25
STRIP = 0.25  # scores this close are summed before they are paired
AT_THRESHOLD = 0.3


def features(text: str | None) -> np.ndarray:
    """Characters by kind, and how words and lines repeat; all bounded, whatever the length."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256).astype(float)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, m = max(1, len(words)), max(1, len(lines))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum() / 2
    return np.concatenate([
        np.sqrt(counts[32:65] / max(1, len(raw))),
        np.sqrt(counts[91:97] / max(1, len(raw))),
        np.sqrt(counts[123:127] / max(1, len(raw))),
        [
            counts[65:91].sum() / max(1.0, letters),
            letters / max(1, len(raw)),
            min(1.0, letters / n / 20),
            len(set(words)) / n,
            len(set(zip(words, words[1:]))) / max(1, n - 1),
            len(set(lines)) / m,
            min(1.0, np.log1p(len(words)) / 5),
            min(1.0, n / m / 50),
        ],
    ])


def feature_rows(texts: Sequence[str | None]) -> np.ndarray:
    return np.array([features(t) for t in texts], float).reshape(len(texts), len(features("")))


@dataclass
class Ranking:
    """Scores are logistic around ``threshold``, where they are ``AT_THRESHOLD``."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        above = (rows - self.centre) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(above + np.log(AT_THRESHOLD / (1 - AT_THRESHOLD)), -30, 30)))


def _preferences(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Loss and slope over every pair of a good and a bad text.

    A pair matters by the difference of its scores alone.  So texts with nearly equal scores
    are summed in Spark first, and the sums are paired here.
    """
    size = len(weights)
    score = sum((F.col(f"f{i}") * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))
    sums = [F.sum(f"f{i}").alias(f"f{i}") for i in range(size)]
    groups = rows.withColumn("score", score).groupBy("label", F.floor(F.col("score") / STRIP).alias("strip")).agg(F.count("*").alias("n"), F.avg("score").alias("score"), *sums)
    found = groups.orderBy("label", "strip").toPandas()
    good, bad = (found[found["label"] == label].drop(columns=["label", "strip"]).to_numpy(float) for label in (1, 0))
    (n, at, x), (m, against, y) = ((t[:, 0], t[:, 1], t[:, 2:]) for t in (good, bad))
    behind = against[None, :] - at[:, None]
    lost = 1 / (1 + np.exp(-np.clip(behind, -30, 30)))
    pairs = n.sum() * m.sum()
    loss = n @ np.logaddexp(0, behind) @ m / pairs + PENALTY / 2 * weights @ weights
    slope = ((lost.T @ n) @ y - (lost @ m) @ x) / pairs + PENALTY * weights
    return float(loss), slope


def _learned(rows: DataFrame, size: int) -> np.ndarray:
    """The weights of least loss, by BFGS steps that each read all ``rows`` once or more."""
    weights, inverse = np.zeros(size), np.eye(size)
    loss, slope = _preferences(rows, weights)
    for _ in range(STEPS):
        step = -inverse @ slope
        while True:
            new_loss, new_slope = _preferences(rows, weights + step)
            if new_loss <= loss + 1e-4 * slope @ step or np.abs(step).max() < 1e-6:
                break
            step = step / 4
        change = new_slope - slope
        along = change @ step
        if along > 1e-12:
            turn = np.eye(size) - np.outer(step, change) / along
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / along
        weights, gained = weights + step, loss - new_loss
        loss, slope = new_loss, new_slope
        if gained < 1e-4 * loss:
            break
    return weights


def train(labels: DataFrame, texts: DataFrame) -> Ranking:
    """Learn from ``labels`` (doc_id, label 0 or 1) and ``texts`` (doc_id, text).

    Every labelled text is used.  Without texts of both labels there are no preferences and
    all scores are alike.
    """
    size = len(features(""))

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(feature_rows(batch)))

    # Features are far smaller than texts, so they are what meets the labels.
    known = texts.select("doc_id", "text").dropna().select("doc_id", measured("text").alias("f"))
    rows = known.join(labels.select("doc_id", "label").dropna(), "doc_id").select("label", "f").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = rows.agg(
            F.count_if(F.col("label") == 1).alias("good"),
            F.count_if(F.col("label") == 0).alias("bad"),
            F.array(*[F.avg(F.col("f")[i]) for i in range(size)]).alias("centre"),
            F.array(*[F.stddev_pop(F.col("f")[i]) for i in range(size)]).alias("spread"),
        ).first()
        if not stats["good"] or not stats["bad"]:
            return Ranking(np.zeros(size), np.zeros(size), 0.0)
        centre, spread = np.array(stats["centre"]), np.array(stats["spread"]) + 1e-3
        scaled = rows.select("label", *[((F.col("f")[i] - float(centre[i])) / float(spread[i])).alias(f"f{i}") for i in range(size)])
        weights = _learned(scaled, size)
        score = sum((F.col(f"f{i}") * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))
        scores = scaled.select(score.alias("score"))
        below = scores.agg(F.percentile_approx("score", stats["bad"] / (stats["good"] + stats["bad"]), 1_000_000)).first()[0]
        above = scores.where(F.col("score") > below).agg(F.min("score")).first()[0]
    finally:
        rows.unpersist()
    return Ranking(centre, weights / spread, below if above is None else (below + above) / 2)


def scored(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text.

    A null text is scored as an empty one.  Repeated rows are scored each, and other
    columns are ignored.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(ranking.score(feature_rows(batch)), dtype=float)

    return docs.select("doc_id", score("text").alias("score"))
