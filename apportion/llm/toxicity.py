"""Toxicity scores from a linear classifier on character n-grams.

Features say which character n-grams a text has.  Each is scaled by its naive Bayes
log-count ratio, how much more often toxic texts have it than others, and logistic
regression learns a weight for each on top of that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.llm.sampling import labelled_sample

SIZES = (4, 5, 6)
BUCKET_BITS = 20
PER_LABEL = 2000
EPOCHS = 4
STEP = 0.02


class Grams:
    """The distinct hashed character n-grams of a text, lower-cased and with single blanks."""

    def __init__(self, sizes: Sequence[int] = SIZES, bucket_bits: int = BUCKET_BITS):
        self.sizes, self.shift = sizes, np.uint32(32 - bucket_bits)
        self.seen = np.zeros(1 << bucket_bits, np.int64)

    def of(self, text: str | None) -> np.ndarray:
        line = f" {' '.join((text or '').lower().split())} "
        letters = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32)
        hashes, found = letters, []
        for size in range(2, max(self.sizes) + 1):
            hashes = hashes[:-1] * np.uint32(0x01000193) + letters[size - 1 :]
            if size in self.sizes:
                found.append(((hashes + np.uint32(size)) * np.uint32(0x9E3779B1)) >> self.shift)
        every = np.concatenate(found)
        # Each bucket remembers the last place it was seen at, which leaves one place for each.
        places = np.arange(len(every))
        self.seen[every] = places
        return every[self.seen[every] == places]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[grams].sum() + self.bias, -30, 30))))


def fit(texts: Sequence[str], toxic: Sequence[int], share: float, epochs: int = EPOCHS) -> Model:
    """Learn from texts and labels; ``share`` is the part of toxic texts among all, which sets the bias."""
    grams, labels = Grams(), np.asarray(toxic, float)
    rows = [grams.of(t).astype(np.int32) for t in texts]
    counts = [np.zeros(len(grams.seen)), np.zeros(len(grams.seen))]
    for row, label in zip(rows, labels):
        counts[int(label)][row] += 1
    n = [max(1.0, float((labels == k).sum())) for k in (0, 1)]
    ratio = np.log((counts[1] + 1) / (n[1] + 2)) - np.log((counts[0] + 1) / (n[0] + 2))
    # A ratio within three standard errors of zero is chance; the others give up as much.
    error = 3 * np.sqrt(1 / (counts[1] + 1) + 1 / (counts[0] + 1))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0)
    rows = [row[ratio[row] != 0] for row in rows]
    weights, bias = np.zeros(len(ratio)), 0.0
    order = np.random.default_rng(0)
    for epoch in range(epochs):
        for i in order.permutation(len(rows)):
            scaled = ratio[rows[i]]
            off = 1 / (1 + np.exp(-np.clip(weights[rows[i]] @ scaled + bias, -30, 30))) - labels[i]
            weights[rows[i]] -= STEP * off * scaled
            bias -= STEP * off
    share = min(max(share, 1e-6), 1 - 1e-6)
    return Model(weights * ratio, bias + np.log(share / (1 - share)) - np.log(n[1] / n[0]))


def train(labels: DataFrame, texts: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Learn from ``labels`` (doc_id, label 0 or 1) and ``texts`` (doc_id, text).

    At most ``per_label`` texts of each label are used, however many there are.  With
    one label or none, every score is near the share of toxic labels.
    """
    share = labels.agg(F.avg("label")).first()[0]
    sample = labelled_sample(labels, texts, per_label).orderBy("label", F.xxhash64("text")).toPandas()
    return fit(sample["text"].tolist(), sample["label"].tolist(), 0.5 if share is None else share)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is likelier toxic) of every whole text.

    A null text is scored as an empty one.  Repeated rows are scored each, and other
    columns are ignored.
    """
    weights, bias = model.weights.astype(np.float32), model.bias

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams, own = Grams(), Model(weights, bias)
        for batch in texts:
            yield pd.Series([own.score(grams.of(t)) for t in batch], dtype=float)

    return docs.select("doc_id", score("text").alias("score"))
