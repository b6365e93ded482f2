"""Logistic regression trained with follow-the-regularised-leader updates.

Features are sparse: each example is an array of feature numbers and an array of
values. L1 regularisation keeps features without a clear effect at exactly zero.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Ftrl:
    """Per-coordinate FTRL-Proximal; feature 0 is the bias and is not shrunk."""

    def __init__(self, size: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 1.0, l2: float = 0.1, positive: bool = False):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.positive = positive  # features can only raise the score, the bias excepted
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrink = np.full(len(z), self.l1)
        shrink[np.arange(len(self.z))[at] == 0] = 0
        w = -(z - np.sign(z) * shrink) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where((np.abs(z) <= shrink) | (self.positive & (w < 0) & (shrink > 0)), 0.0, w)

    def update(self, at: np.ndarray, values: np.ndarray, label: float, importance: float = 1.0) -> None:
        w = self.weights(at)
        error = (probability(float(w @ values)) - label) * importance
        gradient = error * values
        squared = gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at] + squared) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += squared

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int) -> Ftrl:
        """Passes over the examples in order; both classes weigh the same in total."""
        share = min(max(float(np.mean(labels)) if len(labels) else 0.5, 1e-3), 1 - 1e-3)
        for _ in range(epochs):
            for (at, values), label in zip(examples, labels, strict=True):
                self.update(at, values, label, 0.5 / share if label else 0.5 / (1 - share))
        return self


def probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents as (text, label), in one partition.

    The choice depends on ``doc_id`` alone, so reruns train on the same rows. Rows
    without a document id or label are left out.
    """
    chosen = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label")
