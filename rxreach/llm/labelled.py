"""Bounded samples of labelled documents for training classifiers, and shared numpy training helpers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, where: Column | None = None
) -> DataFrame:
    """Documents with a settled 0/1 label: ``text``, ``label`` and the class's ``weight``.

    At most ``per_class`` document ids of each class are taken, in hash order,
    so the sample is the same on every run; only these ids are broadcast.
    ``weight`` is how many labelled documents of its class a row stands for.
    Documents labelled both ways are left out, as are null ids and labels.
    """
    settled = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .where(F.lit(True) if where is None else where)
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    sizes = {row["label"]: row["count"] for row in settled.groupBy("label").count().collect()}
    chosen = None
    for value, size in sorted(sizes.items()):
        part = (
            settled.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
            .withColumn("weight", F.lit(size / min(size, per_class)))
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = settled.withColumn("weight", F.lit(1.0))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps over a dictionary of parameter arrays, updated in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.parameters[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def fit_calibration(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns raw scores into probabilities."""
    spread = float(scores.std()) or 1.0
    scaled = scores / spread
    fitted = {"line": np.array([1.0, 0.0])}
    steps = Adam(fitted, 0.05)
    # One unit of evidence for each class keeps the slope finite when the classes are separate.
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    for _ in range(400):
        slope, offset = fitted["line"]
        error = weights * (sigmoid(slope * scaled + offset) - target) / weights.sum()
        steps.step({"line": np.array([(error * scaled).sum(), error.sum()])})
    slope, offset = fitted["line"]
    return float(slope) / spread, float(offset)
