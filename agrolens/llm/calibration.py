"""Labelled rows, their split for learning, and calibration of raw measures to a score."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row is kept for measuring: the CRC-32 of its id as text falls into ``fold``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_of_labels(labels: DataFrame, rows: int, salt: str) -> DataFrame:
    """About ``rows`` rows of ``labels`` (id, label) for each label, chosen by a hash of the id,
    so that a rerun chooses the same."""
    counts = labels.groupBy("label").agg(F.count("*").alias("n_label"))
    draw = F.pmod(F.xxhash64("id", F.lit(salt)), F.col("n_label"))
    # Bounded by ``rows`` for each label, so the sample can go to every task and no text is shuffled.
    return F.broadcast(labels.join(F.broadcast(counts), "label").where(draw < rows).drop("n_label"))


@dataclass(frozen=True)
class Calibration:
    """Logistic curve over standardised measures."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(measures: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> Calibration:
        """Fit by Newton steps. Without rows of both labels the curve is their overall rate."""
        measures = np.asarray(measures, float)
        width = measures.shape[1]
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
        weights = np.r_[np.log(rate / (1 - rate)), np.zeros(width)]
        if len(set(labels.tolist())) < 2:
            return Calibration(np.zeros(width), np.ones(width), weights)
        center, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
        x = np.c_[np.ones(len(labels)), (measures - center) / scale]
        penalty = ridge * np.diag(np.r_[0.0, np.ones(width)])
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(width + 1),
                                   x.T @ (labels - p) - penalty @ weights)
            weights = weights + np.clip(step, -5, 5)
            if np.abs(step).max() < 1e-7:
                break
        return Calibration(center, scale, weights)

    def score(self, measures: np.ndarray) -> np.ndarray:
        x = (measures - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))
