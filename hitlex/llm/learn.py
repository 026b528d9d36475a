"""Bounded labelled samples and logistic regression for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; rows without either are left out.
    """
    chosen = labels.where("doc_id is not null and label is not null").select(
        F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(rows)
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled"]).select(
        F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"), chosen["label"])


def logistic(x: np.ndarray, y: np.ndarray, lasso: float = 0.0, ridge: float = 0.0,
             steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    rate = 4.0 / max(np.linalg.norm(x, 2) ** 2 / max(len(x), 1), 1e-9)
    w = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = x.T @ (sigmoid(x @ ahead) - y) / max(len(x), 1)
        slope[:-1] += ridge * ahead[:-1]
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * lasso, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - w)
        w, momentum = new, faster
    return w[:-1], float(w[-1])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
