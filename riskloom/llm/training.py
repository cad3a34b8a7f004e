"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import select_keyed_texts, working_table
from riskloom.scratch import coalesce_to_cores

# Limits the broadcast of sampled ids to a few tens of megabytes.
MAX_TRAINING_ROWS = 1_000_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs from up to ``max_rows`` hash-sampled documents.

    Only rows in ``labels`` where ``label_col`` is 0 or 1 are used, and documents with conflicting
    labels are excluded. If several texts share a ``doc_id``, the first in sort order is kept.
    """
    if not 0 < max_rows <= MAX_TRAINING_ROWS:
        raise ValueError(f"a training sample has 1 to {MAX_TRAINING_ROWS} rows")
    texts = select_keyed_texts(docs)
    label = F.col(label_col).cast("int")
    mean_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        texts, "doc_id", "left_semi"
    )
    hash_ordered = coalesce_to_cores(valid_labels).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    sampled_labels = working_table(hash_ordered.limit(max_rows))
    grouped = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    sample = coalesce_to_cores(
        grouped.agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    )
    return working_table(coalesce_to_cores(sample.select("text", "label").distinct()))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """Converts a raw score to a probability using Platt scaling (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def refit(self, scored_df: DataFrame) -> Calibration:
        """Fit to the ``score`` and ``label`` columns, collecting only a histogram to the driver.

        Null scores are ignored. Returns the current calibration if either class is missing or the
        scores are not positively correlated with the label.
        """
        histogram = scored_df.groupBy(F.round("score", 2), "label").count().collect()
        bins = sorted(row for row in histogram if row[0] is not None)
        scores, labels, counts = np.array(bins, float).reshape(-1, 3).T
        n_positive = counts @ labels
        n_negative = counts @ (1 - labels)
        if not n_positive or not n_negative or np.ptp(scores) == 0:
            return self
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([scores, np.ones_like(scores)])

        def log_loss(weights: np.ndarray) -> float:
            return counts @ (
                np.logaddexp(0, design @ weights) - targets * (design @ weights)
            )

        weights = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(design @ weights)
            hessian = design.T * (
                counts * probs * (1 - probs)
            ) @ design + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
            weights = min(
                (weights + step / 4**backtrack for backtrack in range(8)), key=log_loss
            )
        return Calibration(*weights.tolist()) if weights[0] > 0 else self
