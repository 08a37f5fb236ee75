"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tunelink.llm.tasks import text_bytes
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.ranking import first_rows

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total text bytes in a training sample.

    The limits apply only to training. Scoring always covers the full text of every document.
    """

    rows: int = 10_000
    text_bytes: int = 64 << 20


def held_out(num_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for nulls."""
    return (crc32(col(id_column).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, limits: SampleLimits
) -> DataFrame:
    """Return ``text``, ``label`` and ``draw`` for the labelled documents with the lowest id hashes.

    The sample is independent of row order and partitioning, and ``draw`` (the id hash) is its sort
    key. Null ids, null labels and ids with conflicting labels are dropped. Ids with multiple texts
    are deduplicated, keeping the text that sorts first.
    """
    valid_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .filter(col("label") == col("other"))
    )
    texts_df = docs.select("doc_id", text_bytes("text").alias("text"))
    sizes_df = texts_df.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    sort_cols = ("draw", "doc_id")
    sampled_ids_df = (
        lookup_join(
            sizes_df.filter(col("size") <= limits.text_bytes),
            valid_labels_df,
            "doc_id",
            how="inner",
        )
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy(*sort_cols)
        .limit(limits.rows)
        .withColumn("taken", F.sum("size").over(Window.orderBy(*sort_cols)))
        .filter(col("taken") <= limits.text_bytes)
        .select(*sort_cols, "label")
    )
    sample_df = texts_df.join(
        broadcast(sampled_ids_df), "doc_id"
    )  # Broadcasts at most limits.rows rows
    return first_rows(sample_df, ["doc_id"], ["text"]).drop("doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def iter_minibatches(
    num_rows: int, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield the row indices of a random minibatch for each of ``steps`` training steps."""
    rng = np.random.default_rng(seed)
    return (
        rng.choice(num_rows, min(batch_size, num_rows), replace=False)
        for _ in range(steps)
    )


class Adam:
    """Adam (Kingma and Ba, 2015), with linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one gradient descent update to the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._taken)
            second_moment = self._squares[name] / (1 - 0.99**self._taken)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
