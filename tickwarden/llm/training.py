"""Shared training utilities for the classifiers: bounded sampling of labelled texts, and an optimizer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from tickwarden.llm.batches import slices
from tickwarden.llm.corpus import KEY_COLUMNS, select_with_key, store
from tickwarden.session import create_local_df

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Sample:
    """Untruncated texts with 0/1 labels and sample weights (the number of labelled texts each represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def in_slices(self) -> Iterator[pa.Array]:
        return (
            batch["text"] for batch in slices([pa.record_batch({"text": self.texts})])
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


@dataclass(frozen=True)
class BaseRate:
    """Fallback model for samples missing a class. Predicts the smoothed positive rate, or 0.5 for an empty sample."""

    share: float

    @classmethod
    def of(cls, sample: Sample) -> BaseRate:
        return cls(float(sample.labels.sum() + 1) / (len(sample.labels) + 2))

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.share)


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> Sample:
    """Sample up to ``max_rows`` distinct texts totalling at most ``max_bytes``, with half of each limit per class.

    Texts are selected in hash order, so the sample is independent of ids and partitioning. Null ids and labels other
    than 0 and 1 are ignored. A text with conflicting labels may be sampled once per label.
    """
    keyed_docs = select_with_key(documents)
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sizes = keyed_docs.select(
        *KEY_COLUMNS, "doc_id", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    grouped = sizes.join(valid_labels.distinct(), "doc_id").groupBy(
        "text_hash", "size", "label"
    )
    labelled = store(grouped.agg(F.min("id_hash").alias("id_hash")))

    sample_rows = []
    for label, total in labelled.groupBy("label").count().collect():
        candidates = (
            labelled.filter(col("label") == label)
            .orderBy("text_hash")
            .take(max_rows // 2)
        )
        selected = list(_take_within_budget(candidates, max_bytes // 2))
        sample_rows += [
            (row.id_hash, row.text_hash, label, total / len(selected))
            for row in selected
        ]
    keys = create_local_df(
        keyed_docs.sparkSession,
        sample_rows,
        "id_hash long, text_hash long, label int, weight double",
    )
    sampled = (
        keyed_docs.join(broadcast(keys), KEY_COLUMNS)
        .select("text_hash", "label", "weight", "text")
        .distinct()
    )
    table = sampled.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    return Sample(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )


def _take_within_budget(rows: list[Row], byte_budget: int) -> Iterator[Row]:
    for row in rows:
        if row.size <= byte_budget:
            byte_budget -= row.size
            yield row


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return variance-preserving (LeCun normal) initial weights, using the last axis as the fan-in."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


class Adam:
    """The Adam optimizer with decoupled weight decay (AdamW). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            param = self._weights[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            param -= self._rate * (
                bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
                + self._decay * param
            )
