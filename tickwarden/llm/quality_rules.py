"""Quality rules: fixed length and repetition thresholds, then a calibrated logistic regression on hashed n-grams.

The features are the relative frequencies of a text's word and character n-grams. The margin is therefore computed by
averaging weight lookups, so scoring needs no vocabulary and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwarden.llm.batches import add_text_columns
from tickwarden.llm.text import (
    TextBatch,
    TokenBatch,
    mark_duplicates,
    mix64,
    sum_groups,
    top_bits,
)
from tickwarden.llm.training import BaseRate, Sample, sample_labelled_texts, sigmoid

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

_WORD_WIDTHS, _CHARACTER_WIDTHS = (1, 2), (2, 3)
_FEATURE_BITS = 18
_FOLDS, _EPOCHS, _LEARNING_RATE = 3, 4, 1.0
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Thresholds:
    """Inclusive quality thresholds. A text must meet all three to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _compute_metrics(texts: TextBatch, words: TokenBatch) -> list[np.ndarray]:
    word_chars = sum_groups(words.lengths, words.offsets) - texts.count(
        texts.codes & 0xC0 == 0x80
    )
    return [
        words.counts,
        word_chars,
        texts.count(texts.is_any(SYMBOLS)),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: TextBatch, words: TokenBatch) -> np.ndarray:
    lines = texts.split(b"\n")
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_idx = lines.owners[has_words]
    _, first_occurrences = np.unique(
        lines.hashes[has_words] + mix64(text_idx), return_index=True
    )
    return np.bincount(np.delete(text_idx, first_occurrences), minlength=len(texts))


def _count_repeated_words(words: TokenBatch) -> np.ndarray:
    starts = np.flatnonzero(words.room >= REPEAT_WINDOW_WORDS)
    ngram_hashes = (words.ngrams(REPEAT_WINDOW_WORDS) + mix64(words.owners))[starts]
    order = np.argsort(ngram_hashes)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[order[mark_duplicates(ngram_hashes[order])], None]
        + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return sum_groups(is_repeated, words.offsets, np.int64)


def _hashed_ngrams(
    texts: TextBatch, words: TokenBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text offsets into that array."""
    for n in _WORD_WIDTHS:
        buckets = top_bits(words.ngrams(n), _FEATURE_BITS)
        if n == 2:
            # Map all bigrams of two identical words to one bucket, so repetition is detected for unseen words too.
            buckets[:-1][(np.diff(words.hashes) == 0) & (words.room[:-1] > 1)] = 0
        yield buckets, words.offsets
    characters = texts.characters()
    for n in _CHARACTER_WIDTHS:
        yield top_bits(characters.ngrams(n), _FEATURE_BITS), characters.offsets


def _frequency_vectors(column: pa.Array) -> Iterator[SparseVector]:
    """Yield a sparse feature vector per text, with a constant 1 after the last hash bucket for the intercept."""
    texts = TextBatch.of(column)
    buckets_by_type = [
        [buckets[a:b] for a, b in pairwise(offsets)]
        for buckets, offsets in _hashed_ngrams(texts, texts.split())
    ]
    for text_buckets in zip(*buckets_by_type):
        groups = [*text_buckets, np.array([1 << _FEATURE_BITS])]
        frequencies = np.concatenate(
            [np.ones(len(group)) / max(len(group), 1) for group in groups]
        )
        indices, inverse = np.unique(np.concatenate(groups), return_inverse=True)
        yield indices.astype(np.int32), np.bincount(inverse, frequencies).astype(
            np.float32
        )


def _fit_regression(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    train_rows: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Fit a logistic regression on ``train_rows`` using AdaGrad."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << _FEATURE_BITS) + 1)
    grad_sq_sum = np.full((1 << _FEATURE_BITS) + 1, 1e-3)
    for _ in range(_EPOCHS):
        for row in rng.permutation(train_rows):
            indices, values = vectors[row]
            gradient = (sigmoid(weights[indices] @ values) - labels[row]) * values
            grad_sq_sum[indices] += gradient**2
            weights[indices] -= (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[indices])
            )
    return weights


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to log odds. Label smoothing keeps them finite."""
    pos_weight = weights[labels == 1].sum()
    neg_weight = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ params) - targets * (design @ params)
        )

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ params)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (probs - targets)))
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression with one calibrated log-odds weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        texts = TextBatch.of(column)
        means = (
            sum_groups(self.weights[buckets], offsets, np.float64)
            / np.maximum(np.diff(offsets), 1)
            for buckets, offsets in _hashed_ngrams(texts, texts.split())
        )
        return sigmoid(sum(means) + self.weights[-1])

    @classmethod
    def fit(cls, sample: Sample) -> NgramModel:
        """Fit one regression per fold, average the weights and calibrate on the out-of-fold margins."""
        vectors = [
            vector
            for texts in sample.in_slices()
            for vector in _frequency_vectors(texts)
        ]
        folds = np.argsort(np.argsort(sample.labels, kind="stable")) % _FOLDS
        fold_weights = [
            _fit_regression(vectors, sample.labels, np.flatnonzero(folds != fold), fold)
            for fold in range(_FOLDS)
        ]
        margins = np.array(
            [
                fold_weights[fold][indices] @ values
                for fold, (indices, values) in zip(folds, vectors)
            ]
        )
        slope, intercept = fit_calibration(margins, sample.labels, sample.weights)
        weights = slope * np.mean(fold_weights, axis=0)
        weights[-1] += intercept
        return cls(weights.astype(np.float32))


def train_ngram_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 8 << 20,
) -> NgramModel | BaseRate:
    """Train and calibrate the model on up to ``max_rows`` untruncated labelled texts totalling at most ``max_bytes``.

    Null labels are ignored. If either class is missing, falls back to a model with a constant probability.
    """
    sample = sample_labelled_texts(documents, labels, label_col, max_rows, max_bytes)
    return NgramModel.fit(sample) if sample.has_both_labels else BaseRate.of(sample)


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel | BaseRate,
    thresholds: Thresholds = Thresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus quality metrics and flags. Duplicate rows are preserved.

    Words are split on ASCII whitespace and compared without normalization. ``word_chars`` counts their code points,
    ``n_symbols`` counts ``SYMBOLS`` characters, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in any trigram that occurs more than once in the text. ``base_failed`` is true
    if the text is too short or too repetitive. ``kept`` is true if it passes both checks and its ``probability`` meets
    the threshold. A null or empty text gets 0 for every count and fails.
    """

    def evaluate_batch(column: pa.Array) -> list[np.ndarray]:
        texts = TextBatch.of(column)
        return [*_compute_metrics(texts, texts.split()), model.score(column)]

    metrics = add_text_columns(
        documents,
        "text",
        evaluate_batch,
        f"{_METRICS_SCHEMA}, probability double",
        keep,
        size=1 << 18,
    )
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    failed = (col("n_words") < thresholds.min_words) | too_repetitive
    meets_min_probability = col("probability") >= thresholds.min_probability
    return metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & meets_min_probability}
    )
