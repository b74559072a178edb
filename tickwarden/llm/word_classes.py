"""Exchange clustering of words into Brown classes (Kneser and Ney, 1993)."""

from __future__ import annotations

import numpy as np


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a matrix of class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of a class bigram model's log likelihood that depends on the class assignments."""
    return (
        _n_log_n(class_bigrams).sum()
        - _n_log_n(class_bigrams.sum(axis=0)).sum()
        - _n_log_n(class_bigrams.sum(axis=1)).sum()
    )


def fit_exchange_clusters(
    bigrams: np.ndarray, n_classes: int, sweeps: int
) -> np.ndarray:
    """Assign each word to one of ``n_classes`` classes. Class 0 is reserved for word 0, the text boundary token.

    Classes are initialized round-robin in frequency order. Each sweep then greedily moves every word to the class that
    maximizes the corpus likelihood, until convergence or for at most ``sweeps`` sweeps. The likelihood never decreases.
    """
    row_totals = bigrams.sum(axis=1)
    column_totals = bigrams.sum(axis=0)
    by_frequency = 1 + np.argsort(-row_totals[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)

    for _ in range(sweeps):
        previous_classes = classes.copy()
        for word in by_frequency[row_totals[by_frequency] > 0]:
            old_class = classes[word]
            self_count = bigrams[word, word]
            out_counts, in_counts = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            out_counts[old_class] -= self_count
            in_counts[old_class] -= self_count
            _add_word_to_class(
                class_bigrams, old_class, -out_counts, -in_counts, -self_count
            )
            gains = _compute_pair_gains(
                class_bigrams, out_counts, in_counts, self_count
            )
            gains -= _n_log_n_delta(
                class_bigrams.sum(axis=1) + in_counts, row_totals[word]
            )
            gains -= _n_log_n_delta(
                class_bigrams.sum(axis=0) + out_counts, column_totals[word]
            )
            classes[word] = 1 + np.argmax(gains[1:])
            _add_word_to_class(
                class_bigrams, classes[word], out_counts, in_counts, self_count
            )
        if np.array_equal(classes, previous_classes):
            break
    return classes


def _add_word_to_class(
    class_bigrams: np.ndarray,
    class_id: int,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[class_id] += out_counts
    class_bigrams[:, class_id] += in_counts
    class_bigrams[class_id, class_id] += self_count


def _compute_pair_gains(
    class_bigrams: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return, for each class, the log likelihood gain in its row and column from adding the word to it."""
    baseline = _n_log_n(class_bigrams)
    row_gains = _n_log_n(class_bigrams + out_counts) - baseline
    column_gains = _n_log_n(class_bigrams + in_counts[:, None]) - baseline
    diagonal_correction = (
        _n_log_n_delta(class_bigrams.diagonal(), out_counts + in_counts + self_count)
        - row_gains.diagonal()
        - column_gains.diagonal()
    )
    return row_gains.sum(axis=1) + column_gains.sum(axis=0) + diagonal_correction


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
