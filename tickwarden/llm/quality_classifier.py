"""Document quality by multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages. Every passage is encoded, a gated attention layer learns from document labels alone
which passages matter, and the score is read from their weighted mean. So a few ruined passages can condemn a
document that an average over all of its text would let through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwarden.llm.batches import add_text_columns
from tickwarden.llm.corpus import unique_column_name
from tickwarden.llm.text import (
    TextBatch,
    expand_group_indices,
    mix64,
    counts_to_offsets,
    sum_groups,
    top_bits,
)
from tickwarden.llm.training import (
    Adam,
    BaseRate,
    Sample,
    Weights,
    sample_labelled_texts,
    random_weights,
    sigmoid,
)

PASSAGE_WORDS = 64
MIN_QUALITY_SCORE = 0.3

_WORD_BITS = 5
_LONGEST_WORD = 15
_DISTANCE_CLASSES = 7
_ENCODING, _ATTENTION = 24, 12
_STEPS, _BAGS_PER_STEP = 600, 48


@dataclass(frozen=True)
class PassageBags:
    """A row of ``features`` per passage. The passages of text ``i`` begin at ``offsets[i]``; each text has some."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PassageBags:
        """Cut each text into equal passages, and describe them by their bytes, words and repetitions."""
        texts = TextBatch.of(column)
        words = texts.split()
        counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
        text, place = expand_group_indices(counts)
        first_words = words.offsets[text] + place * words.counts[text] // counts[text]
        first_bytes = texts.offsets[text]
        first_bytes[place > 0] = words.starts[first_words[place > 0]]
        n_words = np.diff(first_words, append=len(words))
        n_bytes = np.diff(first_bytes, append=len(texts.data))
        passage = mix64(expand_group_indices(n_words)[0])
        features = [
            _sqrt_frequencies(texts.codes, n_bytes, 256),
            _sqrt_frequencies(
                top_bits(words.hashes, _WORD_BITS), n_words, 1 << _WORD_BITS
            ),
            _sqrt_frequencies(
                np.minimum(words.lengths, _LONGEST_WORD), n_words, _LONGEST_WORD + 1
            ),
            *(
                _sqrt_frequencies(
                    _repeat_distances(words.ngrams(n) + passage),
                    n_words,
                    _DISTANCE_CLASSES,
                )
                for n in (1, 2)
            ),
            np.float32(1 / np.sqrt(1 + n_words))[:, None],
        ]
        return cls(np.hstack(features), counts_to_offsets(counts))

    @classmethod
    def joined(cls, parts: Sequence[PassageBags]) -> PassageBags:
        counts = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.vstack([part.features for part in parts]), counts_to_offsets(counts)
        )

    def take(self, texts: np.ndarray) -> PassageBags:
        counts = np.diff(self.offsets)[texts]
        text, place = expand_group_indices(counts)
        return PassageBags(
            self.features[self.offsets[texts][text] + place], counts_to_offsets(counts)
        )


def _sqrt_frequencies(values: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """The root of each value's share in each of consecutive groups, which makes every profile a unit vector."""
    cells = np.repeat(width * np.arange(len(counts)), counts) + values
    seen = (
        np.bincount(cells, minlength=width * len(counts))
        .reshape(-1, width)
        .astype(np.float32)
    )
    return np.sqrt(seen / np.maximum(counts, 1).astype(np.float32)[:, None])


def _repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """The bit length of each hash's distance to its previous occurrence, or 0 if it has none."""
    bits = len(hashes).bit_length()
    ordered = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    places = (ordered & (1 << bits) - 1).view(np.int64)
    again = np.flatnonzero(np.diff(ordered >> bits) == 0)
    distances = np.zeros(len(hashes), np.int64)
    distances[places[again + 1]] = np.frexp(places[again + 1] - places[again])[1]
    return np.minimum(distances, _DISTANCE_CLASSES - 1)


class AttentionPass:
    """One run of the encoder, the gated attention and the output layer over some bags."""

    def __init__(self, weights: Weights, bags: PassageBags):
        self._weights, self._bags = weights, bags
        self._owners = expand_group_indices(np.diff(bags.offsets))[0]
        self._encoded = np.tanh(
            bags.features @ weights["encoder"].T + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"].T)
        self._gate = sigmoid(self._encoded @ weights["gate"].T)
        energy = (self._content * self._gate) @ weights["query"]
        raised = np.exp(
            energy - np.maximum.reduceat(energy, bags.offsets[:-1])[self._owners]
        )
        self.attention = raised / sum_groups(raised, bags.offsets)[self._owners]
        self._pooled = sum_groups(self.attention[:, None] * self._encoded, bags.offsets)
        self.logits = self._pooled @ weights["output"] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> Weights:
        weights = self._weights
        content = self._content
        gate = self._gate
        share = d_logits[self._owners] * self.attention
        d_energy = share * (
            (self._encoded - self._pooled[self._owners]) @ weights["output"]
        )
        d_gated = np.outer(d_energy, weights["query"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(share, weights["output"])
            + d_content @ weights["content"]
            + d_gate @ weights["gate"]
        )
        d_sums = d_encoded * (1 - self._encoded**2)
        return {
            "encoder": d_sums.T @ self._bags.features,
            "encoder_bias": d_sums.sum(axis=0),
            "content": d_content.T @ self._encoded,
            "gate": d_gate.T @ self._encoded,
            "query": d_energy @ (content * gate),
            "output": d_logits @ self._pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability that it is good, were good and bad texts equally common."""
        return sigmoid(
            AttentionPass(self.weights, PassageBags.of(texts)).logits.astype(np.float64)
        )

    @classmethod
    def fit(cls, sample: Sample, seed: int = 0) -> QualityModel:
        random = np.random.default_rng(seed)
        bags = PassageBags.joined(
            [PassageBags.of(texts) for texts in sample.in_slices()]
        )
        weights = {
            "encoder": random_weights(random, _ENCODING, bags.features.shape[1]),
            "encoder_bias": np.zeros(_ENCODING, np.float32),
            "content": random_weights(random, _ATTENTION, _ENCODING),
            "gate": random_weights(random, _ATTENTION, _ENCODING),
            "query": random_weights(random, _ATTENTION),
            "output": random_weights(random, _ENCODING),
            "output_bias": np.zeros(1, np.float32),
        }
        optimizer = Adam(weights, rate=0.01, decay=0.05)
        pools = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
        targets = np.repeat(np.float32([0, 1]), _BAGS_PER_STEP // 2)
        for _ in range(_STEPS):
            chosen = np.concatenate(
                [random.choice(pool, _BAGS_PER_STEP // 2) for pool in pools]
            )
            run = AttentionPass(weights, bags.take(chosen))
            optimizer.step(
                run.gradients((sigmoid(run.logits) - targets) / len(targets))
            )
        return cls(weights)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 10 << 20,
) -> QualityModel | BaseRate:
    """Fit the model to at most ``max_rows`` whole labelled texts of ``max_bytes`` in all.

    Null labels are ignored. Without examples of both labels, the model gives every text the same score.
    """
    sample = sample_labelled_texts(documents, labels, label, max_rows, max_bytes)
    return QualityModel.fit(sample) if sample.has_both_labels else BaseRate.of(sample)


def score_quality(
    documents: DataFrame,
    model: QualityModel | BaseRate,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to every row, repeated or not, beside the columns in ``keep`` (default: all).

    Every passage of a text is encoded. A null text, or one without words, is a bag of one empty passage.
    """
    return add_text_columns(
        documents, "text", lambda texts: [model.score(texts)], "score double", keep
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | BaseRate,
    least: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """The rows that score ``least`` or more, with all their columns as they are."""
    verdict = unique_column_name(documents, "is_good")
    judged = add_text_columns(
        documents,
        "text",
        lambda texts: [model.score(texts) >= least],
        f"{verdict} boolean",
    )
    return judged.filter(verdict).drop(verdict)
