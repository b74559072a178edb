"""Toxicity scoring using a bidirectional GRU with attention pooling over word and character inputs.

Each text is split into overlapping word windows. All windows are scored, and the top k are combined with a noisy-OR.
A clear insult therefore counts as much at the end of a long text as in a short one, and several borderline ones add
up, while length alone does not raise the score. Each word is represented by its word embedding concatenated with the
sum of its character n-gram embeddings, so unseen inflections and compounds share features with their stem.

Labels are per document, not per window (multiple-instance learning). Training alternates between selecting each
document's top-k windows and fitting the network to them, oversampling hard negatives: the highest-scoring clean texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwarden.llm.batches import add_text_columns
from tickwarden.llm.recurrent import ForwardPass, init_network_weights
from tickwarden.llm.text import (
    WHITESPACE_AND_PUNCTUATION,
    TextBatch,
    expand_group_indices,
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
    sigmoid,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
TOP_K_WINDOWS = 4

_CHAR_NGRAM_SIZES = (4, 5)
_EMBEDDING, _HIDDEN = 8, 12
_TELLING_FEATURES, _COMMON_WORDS = 8192, 256
_STANDARD_ERRORS, _LEAST_EVIDENCE = 2.0, 0.5
_BLAME_STEPS = 60
_BLAME_PENALTY = 0.5
_BLAMELESS_LOGIT = -8.0
# Baseline hazard of a clean text being labelled toxic. It absorbs label noise so that wrong labels are not memorized.
_LABEL_NOISE_HAZARD = 0.02
_PREFILTER_BITS = 20
_WINDOW_BATCH_SIZE = 512
_ALTERNATIONS = 3
_STEPS = 80
_TEXTS_PER_POOL = 8
_HARD_TEXTS = 256


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a batch of texts, as indices into the distinct ``words``. Padding is ``len(words)``."""

    words: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Windows:
        tokens = TextBatch.of(texts).lower().split(WHITESPACE_AND_PUNCTUATION)
        words, indices = tokens.distinct()
        counts = (
            1
            + np.maximum(0, tokens.counts - WINDOW_WORDS + WINDOW_STRIDE - 1)
            // WINDOW_STRIDE
        )
        text_ids, window_ids = expand_group_indices(counts)
        positions = (
            tokens.offsets[text_ids]
            + WINDOW_STRIDE * window_ids
            + np.arange(WINDOW_WORDS)[:, None]
        )
        positions[positions >= tokens.offsets[text_ids + 1]] = len(tokens)
        return cls(
            words,
            np.append(indices, np.int32(len(words)))[positions],
            counts_to_offsets(counts),
        )

    @property
    def owners(self) -> np.ndarray:
        return expand_group_indices(np.diff(self.offsets))[0]

    @cached_property
    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text index, word index) pairs, as two parallel arrays."""
        n_words = len(self.words) + 1
        pairs = np.sort((self.indices + n_words * self.owners).ravel())
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_words)

    def present(self, indices: np.ndarray) -> np.ndarray:
        """Return the attention mask. The first step is always unmasked, so an empty window attends to padding."""
        return (indices < len(self.words)) | (np.arange(WINDOW_WORDS) == 0)[:, None]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the indices of each text's top-k windows by score, breaking ties by position and padding with -1."""
        ranked = np.append(np.lexsort((-scores, self.owners)), -1)
        positions = self.offsets[:-1, None] + np.arange(TOP_K_WINDOWS)
        return ranked[np.where(positions < self.offsets[1:, None], positions, -1)]


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and character n-gram hashes with their word indices. Word hashes are odd, n-gram hashes even."""
    delimited = TextBatch.of(
        pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    )
    hashes = [delimited.split().hashes | 1]
    word_ids = [np.arange(len(words))]
    characters = delimited.characters()
    for ngram_size in _CHAR_NGRAM_SIZES:
        in_bounds = characters.room >= ngram_size
        hashes.append(characters.ngrams(ngram_size)[in_bounds] << 1)
        word_ids.append(characters.owners[in_bounds])
    return np.concatenate(hashes), np.concatenate(word_ids)


@dataclass(frozen=True)
class _SubwordIndex:
    """Maps each word, and the trailing padding token, to its rows in the embedding table."""

    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: np.ndarray) -> _SubwordIndex:
        hashes, word_ids = _extract_features(words)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[top_bits(vocabulary, _PREFILTER_BITS)] = True
        candidates = np.flatnonzero(prefilter[top_bits(hashes, _PREFILTER_BITS)])
        candidates = candidates[np.argsort(word_ids[candidates], kind="stable")]
        rows = np.searchsorted(vocabulary[:-1], hashes[candidates])
        in_vocab = vocabulary[rows] == hashes[candidates]
        return cls(
            rows[in_vocab],
            counts_to_offsets(
                np.bincount(word_ids[candidates[in_vocab]], minlength=len(words) + 1)
            ),
        )

    def take(self, word_ids: np.ndarray) -> _SubwordIndex:
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        group_ids, positions = expand_group_indices(counts)
        return _SubwordIndex(
            self.rows[self.offsets[word_ids][group_ids] + positions],
            counts_to_offsets(counts),
        )

    def total(self, table: np.ndarray) -> np.ndarray:
        return sum_groups(table[self.rows], self.offsets)

    def embed(self, table: np.ndarray) -> np.ndarray:
        return np.tanh(self.total(table))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a sorted vocabulary of word and n-gram hashes, and the network weights."""

    vocabulary: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text, the probability that at least one of its top-k windows is toxic."""
        windows = _Windows.of(texts)
        logits = self._logits(windows, _SubwordIndex.of(windows.words, self.vocabulary))
        top_windows = windows.worst(logits)
        return -np.expm1(
            -_compute_hazard(logits[top_windows].astype(np.float64), top_windows)
        )

    @classmethod
    def fit(cls, sample: Sample, seed: int = 0) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        windows = _Windows.of(sample.texts)
        vocabulary = _select_vocabulary(windows, sample.labels)
        subwords = _SubwordIndex.of(windows.words, vocabulary)
        feature_weights = _fit_initial_feature_weights(
            windows, subwords, len(vocabulary), sample.labels, rng
        )
        # Words use the first half of the input dimensions and character n-grams the second.
        embedding_mask = np.repeat(
            np.column_stack([vocabulary & 1 == 1, vocabulary & 1 == 0]),
            _EMBEDDING,
            axis=1,
        )
        init_values = (
            0.01 * rng.standard_normal(embedding_mask.shape)
            + 0.1 * feature_weights[:, None]
        )
        network = init_network_weights(rng, 2 * _EMBEDDING, _HIDDEN)
        embedding = (embedding_mask * init_values).astype(np.float32)
        model = cls(vocabulary, network | {"embedding": embedding})
        network_opt = Adam(network, rate=0.005, decay=0.01)
        embedding_opt = Adam({"embedding": embedding}, rate=0.002)

        scores = subwords.total(feature_weights)[windows.indices].max(axis=0)
        toxic, clean = _filter_noisy_labels(
            np.maximum.reduceat(scores, windows.offsets[:-1]), sample.labels
        )
        for iteration in range(_ALTERNATIONS):
            scores = model._logits(windows, subwords) if iteration else scores
            top_windows = windows.worst(scores)
            hard_negatives = clean[
                np.argsort(-scores[top_windows[clean, 0]], kind="stable")[:_HARD_TEXTS]
            ]
            pools = toxic, toxic, hard_negatives, hard_negatives, clean
            for _ in range(_STEPS):
                text_ids = np.concatenate(
                    [rng.choice(pool, _TEXTS_PER_POOL) for pool in pools]
                )
                gradients = model._gradients(
                    windows, subwords, top_windows[text_ids], sample.labels[text_ids]
                )
                embedding_opt.step(
                    {"embedding": embedding_mask * gradients.pop("embedding")}
                )
                network_opt.step(gradients)
        return model

    def _logits(self, windows: _Windows, subwords: _SubwordIndex) -> np.ndarray:
        inputs = subwords.embed(self.weights["embedding"])
        batches = np.split(
            windows.indices,
            range(_WINDOW_BATCH_SIZE, windows.offsets[-1], _WINDOW_BATCH_SIZE),
            axis=1,
        )
        passes = (
            ForwardPass(
                self.weights, inputs.take(batch, axis=0), windows.present(batch)
            )
            for batch in batches
        )
        return np.concatenate([forward.logits for forward in passes])

    def _gradients(
        self,
        windows: _Windows,
        subwords: _SubwordIndex,
        top_windows: np.ndarray,
        labels: np.ndarray,
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy for a mini-batch of texts, given their ``top_windows``."""
        indices = windows.indices[:, top_windows.ravel()]
        batch_subwords = subwords.take(indices.ravel())
        inputs = batch_subwords.embed(self.weights["embedding"])
        forward = ForwardPass(
            self.weights,
            inputs.reshape(*indices.shape, -1),
            windows.present(indices),
            learning=True,
        )
        logits = forward.logits.reshape(top_windows.shape)
        d_logits = (
            _compute_loss_gradient(_compute_hazard(logits, top_windows), labels)[
                :, None
            ]
            * sigmoid(logits)
            * (top_windows >= 0)
        )
        gradients, d_inputs = forward.gradients(
            d_logits.ravel().astype(logits.dtype) / len(labels)
        )
        d_sums = d_inputs.reshape(inputs.shape) * (1 - inputs**2)
        gradients["embedding"] = np.zeros_like(self.weights["embedding"])
        np.add.at(
            gradients["embedding"],
            batch_subwords.rows,
            np.repeat(d_sums, np.diff(batch_subwords.offsets), axis=0),
        )
        return gradients


def _compute_hazard(logits: np.ndarray, top_windows: np.ndarray) -> np.ndarray:
    """Return, for each text, the negative log probability that none of its top-k windows is toxic."""
    return (np.logaddexp(0, logits) * (top_windows >= 0)).sum(axis=1)


def _compute_loss_gradient(hazard: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the derivative of each text's cross-entropy with respect to its hazard."""
    return np.where(labels == 1, 1 + 1 / np.expm1(-hazard - _LABEL_NOISE_HAZARD), 1)


def _select_vocabulary(windows: _Windows, labels: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of the features to embed.

    A feature is predictive if the log ratio of its rates in toxic and clean texts has a high lower confidence bound.
    Features that share a word with a predictive one are added so that benign words can be learned as exceptions, and
    the most frequent words are added for context. Embedding every rare word would overfit the sample.
    """
    n_words, (text_ids, word_ids) = len(windows.words) + 1, windows.uses
    hashes, feature_word_ids = _extract_features(windows.words)
    features, feature_ids = np.unique(hashes, return_inverse=True)
    n_clean, n_toxic = (
        np.bincount(
            feature_ids,
            np.bincount(word_ids[labels[text_ids] == label], minlength=n_words)[
                feature_word_ids
            ],
        )
        + 0.5
        for label in (0, 1)
    )
    log_ratio = np.log(n_toxic / n_toxic.sum()) - np.log(n_clean / n_clean.sum())
    lower_bound = log_ratio - _STANDARD_ERRORS * np.sqrt(1 / n_toxic + 1 / n_clean)
    predictive_ids = _top_k_indices(
        lower_bound * (lower_bound >= _LEAST_EVIDENCE), _TELLING_FEATURES
    )
    is_related = np.zeros(len(features), bool)
    is_related[
        feature_ids[
            np.isin(
                feature_word_ids, feature_word_ids[np.isin(feature_ids, predictive_ids)]
            )
        ]
    ] = True
    extra_ids = _top_k_indices(
        is_related * (n_clean + n_toxic), _TELLING_FEATURES
    ), _top_k_indices(n_clean * (features & 1), _COMMON_WORDS)
    return features[np.unique(np.concatenate([predictive_ids, *extra_ids]))]


def _fit_initial_feature_weights(
    windows: _Windows,
    subwords: _SubwordIndex,
    n_features: int,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit one weight per feature to initialize the embeddings, using a noisy-OR over each text's words.

    One word is enough to explain a toxic label. Features that merely co-occur with insults, like the other words of a
    heavily duplicated toxic text, get little weight, while those of a rare language get enough to explain its few
    texts. Each step applies 50% word dropout, so an insult that always appears with others also gets weight.
    """
    text_ids, word_ids = windows.uses
    in_vocab_pairs = np.flatnonzero(np.diff(subwords.offsets)[word_ids])
    weights = np.zeros(n_features)
    optimizer = Adam({"blame": weights}, rate=0.1)
    for _ in range(_BLAME_STEPS):
        sampled = in_vocab_pairs[
            np.flatnonzero(rng.integers(2, size=len(in_vocab_pairs), dtype=bool))
        ]
        batch_texts = text_ids[sampled]
        batch_words = word_ids[sampled]
        logits = subwords.total(weights) + _BLAMELESS_LOGIT
        d_hazard = _compute_loss_gradient(
            np.bincount(batch_texts, np.logaddexp(0, logits)[batch_words], len(labels)),
            labels,
        )
        d_logits = np.bincount(
            batch_words, d_hazard[batch_texts], len(logits)
        ) * sigmoid(logits)
        gradient = np.bincount(
            subwords.rows, np.repeat(d_logits, np.diff(subwords.offsets)), n_features
        )
        optimizer.step({"blame": gradient + _BLAME_PENALTY * weights})
    return weights


def _filter_noisy_labels(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the toxic and clean training indices, dropping toxic texts that score like clean ones (at most half)."""
    toxic = np.flatnonzero(labels == 1)
    clean = np.flatnonzero(labels == 0)
    return (
        toxic[
            scores[toxic]
            >= min(np.quantile(scores[clean], 0.9), np.median(scores[toxic]))
        ],
        clean,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 4000,
    max_bytes: int = 6 << 20,
) -> ToxicityModel | BaseRate:
    """Train the model on up to ``max_rows`` untruncated labelled texts totalling at most ``max_bytes``.

    Null labels are ignored. Falls back to a constant score unless the sample contains both classes.
    """
    sample = sample_labelled_texts(documents, labels, label_col, max_rows, max_bytes)
    return ToxicityModel.fit(sample) if sample.has_both_labels else BaseRate.of(sample)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel | BaseRate,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``keep_cols`` (default: all columns) and a ``score`` from 0 to 1 for every row, including duplicates.

    Every window of a text is scored. A null text, or one without words, is scored as one empty window.
    """
    return add_text_columns(
        documents,
        "text",
        lambda texts: [model.score(texts)],
        "score double",
        keep_cols,
        size=2 << 20,
    )
