"""A Brown class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Exchange clustering moves *units* between classes. Each frequent word is its own unit. Rarer words have too little
context to be clustered individually, so they are bucketed into units by suffix. As a result, every bigram in the
corpus is counted and every word, even an unseen one, has a class, while the bigram matrix has a fixed size. Emission
counts are per word, so they grow with the corpus and stay in a Spark table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from tickwarden.llm.batches import (
    Batches,
    Columns,
    add_text_columns,
    to_list_array,
    map_batches,
    slices,
    to_struct_array,
    aggregate_vector,
)
from tickwarden.llm.corpus import store
from tickwarden.llm.text import (
    LOW_BYTE_MASKS,
    TextBatch,
    TokenBatch,
    read_uint64_windows,
    mix64,
    sum_groups,
    top_bits,
)
from tickwarden.llm.word_classes import count_class_bigrams, fit_exchange_clusters

_ENDING_BYTES, _ENDING_BITS = 3, 8
_FIRST_WORD_UNIT = 1 + (1 << _ENDING_BITS)
_SLICE_BYTES, _COUNTED_WORDS = 2 << 20, 1_000_000


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings. The ``own_words`` most frequent words are clustered individually.

    For all other words, ``discount`` is subtracted from the count and reserved for unseen words in the same suffix
    unit. Counts for the ``shipped_words`` most frequent words are serialized with the tasks and the rest are looked
    up with a join. That cutoff never affects scores.
    """

    classes: int = 64
    own_words: int = 1791
    sweeps: int = 6
    discount: float = 0.75
    shipped_words: int = 1 << 17


@dataclass(frozen=True)
class _Lexicon:
    """The top ``words`` by descending count. Unit 0 is the text boundary, followed by suffix units, then word units."""

    words: pa.Array
    counts: np.ndarray
    own_words: int

    @property
    def units(self) -> int:
        return _FIRST_WORD_UNIT + self.own_words

    def read(self, texts: pa.Array) -> tuple[TokenBatch, np.ndarray, np.ndarray]:
        """Tokenize the texts and return the tokens, their ranks (-1 if not in the lexicon) and their units."""
        tokens = TextBatch.of(texts).lower().split()
        words, word_indices = tokens.distinct()
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        units = np.where(
            (ranks >= 0) & (ranks < self.own_words),
            _FIRST_WORD_UNIT + ranks,
            _suffix_units(words),
        )
        return tokens, ranks[word_indices], units[word_indices]


def _suffix_units(words: pa.Array) -> np.ndarray:
    texts = TextBatch.of(words)
    sizes = np.minimum(np.diff(texts.offsets), _ENDING_BYTES)
    return 1 + top_bits(
        mix64(
            read_uint64_windows(texts.data)[texts.offsets[1:] - sizes]
            & LOW_BYTE_MASKS[sizes]
        ),
        _ENDING_BITS,
    )


def _bigrams(units: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return bigrams as (previous, current) arrays. Each text ends with a boundary token that also starts the next."""
    padded = np.insert(units, offsets, 0)
    return padded[:-1], padded[1:]


@dataclass(frozen=True)
class _ModelTables:
    """The model parameters whose size is bounded regardless of corpus size.

    ``steps`` holds the log10 class transition probabilities, minus the log10 total weight of the target class. A
    word's emission weight is its count or, if it is out of vocabulary, the ``unseen`` weight for its suffix.
    """

    lexicon: _Lexicon
    classes: np.ndarray
    steps: np.ndarray
    unseen: np.ndarray
    ends: int
    discount: float

    def partial_scores(self, texts: pa.Array) -> Columns:
        """Return per-text partial sums from the in-memory tables, plus the ``rare`` words that need a count lookup."""
        tokens, ranks, units = self.lexicon.read(texts)
        previous, current = _bigrams(self.classes[units], tokens.offsets)
        transition_scores = sum_groups(
            self.steps[previous, current], tokens.offsets + np.arange(len(texts) + 1)
        )
        counts = self.lexicon.counts
        weights = counts - self.discount * (
            np.arange(len(counts)) >= self.lexicon.own_words
        )
        log_counts, log_weights = (
            sum_groups(np.append(np.log10(table), 0)[ranks], tokens.offsets)
            for table in (counts + 1, weights)
        )
        rare_indices = np.flatnonzero(ranks < 0)
        rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
        return (
            tokens.counts + 1,
            tokens.counts - np.diff(rare_offsets) + (self.ends > 0),
            log_counts + np.log10(self.ends + 1),
            transition_scores + log_weights,
            to_list_array(
                rare_offsets,
                to_struct_array(
                    word=tokens.strings(rare_indices), unit=units[rare_indices]
                ),
            ),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` holds each training ``word``, its ``count`` and its suffix ``unit``.

    ``tokens`` and ``types`` are the total and distinct training token counts, including the end-of-text token.
    """

    vocabulary: DataFrame
    tables: _ModelTables
    tokens: int
    types: int

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its ``count`` and ``word_class``."""
        lexicon = self.tables.lexicon
        classes = self.tables.classes
        counts_df = self.vocabulary.select("word", "count")
        return add_text_columns(
            counts_df,
            "word",
            lambda words: [classes[lexicon.read(words)[2]]],
            "word_class int",
        )


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate word counts within each task, using a bounded buffer, to reduce shuffle volume."""

    def merge_counts(partial_counts: list[pa.Array]) -> Columns:
        combined = pa.concat_arrays(partial_counts)
        words = combined.field("values").dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), combined.field("counts").to_numpy()
        ).astype(np.int64)
        return words.dictionary, _suffix_units(words.dictionary), counts

    buffer = []
    for batch in slices(batches, size=_SLICE_BYTES):
        buffer.append(
            TextBatch.of(batch["text"]).lower().split().strings().value_counts()
        )
        if sum(map(len, buffer)) >= _COUNTED_WORDS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def train_class_model(
    documents: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Train a model by counting the words and bigrams in all texts and clustering the words.

    Text is split on ASCII whitespace and only A-Z is lowercased. Duplicate rows are counted, and a null or empty text
    contributes only an end-of-text token. Frequency ties are broken by byte order. Empty input gives a uniform model.
    """
    texts_df = documents.select(col("text").cast("string"))
    partial_counts_df = map_batches(
        texts_df, _count_words, "word string, unit int, count long"
    )
    vocabulary_df = store(
        partial_counts_df.groupBy("word", "unit").agg(F.sum("count").alias("count"))
    )
    count_exponent = floor(log2("count")).alias("octave")
    histogram = vocabulary_df.groupBy("unit", count_exponent).count().toArrow()
    units, exponents, bin_counts = (column.to_numpy() for column in histogram.columns)
    candidates_df = vocabulary_df.filter(
        count_exponent
        >= _min_count_exponent(np.bincount(exponents, bin_counts, 1), settings)
    )
    ranked_df = candidates_df.orderBy(desc("count"), "word")
    top_words = ranked_df.limit(
        max(settings.shipped_words, settings.own_words)
    ).toArrow()
    n_word_units = min(settings.own_words, len(top_words))
    lexicon = _Lexicon(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy(), n_word_units
    )

    def count_bigrams(counts: np.ndarray, batches: Batches) -> None:
        for batch in slices(batches, size=_SLICE_BYTES):
            tokens, _, units = lexicon.read(batch["text"])
            previous, current = _bigrams(units, tokens.offsets)
            np.add.at(counts, previous * lexicon.units + current, 1.0)

    bigrams = aggregate_vector(
        texts_df, count_bigrams, lexicon.units**2, np.float64
    ).reshape(lexicon.units, -1)
    type_counts = np.bincount(units, bin_counts, _FIRST_WORD_UNIT)
    pooled_types = type_counts - np.bincount(
        top_words["unit"][:n_word_units].to_numpy(), minlength=_FIRST_WORD_UNIT
    )
    tables = _estimate_tables(lexicon, bigrams, pooled_types, settings)
    return ClassModel(
        vocabulary_df,
        tables,
        int(bigrams.sum()),
        int(type_counts.sum()) + (tables.ends > 0),
    )


def _min_count_exponent(
    words_per_exponent: np.ndarray, settings: ClassModelSettings
) -> int:
    """Return the minimum log2 count of words worth ranking, to filter out the long tail before the ranking task."""
    words_at_or_above = np.cumsum(words_per_exponent[::-1])[::-1]
    return int(
        min(
            np.sum(words_at_or_above > settings.shipped_words),
            np.sum(words_at_or_above >= settings.own_words) - 1,
        )
    )


def _estimate_tables(
    lexicon: _Lexicon,
    bigrams: np.ndarray,
    pooled_types: np.ndarray,
    settings: ClassModelSettings,
) -> _ModelTables:
    """Cluster the units and estimate class transitions, with Witten-Bell-style smoothing toward the class priors."""
    classes = fit_exchange_clusters(bigrams, settings.classes, settings.sweeps)
    class_bigrams = count_class_bigrams(bigrams, classes, settings.classes)
    # Add a pseudocount to each suffix unit so that an unseen word has nonzero probability whatever its suffix.
    unit_weights = bigrams.sum(axis=0) + (np.arange(lexicon.units) < _FIRST_WORD_UNIT)
    class_weights = np.bincount(classes, unit_weights, settings.classes)
    smoothing = np.count_nonzero(class_bigrams, axis=1, keepdims=True) + 1
    transitions = (class_bigrams + smoothing * class_weights / class_weights.sum()) / (
        class_bigrams.sum(axis=1, keepdims=True) + smoothing
    )
    emission_totals = np.append(1, np.maximum(class_weights[1:], 1))
    transition_scores = np.log10(
        np.where(class_weights > 0, transitions, 1) / emission_totals
    )
    unseen_weights = 1 + settings.discount * pooled_types
    return _ModelTables(
        lexicon,
        classes,
        transition_scores,
        unseen_weights,
        int(bigrams[:, 0].sum()),
        settings.discount,
    )


def score_with_class_model(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, the log10 probability ``score`` and ``perplexity`` for every row, including duplicates.

    ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` counts those seen in training.
    ``base_score`` is the log10 probability under an add-one-smoothed unigram baseline. A null or empty text is scored
    as a single end-of-text token, null ids are preserved, and other columns are ignored.
    """
    tables = model.tables
    schema = "n_tokens long, known long, log_counts double, partial double, rare array<struct<word: string, unit: int>>"
    partial_scores_df = add_text_columns(
        documents, "text", tables.partial_scores, schema, ["doc_id"], _SLICE_BYTES
    )
    indexed_df = store(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )

    rare_counts_df = indexed_df.select("row", inline("rare")).join(
        model.vocabulary.select("word", "count"), "word", "left"
    )
    weight = coalesce(col("count") - tables.discount, lit(tables.unseen)[col("unit")])
    rare_scores_df = rare_counts_df.groupBy("row").agg(
        count("count").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        F.sum(log10(weight)).alias("rare_partial"),
    )
    sum_columns = ("known", "log_counts", "partial")
    n_known, log_counts, score = (
        col(name) + zeroifnull(f"rare_{name}") for name in sum_columns
    )
    return indexed_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (
            log_counts
            - col("n_tokens") * float(np.log10(model.tokens + model.types + 1))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
