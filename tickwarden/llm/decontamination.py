"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by corpus frequency. A matching document must
contain all of them, so a prefix of length one is enough: the rarest shingle. Documents emit only the shingles that
pass a Bloom filter of those prefixes, each with a few words of context. Spark joins the two sides, discards candidate
pairs where the window would not fit at that position, and verifies the rest with an exact word comparison.

The corpus is scanned twice and never shuffled. The benchmark is a regular join input, so it can be any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from tickwarden.llm.batches import (
    Batches,
    Columns,
    add_text_columns,
    to_list_array,
    to_struct_array,
    aggregate_vector,
)
from tickwarden.llm.corpus import KEY_COLUMNS, join_by_key, select_with_key, store
from tickwarden.llm.rarity import ShingleFrequencyClasses
from tickwarden.llm.text import (
    WHITESPACE_AND_PUNCTUATION,
    TextBatch,
    TokenBatch,
    expand_group_indices,
    mix64,
    counts_to_offsets,
    top_bits,
)

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_SHINGLE_WORDS = 3
_FILTER_BITS_PER_PREFIX = 256
_MOST_FILTER_BYTES = 1 << 26


@dataclass(frozen=True)
class _PrefixBloomFilter:
    """A Bloom filter with two hash functions. Exceeding its capacity adds false positives, never false negatives."""

    bits: np.ndarray

    def add(self, shingles: np.ndarray) -> None:
        for hashes in (shingles, mix64(shingles)):
            np.bitwise_or.at(self.bits, *self._places(hashes))

    def passing(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles that may be a prefix."""
        candidates = np.flatnonzero(self._has(shingles))
        return candidates[self._has(mix64(shingles[candidates])) > 0]

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._places(hashes)
        return self.bits[byte_indices] & masks

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return top_bits(hashes, len(self.bits).bit_length() - 1), 1 << (
            hashes.astype(np.uint8) & 7
        )


def _tokenize(texts: pa.Array) -> TokenBatch:
    return TextBatch.of(texts).lower().split(WHITESPACE_AND_PUNCTUATION)


def _word_lists(words: TokenBatch, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    row_indices, positions = expand_group_indices(sizes)
    return to_list_array(
        counts_to_offsets(sizes), words.strings(starts[row_indices] + positions)
    )


def _item_windows(
    benchmark: DataFrame,
    frequency_classes: ShingleFrequencyClasses,
    window: int,
    width: int,
) -> DataFrame:
    """Return the ``words`` of each item's sliding windows, with each window's rarest ``shingle`` and its ``offset``."""

    def extract_windows(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        window_counts = np.minimum(
            words.counts, np.maximum(words.counts - window + 1, 1)
        )
        item_indices, positions = expand_group_indices(window_counts)
        starts = words.offsets[item_indices] + positions
        sizes = np.minimum(words.counts[item_indices], window)
        shingles = words.ngrams(width)
        ranks = frequency_classes.of(shingles) << 60 | shingles >> 4
        candidate_offsets = np.minimum(
            np.arange(window - width + 1), np.maximum(sizes - width, 0)[:, None]
        )
        offsets = ranks[starts[:, None] + candidate_offsets].argmin(axis=1)
        rarest_shingles = shingles[starts + offsets].view(np.int64)
        windows = to_struct_array(
            words=_word_lists(words, starts, sizes),
            shingle=rarest_shingles,
            offset=offsets,
        )
        return [to_list_array(counts_to_offsets(window_counts), windows)]

    schema = "windows array<struct<words: array<string>, shingle: long, offset: int>>"
    return (
        add_text_columns(benchmark, "text", extract_windows, schema, ["item_id"])
        .select("item_id", inline("windows"))
        .distinct()
    )


def _build_prefix_filter(windows_df: DataFrame, n_windows: int) -> _PrefixBloomFilter:
    def add_prefixes(bits: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            _PrefixBloomFilter(bits).add(batch["shingle"].to_numpy().view(np.uint64))

    n_bytes = min(
        1 << ((n_windows + 1) * _FILTER_BITS_PER_PREFIX // 8).bit_length(),
        _MOST_FILTER_BYTES,
    )
    return _PrefixBloomFilter(
        aggregate_vector(
            windows_df.select("shingle"), add_prefixes, n_bytes, np.uint8, np.bitwise_or
        )
    )


def _with_probes(
    texts_df: DataFrame,
    prefix_filter: _PrefixBloomFilter,
    radius_by_width: dict[int, int],
) -> DataFrame:
    """Add each text's ``probes``: a ``shingle``, its ``position``, and a ``context`` starting ``lead`` words earlier.

    ``radius_by_width`` maps each shingle width to the maximum number of words a window can extend on either side.
    """

    def build_probes(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        candidates = [np.zeros((4, 0), np.int64)]
        for width, radius in radius_by_width.items():
            shingles = words.ngrams(width)
            indices = prefix_filter.passing(shingles)
            indices = indices[words.room[indices] >= width]
            lead = np.minimum(indices - words.offsets[words.owners[indices]], radius)
            candidates.append(
                [
                    indices,
                    shingles[indices].view(np.int64),
                    lead,
                    lead + np.minimum(words.room[indices], width + radius),
                ]
            )
        merged = np.hstack(candidates)
        indices, shingle, lead, size = merged[:, np.argsort(merged[0], kind="stable")]
        position = indices - words.offsets[words.owners[indices]]
        context = _word_lists(words, indices - lead, size)
        probes = to_struct_array(
            shingle=shingle, position=position, lead=lead, context=context
        )
        return words.counts, to_list_array(
            np.searchsorted(indices, words.offsets), probes
        )

    probes_type = (
        "array<struct<shingle: long, position: int, lead: int, context: array<string>>>"
    )
    return add_text_columns(
        texts_df,
        "text",
        build_probes,
        f"n_words long, probes {probes_type}",
        [*KEY_COLUMNS, "doc_id"],
    )


def _find_window_matches(probes_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the ``words`` and ``start`` position of each benchmark window found in a document."""
    distinct_windows_df = windows_df.select("words", "shingle", "offset").distinct()
    candidates_df = probes_df.select(*KEY_COLUMNS, inline("probes")).join(
        distinct_windows_df, "shingle"
    )
    context_offset = col("lead") - col("offset")
    in_bounds = (context_offset >= 0) & (
        context_offset + F.size("words") <= F.size("context")
    )
    is_match = when(
        in_bounds,
        F.slice("context", context_offset + 1, F.size("words")) == col("words"),
    )
    return candidates_df.filter(is_match).select(
        *KEY_COLUMNS, "words", (col("position") - col("offset")).alias("start")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge a sorted array of distinct word positions into maximal contiguous ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    texts_df = select_with_key(documents)
    width = min(_SHINGLE_WORDS, window)
    frequency_classes = ShingleFrequencyClasses.count(
        texts_df, lambda column: _tokenize(column).ngrams(width)
    )
    windows_df = store(_item_windows(benchmark, frequency_classes, window, width))
    counts_by_size = dict(windows_df.groupBy(F.size("words")).count().collect())
    radius_by_width = {
        min(size, width): size - min(size, width) for size in sorted(counts_by_size)
    }
    probes_df = store(
        _with_probes(
            texts_df,
            _build_prefix_filter(windows_df, sum(counts_by_size.values())),
            radius_by_width,
        )
    )

    matches_df = store(_find_window_matches(probes_df, windows_df))
    hit_position = explode(sequence("start", col("start") + F.size("words") - 1)).alias(
        "place"
    )
    hits_df = (
        matches_df.select(*KEY_COLUMNS, hit_position)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_set("place")).alias("places"))
    )
    item_matches_df = (
        matches_df.select(*KEY_COLUMNS, "words")
        .distinct()
        .join(windows_df.select("words", "item_id"), "words")
    )
    item_ids_df = item_matches_df.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    positions, item_ids = (coalesce(name, array()) for name in ("places", "item_ids"))
    n_hit = F.size(positions).cast("long")
    return probes_df.join(
        store(hits_df.join(item_ids_df, KEY_COLUMNS)), KEY_COLUMNS, "left"
    ).select(
        *KEY_COLUMNS,
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_spans(positions).alias("spans"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Report word overlap with ``benchmark`` (``item_id``, ``text``) for every row, including duplicates.

    Text is split on non-alphanumeric ASCII characters and only A-Z is lowercased. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of
    words covered by a matching window), their ``spans``, the sorted ``item_ids``, and ``contaminated`` (whether at
    least ``min_percent`` percent of the words match).

    A null or empty text has no words or windows. Items with a null id can match but are not listed, duplicate item
    ids are listed once, and other columns are ignored.
    """
    return _compute_contamination(documents, benchmark, window, min_percent).drop(
        *KEY_COLUMNS
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Filter out contaminated rows, leaving all columns unchanged."""
    contaminated_df = (
        _compute_contamination(documents, benchmark, window, min_percent)
        .filter("contaminated")
        .select(*KEY_COLUMNS)
    )
    return join_by_key(documents, store(contaminated_df.distinct()), "left_anti")
