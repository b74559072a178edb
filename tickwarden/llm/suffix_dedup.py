"""Exact substring deduplication of a corpus using bucket-pointer refinement of its suffixes.

Follows Schürmann and Stoye (2007), with the sort depth capped at ``length``: two suffixes that still share a bucket
after ``length`` bytes are duplicates. A *window* is a suffix truncated to that length.

1. Bucket each window by its minimizer, the q-gram with the smallest hash, so equal windows share a bucket. Adjacent
   windows usually share a minimizer too and are shuffled as one *segment*: a row per 170 bytes instead of per byte.
2. Deduplicate identical segments, since refinement cannot separate them, and skip singleton buckets. Only the
   remaining segments are joined back to their text.
3. Refine those buckets within tasks by sorting on the bucket pointers at later offsets. Each level uses the pointers
   updated by the previous one.
4. Split skewed buckets that are too large for a task, such as those of a widely quoted passage, by repeating the
   process with a longer q-gram. This terminates because at the full length a bucket holds only identical windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    first,
    lit,
    struct,
)

from tickwarden.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    slices,
    to_struct_array,
    rebatch_by_key,
)
from tickwarden.llm.corpus import KEY_COLUMNS, select_with_key, store
from tickwarden.llm.text import (
    LOW_BYTE_MASKS,
    TextBatch,
    read_uint64_windows,
    expand_group_indices,
    mark_duplicates,
    mix64,
    sum_groups,
)

MIN_REPEAT_BYTES = 400
MAX_BUCKET_SEGMENTS = 1024

_FIRST_GRAM_BYTES = 64
_BLOCK_BITS = 15
_REFINE_BATCH_BYTES = 1 << 16

# Identifies a chunk of a document: ``base`` is the offset of its ``bytes`` within the text.
_CHUNK_KEY = [*KEY_COLUMNS, "base"]
_KEY_SCHEMA = "id_hash long, text_hash long"


def refine_suffix_buckets(
    pointers: np.ndarray, candidates: np.ndarray, depth: int, length: int
) -> np.ndarray:
    """Return the candidate suffixes that still share a bucket at ``length`` bytes, given ``pointers`` at ``depth``.

    A suffix's next bytes are the prefix of a later suffix, so comparing that suffix's pointer compares them all.
    """
    if depth >= length or not len(candidates):
        return candidates
    offset = min(depth, length - depth)
    candidates = _split_buckets(
        pointers,
        candidates,
        pointers[candidates] * len(pointers) + pointers[candidates + offset],
    )
    return refine_suffix_buckets(pointers, candidates, depth + offset, length)


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Bucket ``suffixes`` by ``keys``, update ``pointers`` in place and return those in non-singleton buckets."""
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    bucket_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    pointers[suffixes] = np.repeat(
        suffixes[bucket_starts], np.diff(bucket_starts, append=len(keys))
    )
    return suffixes[mark_duplicates(keys)]


def find_repeated_windows(texts: TextBatch, length: int) -> np.ndarray:
    """Return a mask of the positions whose ``length``-byte window fits within its text and also occurs elsewhere."""
    remaining = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(
        len(texts.data)
    )
    depth = min(8, length)
    pointers = np.arange(len(texts.data) + length)
    suffixes = np.flatnonzero(remaining >= depth)
    candidates = _split_buckets(
        pointers,
        suffixes,
        read_uint64_windows(texts.data)[suffixes] & LOW_BYTE_MASKS[depth],
    )
    candidates = refine_suffix_buckets(pointers, candidates, depth, length)
    full_windows = candidates[remaining[candidates] >= length]
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[full_windows[mark_duplicates(pointers[full_windows])]] = True
    return is_repeated


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    depth = min(8, ngram_size)
    hashes = read_uint64_windows(data)[: len(data) - depth + 1] & LOW_BYTE_MASKS[depth]
    while depth < ngram_size:
        offset = min(depth, ngram_size - depth)
        hashes = mix64(hashes[:-offset]) + hashes[offset:]
        depth = depth + offset
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the first on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _build_block_segments(
    texts: TextBatch, block_start: int, ngram_size: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, size, bucket and fingerprint of the segments whose windows start in one block."""
    hashes = _hash_ngrams(
        texts.data[block_start : block_start + (1 << _BLOCK_BITS) + length - 1],
        ngram_size,
    )
    minimizers = _sliding_argmin(hashes, length - ngram_size + 1)
    text_bounds = (
        np.concatenate([texts.offsets, texts.offsets - length + 1]) - block_start
    )
    splits = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
        text_bounds.clip(0, len(minimizers)),
    )
    text_ids = np.searchsorted(texts.offsets, block_start + splits[:-1], "right") - 1
    in_bounds = block_start + splits[:-1] + length <= texts.offsets[text_ids + 1]
    text_ids = text_ids[in_bounds]
    starts = splits[:-1][in_bounds]
    sizes = np.diff(splits)[in_bounds] + length - 1
    ngram_offsets = np.arange(0, 2 * length, ngram_size)
    ngram_hashes = hashes[
        starts[:, None] + np.minimum(ngram_offsets, sizes[:, None] - ngram_size)
    ]
    fingerprints = mix64(ngram_hashes ^ mix64(ngram_offsets)).sum(axis=1) + mix64(sizes)
    return (
        text_ids,
        block_start + starts - texts.offsets[text_ids],
        sizes,
        hashes[minimizers[starts]],
        fingerprints,
    )


def _build_segments(chunks: DataFrame, ngram_size: int, length: int) -> DataFrame:
    """Group the windows of each chunk into segments and assign their initial buckets."""

    def segment_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "bytes"):
            texts = TextBatch.of(batch["bytes"])
            block_starts = range(0, len(texts.data) - length + 1, 1 << _BLOCK_BITS)
            for i in range(0, len(block_starts), 16):
                blocks = [
                    _build_block_segments(texts, start, ngram_size, length)
                    for start in block_starts[i : i + 16]
                ]
                text_ids, starts, sizes, buckets, fingerprints = map(
                    np.concatenate, zip(*blocks)
                )
                keys = (batch[name].take(text_ids) for name in _CHUNK_KEY)
                yield *keys, starts, sizes, buckets.view(np.int64), fingerprints.view(
                    np.int64
                )

    return map_batches(
        chunks,
        segment_batches,
        f"{_KEY_SCHEMA}, base int, start int, size int, bucket long, print long",
    )


def _with_segment_bytes(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its chunk and return the segments as new chunks."""

    def extract_bytes(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "bytes"):
            texts, spans = TextBatch.of(batch["bytes"]), batch["wanted"].flatten()
            text_ids, _ = expand_group_indices(
                batch["wanted"].value_lengths().to_numpy()
            )
            starts, sizes = (
                spans.field("start").to_numpy(),
                spans.field("size").to_pylist(),
            )
            parts = [
                texts.data[pos : pos + size]
                for pos, size in zip((texts.offsets[text_ids] + starts).tolist(), sizes)
            ]
            keys = (batch[name].take(text_ids) for name in KEY_COLUMNS)
            bases = batch["base"].to_numpy()[text_ids] + starts
            yield *keys, bases, parts, spans.field("bucket"), spans.field("is_crowded")

    segment = struct("start", "size", "bucket", "is_crowded")
    by_chunk = segments.groupBy(*_CHUNK_KEY).agg(collect_list(segment).alias("wanted"))
    # Duplicate rows can produce chunks with the same start but different ends. The maximum contains all the others.
    agg_exprs = F.max("bytes").alias("bytes"), first("wanted").alias("wanted")
    schema = f"{_KEY_SCHEMA}, base int, bytes binary, bucket long, is_crowded boolean"
    return map_batches(
        chunks.join(by_chunk, _CHUNK_KEY).groupBy(*_CHUNK_KEY).agg(*agg_exprs),
        extract_bytes,
        schema,
    )


def _find_repeats_in_buckets(segments: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges covered by repeated windows within each bucket."""

    def refine_buckets(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(
            slices(batches, "bytes", _REFINE_BATCH_BYTES), "bucket"
        ):
            texts = TextBatch.of(batch["bytes"])
            runs = texts.runs(find_repeated_windows(texts, length))
            shifts = (batch["base"].to_numpy() - texts.offsets[:-1])[runs.owners]
            keys = (batch[name].take(runs.owners) for name in KEY_COLUMNS)
            yield *keys, runs.starts + shifts, runs.ends + shifts + length - 1

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        partitioned, refine_buckets, f"{_KEY_SCHEMA}, start int, end int"
    )


def _find_repeated_ranges(
    chunks: DataFrame, length: int, max_bucket_segments: int
) -> Iterator[DataFrame]:
    for ngram_size in sorted(
        {min(_FIRST_GRAM_BYTES, (length + 1) // 2), length - length // 12, length}
    ):
        segments = store(_build_segments(chunks, ngram_size, length))
        representative = F.min(struct(*_CHUNK_KEY, "start", "size")).alias("one")
        variants = store(
            segments.groupBy("bucket", "print").agg(
                count("*").alias("copies"), representative
            )
        )
        start = col("base") + col("start")
        duplicates = segments.join(
            variants.filter("copies > 1"), ["bucket", "print"], "left_semi"
        )
        yield store(
            duplicates.select(
                *KEY_COLUMNS, start.alias("start"), (start + col("size")).alias("end")
            )
        )

        bucket_stats = variants.groupBy("bucket").agg(
            count("*").alias("variants"), F.min("copies").alias("fewest")
        )
        unresolved = store(bucket_stats.filter("variants > 1 AND fewest = 1"))
        if unresolved.isEmpty():
            return
        is_oversized = (col("variants") > max_bucket_segments).alias("is_crowded")
        candidates = store(
            _with_segment_bytes(
                variants.join(unresolved, "bucket").select(
                    "one.*", "bucket", is_oversized
                ),
                chunks,
            )
        )
        yield store(
            _find_repeats_in_buckets(candidates.filter("NOT is_crowded"), length)
        )
        chunks = candidates.filter("is_crowded").select(*_CHUNK_KEY, "bytes")
        if chunks.isEmpty():
            return


def _remove_ranges(batches: Batches) -> Iterator[Columns]:
    for batch in slices(batches, "bytes"):
        texts, ranges = TextBatch.of(batch["bytes"]), batch["ranges"].flatten()
        shifts = np.repeat(
            texts.offsets[:-1], batch["ranges"].value_lengths().fill_null(0).to_numpy()
        )
        is_removed = np.zeros(len(texts.data), bool)
        for start, end in zip(
            *(
                (ranges.field(name).to_numpy() + shifts).tolist()
                for name in ("start", "end")
            )
        ):
            is_removed[start:end] = True
        runs = texts.runs(is_removed)
        text_starts = texts.offsets[runs.owners]
        spans = to_list_array(
            runs.offsets,
            to_struct_array(
                start=runs.starts - text_starts, end=runs.ends - text_starts
            ),
        )
        n_removed, retained_bytes = (
            sum_groups(runs.lengths, runs.offsets),
            texts.codes[~is_removed].tobytes(),
        )
        offsets = texts.offsets - np.append(0, np.cumsum(n_removed))
        deduplicated = pa.array(
            [retained_bytes[start:end] for start, end in pairwise(offsets.tolist())],
            pa.binary(),
        )
        yield batch["doc_id"], np.diff(texts.offsets), n_removed, spans, deduplicated


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``length`` bytes that occurs more than once in the corpus.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as UTF-8 byte offsets,
    and the remaining bytes in ``kept``, which may split a multi-byte character. All occurrences are removed, including
    those that overlap or are in the same text, but matches never cross documents. Duplicate rows match each other.
    Null and empty texts have zero bytes, a null id is treated like any other id, and other columns are ignored.

    ``max_bucket_segments`` caps the size of a bucket refined in one task. It affects the plan, never the result.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = select_with_key(documents).select(
        *KEY_COLUMNS, "doc_id", col("text").cast("binary").alias("bytes")
    )
    initial_chunks = texts.select(*KEY_COLUMNS, lit(0).alias("base"), "bytes")
    ranges = reduce(
        DataFrame.union,
        _find_repeated_ranges(initial_chunks, length, max_bucket_segments),
    )
    by_text = store(
        ranges.groupBy(*KEY_COLUMNS).agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
    )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(by_text, KEY_COLUMNS, "left").drop(*KEY_COLUMNS),
        _remove_ranges,
        schema,
    )
