"""Vectorized tokenization and hashing of Arrow batches, without creating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of size ``2 ** bits``."""
    return (hashes >> (64 - bits)).view(np.int64)


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def sum_groups(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each group of ``values`` delimited by ``offsets``. Empty groups sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def mark_duplicates(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


@dataclass(frozen=True)
class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary ``column``, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
        return TextBatch(self.data.lower(), self.offsets)

    def is_any(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(code in byte_values for code in range(256))), bool
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def split(self, separators: bytes = WHITESPACE) -> TokenBatch:
        """Split each text on ``separators``, dropping empty tokens."""
        return self.runs(~self.is_any(separators))

    def runs(self, mask: np.ndarray) -> TokenBatch:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues[:-1])
        ends = np.flatnonzero(mask & ~continues[1:]) + 1
        return TokenBatch(
            self.data, starts, ends, np.searchsorted(starts, self.offsets)
        )

    def characters(self) -> TokenBatch:
        """Split each text into Unicode code points."""
        bounds = np.append(np.flatnonzero(self.codes & 0xC0 != 0x80), len(self.data))
        return _CharacterTokens(
            self.data,
            bounds[:-1],
            bounds[1:],
            np.searchsorted(bounds[:-1], self.offsets),
        )


@dataclass(frozen=True)
class TokenBatch:
    """The tokens of a batch of texts as byte ranges. The tokens of text ``i`` start at index ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each token, stable across batches."""
        windows = read_uint64_windows(self.data)
        lengths = self.lengths
        hashes = mix64(
            windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_tokens = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_tokens] - 1) // 8
        token_ids, block_ids = expand_group_indices(n_extra_blocks)
        token_ids = long_tokens[token_ids]
        offsets = 8 * (block_ids + 1)
        blocks = (
            windows[self.starts[token_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[token_ids] - offsets, 8)]
        )
        hashes[long_tokens] += sum_groups(
            mix64(blocks ^ mix64(offsets)), counts_to_offsets(n_extra_blocks)
        )
        return mix64(hashes)

    def ngrams(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each token, truncating it at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, ngram_size):
            ngram_hashes[:-step] = np.where(
                self.room[:-step] > step,
                ngram_hashes[:-step] * _FIRST_FACTOR + self.hashes[step:],
                ngram_hashes[:-step],
            )
        return ngram_hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the tokens at ``indices`` (default: all) as an Arrow string array."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        ).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            2 * len(self), pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return with_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct values and each token's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class _CharacterTokens(TokenBatch):
    @cached_property
    def hashes(self) -> np.ndarray:
        """A cheaper hash for code points, which are at most four bytes long and usually just one."""
        values = np.frombuffer(self.data, np.uint8)[self.starts].astype(np.uint64)
        multibyte = np.flatnonzero(values >= 0x80)
        starts = self.starts[multibyte]
        values[multibyte] = (
            read_uint64_windows(self.data)[starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends[multibyte] - starts, 8)]
        )
        return (values + 1) * _GOLDEN
