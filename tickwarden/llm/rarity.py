"""Estimate corpus-wide shingle frequencies with a fixed-size table of hashed counters."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwarden.llm.batches import Batches, slices, aggregate_vector
from tickwarden.llm.text import top_bits

COUNTER_BITS = 20
MAX_FREQUENCY_CLASS = 15


@dataclass(frozen=True)
class ShingleFrequencyClasses:
    """Log-scale frequency class per counter: 0 within the noise floor, plus 1 for each doubling above it.

    Shingles that hash to the same counter share a class. Classes are only used to order shingles, and prefix filtering
    is exact under any ordering, so collisions affect performance but not correctness.
    """

    classes: np.ndarray

    @classmethod
    def count(
        cls,
        documents: DataFrame,
        shingle_fn: Callable[[pa.Array], np.ndarray],
        bits: int = COUNTER_BITS,
    ) -> ShingleFrequencyClasses:
        """Build frequency classes by counting the hashes that ``shingle_fn`` extracts from all documents."""

        def update_counters(counters: np.ndarray, batches: Batches) -> None:
            for batch in slices(batches):
                np.add.at(counters, top_bits(shingle_fn(batch["text"]), bits), 1)

        counts = aggregate_vector(documents.select("text"), update_counters, 1 << bits)
        noise_floor = np.median(counts)
        excess = np.maximum(counts - noise_floor, 0) // (4 * np.sqrt(noise_floor + 1))
        return cls(
            np.minimum(np.frexp(excess)[1], MAX_FREQUENCY_CLASS).astype(np.uint8)
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.classes[
            top_bits(hashes, len(self.classes).bit_length() - 1)
        ].astype(np.uint64)
