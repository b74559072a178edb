"""Helpers for running numpy code on Spark's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark sizes batches by row count. Intermediate arrays are many times larger than the text, so also split by bytes.
SLICE_BYTES = 1 << 19
_VECTOR_PART_BYTES = 1 << 14

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def slices(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes in ``column``. An oversized row is yielded alone, intact."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        end_offsets,
                        size + (end_offsets[start - 1] if start else 0),
                        "right",
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans multiple batches. Input batches must be non-empty and sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def add_text_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the text in ``column``, without a shuffle.

    ``keep`` lists the input columns to pass through (default: all). New columns replace those of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    unused = [name for name in df.columns if name != column and name not in passthrough]
    source = df.drop(*unused).withColumn(column, col(column).cast("string"))

    def append_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, size):
            columns = [
                *(batch[name] for name in passthrough),
                *_cast_to_schema(func(batch[column]), arrow_schema),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*passthrough, *arrow_schema.names]
            )

    return source.mapInArrow(
        append_columns,
        StructType([*(source.schema[name] for name in passthrough), *added_schema]),
    )


def aggregate_vector(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    size: int,
    dtype: type = np.int64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate each partition into a zero-initialized vector with ``accumulate``, then reduce with ``combine``.

    Vectors are reduced in chunks on the executors, so the driver receives ``size`` values regardless of input size.
    """
    chunk_size = _VECTOR_PART_BYTES // np.dtype(dtype).itemsize
    schema = "first long, part binary"

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        vector = np.zeros(size, dtype)
        accumulate(vector, batches)
        nonzero_chunk_offsets = [
            offset
            for offset in range(0, size, chunk_size)
            if vector[offset : offset + chunk_size].any()
        ]
        for offsets in np.array_split(
            np.array(nonzero_chunk_offsets, np.int64),
            1 + len(nonzero_chunk_offsets) // 256,
        ):
            yield offsets, [
                vector[offset : offset + chunk_size].tobytes() for offset in offsets
            ]

    def combine_chunks(batches: Batches) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in slices(batches, "part"):
            for offset, chunk in zip(
                batch["first"].to_pylist(), batch["part"].to_pylist()
            ):
                totals[offset] = combine(
                    totals.get(offset, 0), np.frombuffer(chunk, dtype)
                )
        yield list(totals), [total.tobytes() for total in totals.values()]

    chunks = map_batches(df, aggregate_partition, schema).repartition("first")
    total = np.zeros(size, dtype)
    for offset, chunk in map_batches(chunks, combine_chunks, schema).collect():
        total[offset : offset + chunk_size] = np.frombuffer(chunk, dtype)
    return total


def _cast_to_schema(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
