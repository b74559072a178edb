"""Prefix scans (running sum, min and max) over ordered groups, in a single window or in parallel slices."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from tickwarden.operators.merging import join_on
from tickwarden.sources.scratch import materialize

Aggregate = Callable[[Column], Column]
Frame = tuple[int, int]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Maps each supported aggregate to a function that merges two partial results. A null partial represents no rows.
_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class Scan:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame that starts at one end of the group."""

    aggregate: Aggregate
    value: Column
    frame: Frame
    backwards: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        return self.aggregate(self.value).over(
            self._window(keys, order_by).rowsBetween(*self.frame)
        )

    def over_slices(self, partial: Column, keys: Sequence[str]) -> Column:
        """Return a slice's carry-in: the aggregate of the preceding slices, or of all slices for an unbounded frame."""
        frame = _UNBOUNDED_FRAME if self.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
        return self.aggregate(partial).over(
            self._window(keys, ["_slice"]).rowsBetween(*frame)
        )

    def completed(self, local_result: Column, carry_in: Column) -> Column:
        return (
            coalesce(carry_in, local_result)
            if self.frame == _UNBOUNDED_FRAME
            else _COMBINERS[self.aggregate](local_result, carry_in)
        )

    def _window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(desc if self.backwards else asc, order_by)
        )


def cumulative(aggregate: Aggregate, value: Column) -> Scan:
    """Build a scan over the current row and all preceding rows."""
    return Scan(aggregate, value, (Window.unboundedPreceding, Window.currentRow))


def over_preceding(aggregate: Aggregate, value: Column) -> Scan:
    """Build a scan over all preceding rows."""
    return Scan(aggregate, value, _PRECEDING_FRAME)


def over_following(aggregate: Aggregate, value: Column) -> Scan:
    """Build a scan over all following rows. It sorts in reverse because shrinking frames are quadratic in Spark."""
    return Scan(aggregate, value, _PRECEDING_FRAME, backwards=True)


def over_group(aggregate: Aggregate, value: Column) -> Scan:
    """Build a scan over the whole group."""
    return Scan(aggregate, value, _UNBOUNDED_FRAME)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    passes: Sequence[Mapping[str, Scan]],
) -> DataFrame:
    """Apply the scans as plain window functions, processing each group in a single task."""
    for scans in passes:
        df = df.withColumns(
            {name: scan.over(keys, order_by) for name, scan in scans.items()}
        )
    return df


def scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    passes: Sequence[Mapping[str, Scan]],
    num_slices: int,
) -> DataFrame:
    """Compute ``scan_groups`` in parallel by scanning range partitions (slices) and merging their partial aggregates."""
    partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    # Range boundaries are sampled, so materialize once to give every read below the same slices.
    df = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    for scans in passes:
        partials = df.groupBy(*slice_keys).agg(
            *[scan.aggregate(scan.value).alias(name) for name, scan in scans.items()]
        )
        carry_ins = partials.select(
            *slice_keys,
            struct(
                *[
                    scan.over_slices(col(name), keys).alias(name)
                    for name, scan in scans.items()
                ]
            ).alias("_rest"),
            count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
        )
        # Only a slice's first and last groups can span slices, so the broadcast has at most two rows per slice.
        split_groups = broadcast(carry_ins.filter("_pieces > 1").drop("_pieces"))
        result_cols = {
            name: scan.completed(scan.over(slice_keys, order_by), col("_rest")[name])
            for name, scan in scans.items()
        }
        df = (
            join_on(df, split_groups, slice_keys, "left")
            .withColumns(result_cols)
            .drop("_rest")
        )
    return df.drop("_slice")
