"""Time-range aggregation and sessionization using one sorted pass over each group instead of a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickwarden.functions.clock import MICROS_PER_SECOND, bucket_start
from tickwarden.operators.scans import over_preceding, cumulative
from tickwarden.operators.skew import SkewAwareGroups

# At equal timestamps, amounts are added before the sum is read and removed after, so both range bounds are inclusive.
_ENTER, _ASK, _LEAVE = -1, 0, 1


def filter_valid_times(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Keep the events whose ``time_col`` was parsed successfully.

    Spark would push a plain filter below the timestamp parsing and parse every row twice. The ``explode`` blocks
    that predicate pushdown.
    """
    return events.withColumn(time_col, explode(array(time_col))).filter(
        col(time_col).isNotNull()
    )


def explode_time_buckets(events: DataFrame, widths_sec: Sequence[int]) -> DataFrame:
    """Return one row per event and bucket width, adding ``window_sec`` and the corresponding ``bucket_start``."""
    exploded = events.withColumn("window_sec", explode(lit(sorted(set(widths_sec)))))
    return exploded.withColumn(
        "bucket_start", bucket_start("event_time", col("window_sec"))
    )


def get_time_lower_bound(
    new_rows: DataFrame, time_col: str, margin_sec: int = 0
) -> Column:
    """Return the earliest ``time_col`` in ``new_rows`` minus ``margin_sec``, or null if there are no rows.

    The result is a literal, so a filter on it can skip older files using their statistics.
    """
    lower_bound_sec = new_rows.agg(unix_seconds(F.min(time_col)) - margin_sec).first()[
        0
    ]
    return timestamp_seconds(lit(lower_bound_sec).cast("bigint"))


def sum_over_time_range(
    events: SkewAwareGroups,
    is_target: Column,
    start_us: int,
    end_us: int,
    within: Sequence[str] = (),
    **amounts: Column,
) -> SkewAwareGroups:
    """Return events matching ``is_target``, with sums over their group from ``start_us`` to ``end_us`` after each.

    Events must be distinct. Each amount is an integer, or null to exclude the event. A sweep line adds an amount to a
    running sum when it comes into range and subtracts it when it leaves, so the cost is independent of event density.
    """
    time_us = unix_micros("event_time")
    has_amount = coalesce(*amounts.values()).isNotNull()
    step = col("_step")

    def explode_sweep_steps(df: DataFrame) -> DataFrame:
        steps = df.withColumn("_step", explode(lit([_ENTER, _ASK, _LEAVE])))
        step_time = (
            when(step == _ENTER, time_us - end_us)
            .when(step == _LEAVE, time_us - start_us)
            .otherwise(time_us)
        )
        return steps.filter(
            when(step == _ASK, is_target).otherwise(has_amount)
        ).withColumn("_at", step_time)

    running_sums = {
        name: cumulative(F.sum, coalesce(-step * amount, lit(0)))
        for name, amount in amounts.items()
    }
    return (
        events.transform(explode_sweep_steps)
        .running(["_at", "_step", "event_id"], running_sums, within=within)
        .transform(lambda df: df.filter(step == _ASK).drop("_at", "_step"))
    )


def with_session_start(
    intervals: SkewAwareGroups,
    order_by: Sequence[str],
    start_col: str,
    end_col: str,
    gap_sec: int,
) -> SkewAwareGroups:
    """Add ``session_start`` to rows spanning ``start_col`` to ``end_col``. ``order_by`` must sort by ``start_col``.

    A row continues the current session if it starts at most ``gap_sec`` after the end of any earlier row.
    """
    idle_us = unix_micros(start_col) - unix_micros("_active_until")
    is_new_session = coalesce(idle_us > gap_sec * MICROS_PER_SECOND, lit(True))
    return intervals.running(
        order_by,
        {"_active_until": over_preceding(F.max, col(end_col))},
        {"session_start": cumulative(F.max, when(is_new_session, col(start_col)))},
    ).transform(lambda df: df.drop("_active_until"))
