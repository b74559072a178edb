"""Detect rapid ordering and layering: an account placing and cancelling orders in one symbol abnormally fast."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from tickwarden.functions.clock import MICROS_PER_SECOND, bucket_start
from tickwarden.functions.events import CANCEL, EVENT_ORDER, FILL, NEW, is_type, total
from tickwarden.functions.risk import RAPID_ORDERING
from tickwarden.operators.skew import SkewAwareGroups, HotGroupSizes, hash_group_key
from tickwarden.operators.timelines import (
    explode_time_buckets,
    sum_over_time_range,
    filter_valid_times,
    with_session_start,
)
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

TRADER_KEY = ("account_id", "symbol")
BURST_GROUP_KEY = ("bucket_start", *TRADER_KEY)


def filter_book_events(events: DataFrame) -> DataFrame:
    """Keep only order placements and cancels."""
    return events.filter(is_type(NEW, CANCEL))


def burst_group_key(settings: Settings) -> Column:
    """Return the burst detector's hashed group key, which is null for event types it ignores."""
    return when(
        is_type(NEW, CANCEL),
        hash_group_key(
            bucket_start("event_time", settings.rapid_window_sec), *TRADER_KEY
        ),
    )


def bucket_book_events(
    events: DataFrame, bucket_sec: int, *columns: str, hot: HotGroupSizes | None = None
) -> SkewAwareGroups:
    """Group placements and cancels by account, symbol and time bucket."""
    bucket = bucket_start("event_time", bucket_sec).alias("bucket_start")
    book_events = filter_book_events(events)
    bucketed = filter_valid_times(book_events).select(
        "event_id", *columns, *TRADER_KEY, bucket
    )
    return SkewAwareGroups.of(
        bucketed,
        *BURST_GROUP_KEY,
        like=book_events.select(*TRADER_KEY, bucket),
        hot=hot,
    )


def detect_order_bursts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the account, symbol, time bucket and event count of each burst."""
    bursts = _filter_dense_buckets(
        bucket_book_events(events, settings.rapid_window_sec), settings.rapid_count
    )
    return bursts.select(*TRADER_KEY, "bucket_start", "order_count").distinct()


def detect_rapid_ordering(
    events: DataFrame, settings: Settings = DEFAULTS, hot: HotGroupSizes | None = None
) -> DataFrame:
    """Return one alert per order with an event in a burst, along with the size of its largest burst."""
    buckets = bucket_book_events(events, settings.rapid_window_sec, "order_id", hot=hot)
    return (
        _filter_dense_buckets(buckets, settings.rapid_count)
        .groupBy("order_id", *TRADER_KEY)
        .agg(F.max("order_count").alias("order_count"))
        .withColumn("pattern", lit(RAPID_ORDERING))
    )


def compute_burst_sizes(
    events: DataFrame, widths_sec: Sequence[int], threshold: int
) -> DataFrame:
    """For each width, return the order and ``order_count`` of every event in a bucket with over ``threshold`` events.

    Buckets of every width nest within buckets of the widths' least common multiple. One pass at that width filters
    out nearly all events before the rest are counted once per width.
    """
    coarse_buckets = bucket_book_events(
        events, math.lcm(*widths_sec), "order_id", "event_time"
    )
    candidates = materialize(
        _filter_dense_buckets(coarse_buckets, threshold).select(
            "order_id", *TRADER_KEY, "event_time"
        )
    )
    exploded = explode_time_buckets(candidates, widths_sec)
    counted = (
        SkewAwareGroups.of(exploded, *BURST_GROUP_KEY, "window_sec")
        .totals(order_count=count("*"))
        .rows()
    )
    return counted.filter(col("order_count") > threshold).select(
        "window_sec", "order_id", "order_count"
    )


def detect_trailing_bursts(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the placements and cancels whose trailing window contains more than ``rapid_count`` events."""
    trader_groups = _prefilter_dense_runs(
        events, settings.rapid_count, settings.rapid_window_sec
    )
    # The lower bound is exclusive: an event exactly one window earlier is not counted.
    start_us = 1 - settings.rapid_window_sec * MICROS_PER_SECOND
    counted = sum_over_time_range(
        trader_groups, lit(True), start_us, 0, trailing_count=lit(1)
    ).rows()
    return counted.filter(col("trailing_count") > settings.rapid_count).drop(
        "is_cancel"
    )


def detect_burst_sessions(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize placements and cancels by inactivity gap and return sessions with over ``rapid_count`` events."""
    trader_groups = _prefilter_dense_runs(
        events, settings.rapid_count, settings.rapid_count * settings.rapid_window_sec
    )
    sessions = with_session_start(
        trader_groups,
        EVENT_ORDER,
        "event_time",
        "event_time",
        settings.rapid_window_sec,
    )
    session_stats = sessions.transform(
        lambda df: df.groupBy(
            *TRADER_KEY, col("session_start").alias("first_time")
        ).agg(
            F.max("event_time").alias("last_time"),
            count("*").alias("event_count"),
            count_if("is_cancel").alias("cancel_count"),
            count_distinct("order_id").alias("distinct_orders"),
        )
    )
    return session_stats.rows().filter(col("event_count") > settings.rapid_count)


def detect_price_ladders(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Detect same-side orders placed at several price levels in one time bucket and quickly cancelled unfilled."""
    bucket = bucket_start("event_time", settings.rapid_window_sec).alias("bucket_start")
    return (
        _find_layering_candidates(events, settings)
        .groupBy(*TRADER_KEY, "side", bucket)
        .agg(
            count("*").alias("layer_count"),
            count_distinct("price").alias("price_levels"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            total(col("quantity")).alias("total_quantity"),
        )
        .filter(col("price_levels") >= settings.ladder_levels)
    )


def _find_layering_candidates(events: DataFrame, settings: Settings) -> DataFrame:
    """Find the priced placements whose order never fills and is cancelled within ``ladder_cancel_sec``."""
    relevant_events = events.filter(
        (is_type(NEW) & col("price").isNotNull()) | is_type(CANCEL, FILL)
    )
    placement = when(
        is_type(NEW), struct(*TRADER_KEY, "side", "price", "quantity")
    ).alias("placement")
    valid_events = filter_valid_times(relevant_events).select(
        "event_id", "order_id", "event_type", "event_time", placement
    )
    status_flags = {
        "is_cancelled": F.max(is_type(CANCEL)),
        "is_filled": F.max(is_type(FILL)),
    }
    cancelled = SkewAwareGroups.of(
        valid_events, "order_id", like=relevant_events
    ).having(expr("is_cancelled AND NOT is_filled"), **status_flags)
    lookahead_us = settings.ladder_cancel_sec * MICROS_PER_SECOND
    counted = sum_over_time_range(
        cancelled.unique(EVENT_ORDER),
        is_type(NEW),
        0,
        lookahead_us,
        cancels=when(is_type(CANCEL), 1),
    )
    return counted.rows().filter(col("cancels") > 0).select("event_time", "placement.*")


def _filter_dense_buckets(buckets: SkewAwareGroups, threshold: int) -> DataFrame:
    """Return the distinct events of buckets with more than ``threshold`` of them, with the count as ``order_count``.

    Buckets are first counted with duplicates included, so only the few that pass need to be deduplicated.
    """
    exceeds_threshold = col("order_count") > threshold
    raw_count = count("*").over(Window.partitionBy(*BURST_GROUP_KEY))
    candidates = buckets.shortcut(
        lambda df: df.withColumn("order_count", raw_count).filter(exceeds_threshold)
    )
    return (
        candidates.unique(["event_id"])
        .totals(order_count=count("*"))
        .rows()
        .filter(exceeds_threshold)
    )


def _prefilter_dense_runs(
    events: DataFrame, threshold: int, span_sec: int
) -> SkewAwareGroups:
    """Return deduplicated placements and cancels, grouped by trader.

    Most activity is sparse, so events may be dropped unless they belong to a run of more than ``threshold`` events
    within ``span_sec``.
    """
    event_us = unix_micros("event_time")
    span_us = span_sec * MICROS_PER_SECOND
    trader_window = Window.partitionBy(*TRADER_KEY).orderBy(*EVENT_ORDER)

    def drop_sparse_events(df: DataFrame) -> DataFrame:
        is_run_start = (
            lead(event_us, threshold).over(trader_window) - event_us <= span_us
        )
        latest_run_start = F.max("run_start").over(
            trader_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        marked = df.withColumn("run_start", when(is_run_start, event_us)).withColumn(
            "run_start", latest_run_start
        )
        return marked.filter(event_us - col("run_start") <= span_us).drop("run_start")

    book_events = filter_book_events(events)
    valid_events = filter_valid_times(book_events).select(
        "event_id",
        "order_id",
        *TRADER_KEY,
        "event_time",
        is_type(CANCEL).alias("is_cancel"),
    )
    return (
        SkewAwareGroups.of(valid_events, *TRADER_KEY, like=book_events)
        .shortcut(drop_sparse_events)
        .unique(EVENT_ORDER)
    )
