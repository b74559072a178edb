"""Streaming market activity metrics over event-time windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, unix_seconds

from tickwarden.functions.clock import bucket_start
from tickwarden.functions.events import EVENT_ORDER, FILL, is_type
from tickwarden.operators.securities import with_current_security
from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.operators.timelines import filter_valid_times
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.sources.scratch import create_temp_dir
from tickwarden.streaming.inputs import with_watermark
from tickwarden.streaming.ledger import append_batch_summaries
from tickwarden.streaming.runs import LiveJob
from tickwarden.streaming.sinks import upsert_into


def count_by_sliding_window(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per symbol and sliding window in a streaming or batch DataFrame."""
    window = F.window(
        "event_time",
        f"{settings.count_window_sec} seconds",
        f"{settings.count_slide_sec} seconds",
    )
    window_counts = events.groupBy(window, "symbol").agg(
        count("*").alias("event_count")
    )
    return window_counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "symbol",
        "event_count",
    )


def backfill_counts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute event-time sliding-window counts from a stored log, dropping duplicates and including all late events."""
    window_sec = settings.count_window_sec
    slide_sec = settings.count_slide_sec

    def count_per_window(df: DataFrame) -> DataFrame:
        # Unlike ``F.window``, exploding the window starts lets the aggregation reuse the deduplication shuffle.
        latest_start = unix_seconds(bucket_start("event_time", slide_sec))
        event_sec = unix_seconds("event_time")
        windowed = df.withColumn(
            "start",
            explode(
                sequence(latest_start, event_sec - window_sec + 1, lit(-slide_sec))
            ),
        )
        return windowed.groupBy("start", "symbol").agg(count("*").alias("event_count"))

    symbol_groups = SkewAwareGroups.of(
        filter_valid_times(events).select("event_id", "symbol", "event_time"),
        "symbol",
        like=events,
    )
    window_bounds = [
        "timestamp_seconds(start) AS window_start",
        f"timestamp_seconds(start + {window_sec}) AS window_end",
    ]
    # Keep tasks small: each holds one counter per window, and a thinly traded symbol has more windows than events.
    window_counts = (
        symbol_groups.in_small_tasks(events.count())
        .unique(EVENT_ORDER)
        .transform(count_per_window)
    )
    return window_counts.rows().selectExpr(*window_bounds, "symbol", "event_count")


def count_orders(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain ``live_order_counts``. It measures feed traffic, so redelivered rows are not deduplicated."""
    return upsert_into(
        lake["live_order_counts"],
        count_by_sliding_window(with_watermark(events, settings), settings),
    )


def print_counts(events: DataFrame, settings: Settings = DEFAULTS) -> LiveJob:
    """Write updated window counts to the console sink to test a feed. Results are not persisted."""
    spark = events.sparkSession
    writer = count_by_sliding_window(
        with_watermark(events, settings), settings
    ).writeStream.outputMode("update")
    return LiveJob(
        spark,
        writer.format("console").option(
            "checkpointLocation", create_temp_dir(spark, "console")
        ),
    )


def sector_turnover(
    events: DataFrame, read_securities: Callable[[], DataFrame], lake: Lake
) -> LiveJob:
    """Maintain ``live_sector_turnover``, the traded value per minute and sector, including all late fills.

    ``read_securities`` is called for each micro-batch, so a fill is attributed to the sector current when it arrives.
    Fills are pre-aggregated by symbol to avoid hot keys in the join.
    """

    def summarize(fills: DataFrame) -> DataFrame:
        minute = bucket_start("event_time", 60)
        turnover = col("price") * col("quantity")
        fill_metrics = fills.withColumns(
            {"minute_start": minute, "fill_count": lit(1), "turnover": turnover}
        )
        return _aggregate_turnover(
            "sector",
            with_current_security(
                _aggregate_turnover("symbol", fill_metrics), read_securities()
            ),
        )

    valid_fills = events.filter(
        is_type(FILL) & col("price").isNotNull() & col("quantity").isNotNull()
    )
    projected_fills = valid_fills.select(
        "event_id", "event_time", "symbol", "price", "quantity"
    )
    return append_batch_summaries(projected_fills, lake, "sector_turnover", summarize)


def read_sector_turnover(lake: Lake) -> DataFrame:
    """Return the current turnover per minute and sector."""
    return _aggregate_turnover("sector", lake["live_sector_turnover"].read())


def _aggregate_turnover(group_key: str, df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("fill_count", "quantity", "turnover")
    ]
    return df.groupBy("minute_start", group_key).agg(*sum_exprs)
