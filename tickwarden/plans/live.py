"""Streaming jobs that each process all available input and return the resulting table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickwarden.functions.clock import timestamp_literal
from tickwarden.jobs.layers import store_fills
from tickwarden.jobs.reports import order_outcomes
from tickwarden.sources import schemas
from tickwarden.sources.lake import Lake
from tickwarden.sources.raw import RawData
from tickwarden.streaming import alerts, counts, landing, tracking
from tickwarden.streaming.corrections import correct_fills
from tickwarden.streaming.inputs import read_stream
from tickwarden.streaming.layers import feed_to_gold
from tickwarden.streaming.runs import Replay


def stream_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per symbol in sliding event-time windows."""
    lake = Lake.temporary(spark)
    counts.count_orders(_read_order_feed(spark, folder), lake).drain()
    return lake["live_order_counts"].read()


def stream_order_counts_restart(
    spark: SparkSession,
    folder: str,
    stop_at: datetime = datetime(2024, 4, 1, 10, 0, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Count events before ``stop_at``, then restart and count the rest. The result matches an uninterrupted run."""
    delivery_col = when(col("event_time") < timestamp_literal(stop_at), 1).otherwise(2)
    replay = Replay(RawData(spark, folder).order_stream(), delivery_col)
    lake = Lake.temporary(spark)
    for delivery_no in (1, 2):
        replay.deliver(delivery_no)
        counts.count_orders(replay.stream, lake).drain()
    return lake["live_order_counts"].read()


def stream_counts_with_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sliding-window counts one input file at a time, so events behind the watermark may be dropped."""
    replay = Replay(RawData(spark, folder).order_stream(), col("file_no"))
    lake = Lake.temporary(spark)
    replay.play_to(counts.count_orders(replay.stream, lake))
    return lake["live_order_counts"].read()


def order_counts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the sliding-window counts from the historical order log."""
    return counts.backfill_counts(RawData(spark, folder).order_events())


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events that arrived beyond the allowed lateness."""
    lake = Lake.temporary(spark)
    landing.watch_late_arrivals(_read_order_feed(spark, folder), lake).drain()
    return lake["live_late_arrivals"].read()


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the events in the order stream."""
    lake = Lake.temporary(spark)
    landing.ingest_events(_read_order_feed(spark, folder), lake).drain()
    return lake["live_events"].read().drop("hour")


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize order events by account and symbol."""
    lake = Lake.temporary(spark)
    tracking.track_sessions(_read_order_feed(spark, folder), lake).drain()
    return tracking.read_sessions(lake)


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track the current status and filled quantity of each order in the stream."""
    lake = Lake.temporary(spark)
    tracking.track_orders(_read_order_feed(spark, folder), lake).drain()
    return tracking.read_order_status(lake)


def stream_spoofing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate scored alerts for large orders in the stream that are cancelled shortly after placement."""
    lake = Lake.temporary(spark)
    alerts.spoofing_alerts(_read_order_feed(spark, folder), lake).drain()
    return lake["live_spoofing"].read()


def stream_wash_trade_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate alerts for orders in the stream that are legs of a wash trade."""
    lake = Lake.temporary(spark)
    alerts.wash_trade_alerts(_read_order_feed(spark, folder), lake).drain()
    return lake["live_wash_trades"].read()


def stream_rapid_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate scored alerts for bursts of order placements and cancellations in the stream."""
    lake = Lake.temporary(spark)
    alerts.burst_alerts(_read_order_feed(spark, folder), lake).drain()
    return lake["live_bursts"].read()


def stream_sector_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traded value per sector and minute from the order stream."""
    lake = Lake.temporary(spark)
    counts.sector_turnover(
        _read_order_feed(spark, folder), RawData(spark, folder).securities_master, lake
    ).drain()
    return counts.read_sector_turnover(lake)


def stream_trade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the compliance feed into the fills and return each corrected fill with its effective correction."""
    raw = RawData(spark, folder)
    lake = Lake.temporary(spark)
    store_fills(lake, raw.order_events())
    correct_fills(
        read_stream(spark, raw.path("trade_corrections"), schemas.TRADE_CORRECTIONS),
        lake,
    ).drain()
    corrected = lake["gold_fills"].read().filter(col("correction_id").isNotNull())
    return corrected.select(
        "event_id", "symbol", "quantity", "is_busted", "correction_id"
    )


def stream_feed_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed to gold file by file, with one restart; return each order's events, status, fills and alerts."""
    replay = Replay(RawData(spark, folder).order_stream(), col("file_no"))
    lake = Lake.temporary(spark)
    replay.deliver(min(replay.waiting(), default=0))
    feed_to_gold(replay.stream, lake).drain()
    replay.play_to(feed_to_gold(replay.stream, lake))
    return order_outcomes(lake)


def _read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(
        spark, RawData(spark, folder).path("order_stream"), schemas.ORDER_STREAM
    )
