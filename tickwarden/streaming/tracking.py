"""Streaming jobs that track open-ended entities: orders and activity sessions.

An order may stay open for days and a late event may merge two old sessions, so no stored row is ever final. Both
aggregations are mergeable, so each micro-batch stores partial aggregates of its own events, which are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickwarden.functions.events import CANCEL, FILL, final_status, is_type
from tickwarden.operators.bursts import TRADER_KEY
from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.operators.timelines import with_session_start
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.streaming.ledger import append_batch_summaries
from tickwarden.streaming.runs import LiveJob


def track_orders(events: DataFrame, lake: Lake) -> LiveJob:
    """Maintain ``live_order_status`` with each order's latest status, event count and filled quantity."""

    def summarize(new_events: DataFrame) -> DataFrame:
        event_summaries = new_events.select(
            "order_id",
            col("event_time").alias("last_time"),
            col("event_id").alias("last_event_id"),
            final_status(col("event_type")).alias("final_status"),
            lit(1).alias("event_count"),
            coalesce(when(is_type(FILL), col("quantity")), lit(0)).alias(
                "filled_quantity"
            ),
        )
        return _merge_order_summaries(event_summaries)

    projected_events = events.select(
        "event_id", "event_time", "order_id", "event_type", "quantity"
    )
    return append_batch_summaries(projected_events, lake, "order_status", summarize)


def read_order_status(lake: Lake) -> DataFrame:
    """Return each order's latest state. Filters on ``order_id`` are pushed down to the files, which are sorted by it."""
    return _merge_order_summaries(lake["live_order_status"].read()).drop(
        "last_event_id"
    )


def track_sessions(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain ``live_sessions`` with the activity sessions per account and symbol, including open sessions."""

    def summarize(new_events: DataFrame) -> DataFrame:
        single_event_sessions = new_events.select(
            *TRADER_KEY,
            "event_id",
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
            lit(1).alias("event_count"),
            is_type(CANCEL).cast("int").alias("cancel_count"),
        )
        return _merge_sessions(single_event_sessions, settings)

    return append_batch_summaries(
        events.select("event_id", "event_time", *TRADER_KEY, "event_type"),
        lake,
        "sessions",
        summarize,
    )


def read_sessions(lake: Lake, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the current sessions. ``settings`` must match those used by the streaming job."""
    return _merge_sessions(lake["live_sessions"].read(), settings).drop("event_id")


def _merge_order_summaries(summaries: DataFrame) -> DataFrame:
    latest_event = F.max(struct("last_time", "last_event_id", "final_status")).alias(
        "last"
    )
    merged = summaries.groupBy("order_id").agg(
        latest_event, *_build_sum_exprs("event_count", "filled_quantity")
    )
    return merged.select("order_id", "last.*", "event_count", "filled_quantity")


def _merge_sessions(partial_sessions: DataFrame, settings: Settings) -> DataFrame:
    """Merge partial sessions not separated by an inactivity gap. Each keeps one of its event IDs as a unique key."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        sessions = df.groupBy(*TRADER_KEY, col("session_start").alias("first_time"))
        agg_exprs = F.max("last_time").alias("last_time"), F.min("event_id").alias(
            "event_id"
        )
        return sessions.agg(
            *agg_exprs, *_build_sum_exprs("event_count", "cancel_count")
        )

    trader_groups = SkewAwareGroups.of(partial_sessions, *TRADER_KEY)
    sort_columns = ["first_time", "event_id"]
    sessionized = with_session_start(
        trader_groups,
        sort_columns,
        "first_time",
        "last_time",
        settings.rapid_window_sec,
    )
    return sessionized.transform(aggregate_sessions).rows()


def _build_sum_exprs(*column_names: str) -> list:
    return [F.sum(name).alias(name) for name in column_names]
