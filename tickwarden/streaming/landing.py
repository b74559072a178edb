"""Streaming jobs that store raw events. They use no watermark, so late events are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickwarden.functions.clock import millis_between
from tickwarden.functions.events import has_event_time
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.streaming.ledger import EventLedger, with_hour
from tickwarden.streaming.runs import LiveJob
from tickwarden.streaming.sinks import foreach_batch, compact_versions


def ingest_events(events: DataFrame, lake: Lake) -> LiveJob:
    """Append each timestamped event exactly once to ``live_events``, partitioned by ``hour``."""
    table = lake["live_events"]
    events_with_hour = with_hour(events.drop("file_no"))
    table.create(events_with_hour.schema)
    return foreach_batch(events_with_hour, table, EventLedger(table).add)


def watch_late_arrivals(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Record events that the sliding-window counts may drop in ``live_late_arrivals``, so they can be backfilled.

    An event is late if it lags the maximum event time of all lower-numbered files by at least the allowed lateness.
    Files must arrive in order, but a micro-batch may contain several files or only part of one.
    """
    table = lake["live_late_arrivals"]
    file_times_table = lake["live_file_times"]
    timestamped_events = events.filter(has_event_time()).select(
        "event_id", "symbol", "event_time", "file_no"
    )
    table.create(timestamped_events.withColumn("lateness_ms", lit(0.0)).schema)

    def upsert_late_events(batch: DataFrame, _: int) -> None:
        file_times_table.append(get_max_event_time_per_file(batch))
        compact_versions(file_times_table)
        table.merge(
            find_late_events(
                batch, get_max_event_time_per_file(file_times_table.read()), settings
            )
        )

    return foreach_batch(timestamped_events, table, upsert_late_events)


def get_max_event_time_per_file(events: DataFrame) -> DataFrame:
    """Return the maximum event time in each file."""
    return events.groupBy("file_no").agg(F.max("event_time").alias("event_time"))


def find_late_events(
    events: DataFrame, file_times: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct late ``events`` with their ``lateness_ms``.

    ``file_times`` has one row per hourly file, small enough for a single-partition window and an automatic broadcast.
    """
    preceding_files = Window.orderBy("file_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_times = file_times.select(
        "file_no", F.max("event_time").over(preceding_files).alias("reached")
    )
    return (
        events.join(prior_max_times, "file_no")
        .select(
            *events.columns,
            millis_between("event_time", "reached").alias("lateness_ms"),
        )
        .filter(col("lateness_ms") >= 1000 * settings.lateness_sec)
        .distinct()
    )
