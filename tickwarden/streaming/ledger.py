"""Event deduplication and time-range lookups that support arbitrarily late data.

Spark evicts state behind the watermark and then drops late rows. The ledger uses a table partitioned by event hour
instead. Duplicates share the original's event time, so a micro-batch reads only the partitions for its own hours.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from tickwarden.functions.events import has_event_time
from tickwarden.sources.lake import Lake
from tickwarden.sources.tables import Table
from tickwarden.streaming.runs import LiveJob
from tickwarden.streaming.sinks import append_idempotently, foreach_batch

_SECONDS_PER_HOUR = 3600


def with_hour(events: DataFrame) -> DataFrame:
    """Filter to timestamped events and add ``hour``, the event time in whole hours since the Unix epoch."""
    return events.filter(has_event_time()).withColumn(
        "hour", _to_epoch_hour(unix_seconds("event_time"))
    )


@dataclass(frozen=True)
class EventLedger:
    """A deduplicated store of the events a job has received."""

    table: Table

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the previously unseen events in ``batch``. A replayed batch returns the same rows."""

        def deduplicate_batch() -> DataFrame:
            return batch.distinct().join(
                self.around(batch).select("event_id"), "event_id", "left_anti"
            )

        return append_idempotently(self.table, batch_id, deduplicate_batch)

    def around(self, events: DataFrame, margin_sec: int = 0) -> DataFrame:
        """Return a superset of the stored events within ``margin_sec`` of any row in ``events``.

        Other hourly partitions are pruned, and older files in the remaining ones are skipped using file statistics.
        """
        event_sec = unix_seconds("event_time")
        hours = explode(
            sequence(
                _to_epoch_hour(event_sec - margin_sec),
                _to_epoch_hour(event_sec + margin_sec + 1),
            )
        ).alias("hour")
        # The collected result is small: one row per hourly partition that the events cover.
        min_sec_by_hour = dict(
            events.select(hours, event_sec.alias("second"))
            .groupBy("hour")
            .min("second")
            .collect()
        )
        start_time = timestamp_seconds(
            lit(min(min_sec_by_hour.values(), default=0) - margin_sec)
        )
        return self.table.read(within=col("hour").isin(list(min_sec_by_hour))).filter(
            col("event_time") >= start_time
        )


def build_deduplicated_job(
    events: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, EventLedger, int], object],
) -> LiveJob:
    """Build the job for ``live_<name>``. ``write_batch`` gets each batch's new events, the ledger and the batch ID."""
    ledger = EventLedger(lake[f"seen_{name}"])
    events_with_hour = with_hour(events)
    ledger.table.create(events_with_hour.schema)
    return foreach_batch(
        events_with_hour,
        lake[f"live_{name}"],
        lambda batch, batch_id: write_batch(
            ledger.add(batch, batch_id), ledger, batch_id
        ),
    )


def append_batch_summaries(
    events: DataFrame,
    lake: Lake,
    name: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> LiveJob:
    """Append partial aggregates of each micro-batch's new events to ``live_<name>``, to be merged on read.

    A micro-batch therefore never scans the target table, however old the groups it updates are.
    """

    def append_summary(new_events: DataFrame, _: EventLedger, batch_id: int) -> None:
        append_idempotently(
            lake[f"live_{name}"], batch_id, lambda: summarize(new_events)
        )

    job = build_deduplicated_job(events, lake, name, append_summary)
    if not lake[f"live_{name}"].exists():
        lake[f"live_{name}"].create(summarize(lake[f"seen_{name}"].read()).schema)
    return job


def _to_epoch_hour(epoch_sec: Column) -> Column:
    return floor(epoch_sec / _SECONDS_PER_HOUR)
