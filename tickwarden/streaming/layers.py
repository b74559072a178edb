"""End-to-end streaming order pipeline: bronze, silver orders, fills and scored alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tickwarden.functions.clock import utc_date
from tickwarden.jobs.incremental import (
    ORDER_TABLES,
    IncrementalOrderLoad,
    create_order_tables,
)
from tickwarden.operators.bronze import to_bronze_orders
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.streaming.runs import LiveJob
from tickwarden.streaming.sinks import (
    append_idempotently,
    foreach_batch,
    compact_versions,
)


def feed_to_gold(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Ingest every row into bronze and incrementally update the curated order tables to match a full batch run.

    Each event's ``dt`` is the UTC date of its event time, and late or old events are never dropped. Events without a
    matching placement are reported but never fail the stream, since the placement may still arrive.
    """
    bronze = lake["bronze_orders"]
    lenient_settings = replace(settings, fail_on_error=False)
    create_order_tables(lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        IncrementalOrderLoad(
            lake, append_idempotently(bronze, batch_id, lambda: batch), lenient_settings
        ).carry_to_gold()
        for name in ORDER_TABLES:
            compact_versions(
                lake[name], settings.audit_versions if name == "gold_fills" else 1
            )

    return foreach_batch(
        to_bronze_orders(events.withColumn("dt", utc_date("event_time"))),
        bronze,
        process_batch,
    )
