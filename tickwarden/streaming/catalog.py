"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tickwarden.settings import Settings
from tickwarden.sources import schemas
from tickwarden.sources.lake import Lake
from tickwarden.streaming import alerts, corrections, counts, landing, layers, tracking
from tickwarden.streaming.runs import LiveJob


@dataclass(frozen=True)
class StreamJobSpec:
    """A streaming job's factory function (``prepare``) and the ``schema`` of its input stream."""

    prepare: Callable[[DataFrame, Lake, Settings], LiveJob]
    schema: schemas.Schema = field(default_factory=schemas.ORDER_STREAM.copy)


STREAM_JOBS = {
    "gold": StreamJobSpec(layers.feed_to_gold),
    "order_counts": StreamJobSpec(counts.count_orders),
    "console_counts": StreamJobSpec(
        lambda events, lake, settings: counts.print_counts(events, settings)
    ),
    "events": StreamJobSpec(
        lambda events, lake, settings: landing.ingest_events(events, lake)
    ),
    "late_arrivals": StreamJobSpec(landing.watch_late_arrivals),
    "sessions": StreamJobSpec(tracking.track_sessions),
    "order_status": StreamJobSpec(
        lambda events, lake, settings: tracking.track_orders(events, lake)
    ),
    "spoofing": StreamJobSpec(alerts.spoofing_alerts),
    "wash_trades": StreamJobSpec(alerts.wash_trade_alerts),
    "bursts": StreamJobSpec(alerts.burst_alerts),
    "sector_turnover": StreamJobSpec(
        lambda events, lake, settings: counts.sector_turnover(
            events, lake["silver_securities"].read, lake
        )
    ),
    "corrections": StreamJobSpec(corrections.correct_fills, schemas.TRADE_CORRECTIONS),
}

# Readers for tables that store partial aggregates per micro-batch. Each merges them into the current result.
AGGREGATE_READERS: dict[str, Callable[[Lake, Settings], DataFrame]] = {
    "live_sessions": tracking.read_sessions,
    "live_order_status": lambda lake, settings: tracking.read_order_status(lake),
    "live_sector_turnover": lambda lake, settings: counts.read_sector_turnover(lake),
}
