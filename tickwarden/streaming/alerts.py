"""Streaming alert detectors. Each alert is written by the micro-batch that completes its pattern, however late.

Each micro-batch runs a batch detector over the stored events of only the orders or time buckets its new events affect.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickwarden.functions.clock import bucket_start
from tickwarden.functions.risk import WASH_TRADE_SCORE, burst_score, spoofing_score
from tickwarden.operators.bursts import BURST_GROUP_KEY, TRADER_KEY, filter_book_events
from tickwarden.operators.skew import SkewAwareGroups, find_hot_groups
from tickwarden.operators.spoofing import (
    is_spoofing_candidate,
    find_quick_cancels,
    spoofing_group_key,
)
from tickwarden.operators.wash import (
    WASH_GROUP_KEY,
    get_fill_legs,
    filter_two_sided_groups,
)
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.streaming.ledger import EventLedger, build_deduplicated_job
from tickwarden.streaming.runs import LiveJob

_TRADER_KEY_DDL = "account_id string, symbol string"


def spoofing_alerts(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain ``live_spoofing`` by matching large placements to their cancels, regardless of arrival order.

    A cancel's timestamp may precede its placement's by up to the allowed lateness.
    """
    margin_sec = max(settings.lateness_sec, math.ceil(settings.spoof_cancel_ms / 1000))

    def detect(new_events: DataFrame, ledger: EventLedger) -> DataFrame:
        nearby_events = ledger.around(new_events, margin_sec)
        (hot_groups,) = find_hot_groups([nearby_events], spoofing_group_key(settings))
        affected_orders = _filter_affected_groups(
            SkewAwareGroups.of(nearby_events, "order_id", hot=hot_groups), new_events
        )
        pairs = find_quick_cancels(affected_orders.rows(), settings, hot_groups).filter(
            col("latency_ms") >= -1000 * settings.lateness_sec
        )
        return pairs.withColumn(
            "risk_score", spoofing_score(col("latency_ms"), settings)
        )

    candidates = events.filter(is_spoofing_candidate(settings)).drop(
        "side", "price", "file_no"
    )
    column_defs = [
        "new_event_id string",
        "cancel_event_id string",
        "order_id string",
        _TRADER_KEY_DDL,
        "latency_ms double",
    ]
    return _build_alert_job(candidates, lake, "spoofing", column_defs, detect)


def burst_alerts(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain ``live_bursts``, updating each burst's count and risk score as more of its events arrive."""

    def detect(new_events: DataFrame, ledger: EventLedger) -> DataFrame:
        bucket_counts = (
            ledger.around(new_events, settings.rapid_window_sec)
            .groupBy(*BURST_GROUP_KEY)
            .count()
        )
        bursts = bucket_counts.filter(
            col("count") > settings.rapid_count
        ).withColumnRenamed("count", "order_count")
        affected_bursts = bursts.join(
            new_events.select(*BURST_GROUP_KEY).distinct(),
            list(BURST_GROUP_KEY),
            "left_semi",
        )
        return affected_bursts.withColumn(
            "risk_score", burst_score(col("order_count"), settings)
        )

    bucket = bucket_start("event_time", settings.rapid_window_sec).alias("bucket_start")
    book_events = filter_book_events(events).select(
        "event_id", "event_time", *TRADER_KEY, bucket
    )
    return _build_alert_job(
        book_events,
        lake,
        "bursts",
        [_TRADER_KEY_DDL, "bucket_start timestamp", "order_count bigint"],
        detect,
    )


def wash_trade_alerts(
    events: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain ``live_wash_trades``, with one alert per order and wash trade."""

    def detect(new_events: DataFrame, ledger: EventLedger) -> DataFrame:
        price_levels = _filter_affected_groups(
            SkewAwareGroups.of(
                ledger.around(new_events, settings.wash_window_sec), *WASH_GROUP_KEY
            ),
            new_events,
        )
        orders = (
            filter_two_sided_groups(price_levels)
            .rows()
            .select("order_id", *WASH_GROUP_KEY)
            .distinct()
        )
        return orders.withColumn("risk_score", lit(WASH_TRADE_SCORE))

    column_defs = [
        "order_id string",
        _TRADER_KEY_DDL,
        "bucket_start timestamp",
        "price double",
    ]
    return _build_alert_job(
        get_fill_legs(events, settings, "event_id", "event_time"),
        lake,
        "wash_trades",
        column_defs,
        detect,
    )


def _filter_affected_groups(
    groups: SkewAwareGroups, new_events: DataFrame
) -> SkewAwareGroups:
    return groups.lookup(new_events.select(*groups.keys).distinct(), "left_semi")


def _build_alert_job(
    events: DataFrame,
    lake: Lake,
    name: str,
    column_defs: Sequence[str],
    detect: Callable[[DataFrame, EventLedger], DataFrame],
) -> LiveJob:
    table = lake[f"live_{name}"]
    schema = StructType.fromDDL(", ".join([*column_defs, "risk_score double"]))
    table.create(schema)

    def upsert_alerts(new_events: DataFrame, ledger: EventLedger, _: int) -> None:
        table.merge(detect(new_events, ledger).select(*schema.names))

    return build_deduplicated_job(events, lake, name, upsert_alerts)
