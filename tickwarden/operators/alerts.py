"""Combine the findings of all detectors into one table of scored alerts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickwarden.functions.clock import bucket_start
from tickwarden.functions.risk import SPOOFING, risk_score
from tickwarden.operators.bursts import (
    TRADER_KEY,
    burst_group_key,
    detect_rapid_ordering,
)
from tickwarden.operators.merging import union_by_name
from tickwarden.operators.sieves import Sieve
from tickwarden.operators.skew import (
    SkewAwareGroups,
    HotGroupSizes,
    find_hot_groups,
    hash_group_key,
)
from tickwarden.operators.spoofing import (
    detect_spoofing,
    is_spoofing_candidate,
    spoofing_group_key,
)
from tickwarden.operators.wash import detect_wash_trades, wash_group_key
from tickwarden.session import run_concurrently
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.schemas import EVENT
from tickwarden.sources.scratch import materialize

FINDING_COLUMNS = (
    "order_id",
    "account_id",
    "symbol",
    "pattern",
    "latency_ms",
    "order_count",
)

Scorer = Callable[[Column, Column, Column, Settings], Column]


def find_hot_event_groups(
    events: DataFrame, settings: Settings = DEFAULTS
) -> tuple[HotGroupSizes, list[HotGroupSizes]]:
    """Find the hot orders for ``sequence_events`` and the hot groups for ``run_detectors`` from a single sample."""
    hot_orders, *hot_by_detector = find_hot_groups(
        [events], hash_group_key("order_id"), *_detector_group_keys(settings)
    )
    return hot_orders, hot_by_detector


def run_detectors(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    hot: Sequence[HotGroupSizes] | None = None,
) -> DataFrame:
    """Return the unscored findings of all three detectors. Several may flag one order, each with its own evidence."""
    detectors = (detect_spoofing, detect_wash_trades, detect_rapid_ordering)
    hot = hot or find_hot_groups([events], *_detector_group_keys(settings))
    jobs = [
        partial(detector, events, settings, hot_sizes)
        for detector, hot_sizes in zip(detectors, hot, strict=True)
    ]
    return union_by_name(*run_concurrently(events.sparkSession, *jobs)).select(
        *FINDING_COLUMNS
    )


def score_findings(
    findings: DataFrame, settings: Settings = DEFAULTS, scorer: Scorer = risk_score
) -> DataFrame:
    """Score the findings and keep those whose ``risk_score`` is at or above the alert threshold."""
    score = scorer(col("pattern"), col("latency_ms"), col("order_count"), settings)
    alerts = findings.select(*FINDING_COLUMNS, score.alias("risk_score"))
    return alerts.filter(col("risk_score") >= settings.alert_threshold)


def surveillance_alerts(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    scorer: Scorer = risk_score,
    hot: Sequence[HotGroupSizes] | None = None,
) -> DataFrame:
    """Return the scored alerts of all detectors. Hot groups are found by sampling unless ``hot`` is provided."""
    return score_findings(run_detectors(events, settings, hot), settings, scorer)


def get_common_bucket_sec(settings: Settings) -> int:
    """Return the least common multiple of the wash-trade and rapid-ordering bucket widths, in seconds."""
    return math.lcm(settings.wash_window_sec, settings.rapid_window_sec)


def refreshed_alerts(
    existing_alerts: DataFrame,
    events: DataFrame,
    new_events: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update ``existing_alerts`` to cover all ``events``, which must already include ``new_events``.

    The detectors rerun on the orders and time buckets affected by the new events. An affected order's spoofing alerts
    are fully replaced. Other patterns are merged into the existing alerts, since additional events never invalidate
    them. The few unaffected buckets that pass the prefilter as false positives therefore need no join to remove them:
    they only reproduce existing alerts.
    """
    bucket = bucket_start("event_time", get_common_bucket_sec(settings)).alias("span")
    order_ids = new_events.filter(is_spoofing_candidate(settings)).select("order_id")

    def detect_in_affected_orders() -> DataFrame:
        candidates = materialize(
            Sieve.of(order_ids, "order_id").passing(
                events.select(*EVENT).filter(is_spoofing_candidate(settings))
            )
        )
        (hot,) = find_hot_groups([candidates], spoofing_group_key(settings))
        affected = SkewAwareGroups.of(candidates, "order_id", hot=hot).lookup(
            order_ids.distinct(), "left_semi"
        )
        return detect_spoofing(affected.rows(), settings, hot)

    def detect_in_affected_buckets() -> DataFrame:
        bucket_filter = Sieve.of(
            new_events.select(*TRADER_KEY, bucket), *TRADER_KEY, "span"
        )
        candidates = materialize(
            bucket_filter.passing(
                events.select(*EVENT, bucket).dropna(subset=[*TRADER_KEY, "span"])
            ).drop("span")
        )
        hot_levels, hot_buckets = find_hot_groups(
            [candidates], wash_group_key(settings), burst_group_key(settings)
        )
        return union_by_name(
            detect_wash_trades(candidates, settings, hot_levels),
            detect_rapid_ordering(candidates, settings, hot_buckets),
        )

    new_spoofing, bucket_findings = run_concurrently(
        events.sparkSession, detect_in_affected_orders, detect_in_affected_buckets
    )
    is_spoofing = col("pattern") == SPOOFING
    unaffected_spoofing = existing_alerts.filter(is_spoofing).join(
        order_ids.distinct(), "order_id", "left_anti"
    )
    other_findings = (
        union_by_name(existing_alerts.filter(~is_spoofing), bucket_findings)
        .groupBy("order_id", *TRADER_KEY, "pattern")
        .agg(F.max("order_count").alias("order_count"))
    )
    return score_findings(
        union_by_name(unaffected_spoofing, new_spoofing, other_findings), settings
    )


def with_order_dates(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``dt`` to each alert: the earliest booking date of its order.

    Events are aggregated to one row per order first, since a direct join would duplicate an alert for every event.
    ``alerts`` is read more than once and should be materialized. If it is small enough, Spark shuffles only the
    orders that have alerts.
    """
    order_dates = events.groupBy("order_id").agg(F.min("dt").alias("dt"))
    alert_dates = order_dates.join(
        alerts.select("order_id").distinct(), "order_id", "left_semi"
    )
    return SkewAwareGroups.of(alerts, "order_id").lookup(alert_dates).rows()


def alert_detail(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the scored alerts with their dates, in the schema the dashboards expect."""
    columns = [
        "order_id",
        "account_id",
        "symbol",
        "pattern",
        "risk_score",
        "latency_ms",
        "order_count",
        "dt",
    ]
    return with_order_dates(alerts, events).select(*columns)


def _detector_group_keys(settings: Settings) -> tuple[Column, Column, Column]:
    return (
        spoofing_group_key(settings),
        wash_group_key(settings),
        burst_group_key(settings),
    )
