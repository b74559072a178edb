"""Wash trade detection: an account buys and sells a symbol at the same price, creating volume with no risk transfer."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tickwarden.functions.clock import MICROS_PER_SECOND, bucket_start, millis_between
from tickwarden.functions.events import BUY, EVENT_ORDER, FILL, SELL, is_type, on_side
from tickwarden.functions.risk import WASH_TRADE
from tickwarden.operators.fills import CORRECTION_RANK_COLUMNS, get_latest_corrections
from tickwarden.operators.scans import over_following, over_preceding
from tickwarden.operators.skew import SkewAwareGroups, HotGroupSizes, hash_group_key
from tickwarden.operators.timelines import (
    explode_time_buckets,
    sum_over_time_range,
    filter_valid_times,
)
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

PRICE_LEVEL_KEY = ("price", "account_id", "symbol")
WASH_GROUP_KEY = ("bucket_start", *PRICE_LEVEL_KEY)


def get_fill_legs(events: DataFrame, settings: Settings, *columns: str) -> DataFrame:
    """Select the order ID, side, wash-trade grouping key and ``columns`` for each fill with a non-null price."""
    bucket = bucket_start("event_time", settings.wash_window_sec)
    return _filter_priced_fills(events).select(
        *columns, "order_id", "side", *PRICE_LEVEL_KEY, bucket.alias("bucket_start")
    )


def wash_group_key(settings: Settings) -> Column:
    """Return the hashed wash-trade grouping key for fills, or null for other event types."""
    return when(
        is_type(FILL),
        hash_group_key(
            bucket_start("event_time", settings.wash_window_sec), *PRICE_LEVEL_KEY
        ),
    )


def find_wash_legs(
    legs: DataFrame, hot: HotGroupSizes | None = None
) -> SkewAwareGroups:
    """Return the groups of legs that contain both a buy and a sell. Rows are not deduplicated."""
    return filter_two_sided_groups(
        SkewAwareGroups.of(
            filter_valid_times(legs, "bucket_start"),
            *WASH_GROUP_KEY,
            like=legs,
            hot=hot,
        )
    )


def detect_wash_trades(
    events: DataFrame, settings: Settings = DEFAULTS, hot: HotGroupSizes | None = None
) -> DataFrame:
    """Return one alert per order filled at a price where its account both bought and sold in the same time bucket."""
    flagged_orders = (
        find_wash_legs(get_fill_legs(events, settings), hot)
        .rows()
        .select("order_id", "account_id", "symbol")
        .distinct()
    )
    return flagged_orders.withColumn("pattern", lit(WASH_TRADE))


def detect_wash_trades_by_width(
    events: DataFrame, widths_sec: Sequence[int]
) -> DataFrame:
    """Return the order ID of each wash-trade fill per bucket width. A first pass with wide buckets prunes most fills."""
    candidates = find_wash_legs(
        get_fill_legs(
            events, Settings(wash_window_sec=math.lcm(*widths_sec)), "event_time"
        )
    )
    legs_by_width = explode_time_buckets(materialize(candidates.rows()), widths_sec)
    return (
        filter_two_sided_groups(
            SkewAwareGroups.of(legs_by_width, *WASH_GROUP_KEY, "window_sec")
        )
        .rows()
        .select("window_sec", "order_id")
    )


def recheck_after_busts(
    events: DataFrame, corrections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the orders flagged using all fills, and whether each is ``still_flagged`` after excluding busted fills."""
    busts = get_latest_corrections(
        corrections.select("event_id", *CORRECTION_RANK_COLUMNS, "is_busted")
    ).filter("is_busted")
    not_busted = col("is_busted").isNull()
    return (
        find_wash_legs(get_fill_legs(events, settings, "event_id"))
        .transform(lambda legs: legs.distinct().join(busts, "event_id", "left"))
        .totals(
            bought=F.max(not_busted & on_side(BUY)),
            sold=F.max(not_busted & on_side(SELL)),
        )
        .rows()
        .groupBy("order_id", "account_id", "symbol")
        .agg(F.max(not_busted & col("bought") & col("sold")).alias("still_flagged"))
    )


def detect_wash_trades_by_proximity(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fills with opposite-side matches within the wash window, with the match count and smallest time gap.

    Unlike fixed buckets, this also catches two fills on either side of a bucket boundary.
    """
    fills = _filter_priced_fills(events).filter(col("side").isin(BUY, SELL))
    valid_fills = filter_valid_times(fills).select(
        "event_id", "order_id", *PRICE_LEVEL_KEY, "side", "event_time"
    )
    price_levels = filter_two_sided_groups(
        SkewAwareGroups.of(valid_fills, *PRICE_LEVEL_KEY, like=fills)
    ).unique(EVENT_ORDER)

    window_us = settings.wash_window_sec * MICROS_PER_SECOND
    with_side_counts = sum_over_time_range(
        price_levels,
        lit(True),
        -window_us,
        window_us,
        buys=when(on_side(BUY), 1),
        sells=when(on_side(SELL), 1),
    )
    # Matching is symmetric, so this filter never drops a matched fill's nearest counterpart.
    matched = with_side_counts.transform(
        lambda df: df.filter(_opposite_side_value("buys", "sells") > 0)
    )
    buy_time, sell_time = (
        when(on_side(side), col("event_time")) for side in (BUY, SELL)
    )
    with_adjacent_times = matched.running(
        EVENT_ORDER,
        {
            "last_buy": over_preceding(F.max, buy_time),
            "last_sell": over_preceding(F.max, sell_time),
            "next_buy": over_following(F.min, buy_time),
            "next_sell": over_following(F.min, sell_time),
        },
    )
    gap_ms = least(
        millis_between(_opposite_side_value("last_buy", "last_sell"), "event_time"),
        millis_between("event_time", _opposite_side_value("next_buy", "next_sell")),
    )
    return with_adjacent_times.rows().select(
        "event_id",
        "order_id",
        "account_id",
        "symbol",
        _opposite_side_value("buys", "sells").alias("counterpart_count"),
        gap_ms.alias("gap_ms"),
    )


def filter_two_sided_groups(fills: SkewAwareGroups) -> SkewAwareGroups:
    """Keep only the groups that contain both a buy and a sell."""
    return fills.having(
        col("bought") & col("sold"),
        bought=F.max(on_side(BUY)),
        sold=F.max(on_side(SELL)),
    )


def _filter_priced_fills(events: DataFrame) -> DataFrame:
    return events.filter(is_type(FILL) & col("price").isNotNull())


def _opposite_side_value(buy_column: str, sell_column: str) -> Column:
    return when(on_side(BUY), col(sell_column)).otherwise(col(buy_column))
