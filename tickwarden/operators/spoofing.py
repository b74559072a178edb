"""Detect spoofing: large orders that are placed only to move the price and cancelled almost immediately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tickwarden.functions.clock import MICROS_PER_SECOND, bucket_start, millis_between
from tickwarden.functions.events import (
    BUY,
    CANCEL,
    EVENT_ORDER,
    FILL,
    NEW,
    SELL,
    is_type,
    opposite_side,
)
from tickwarden.functions.risk import SPOOFING
from tickwarden.operators.merging import union_by_name
from tickwarden.operators.scans import over_group, cumulative
from tickwarden.operators.skew import SkewAwareGroups, HotGroupSizes, hash_group_key
from tickwarden.operators.timelines import sum_over_time_range, filter_valid_times
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

# Maximum number of placements, and of cancels, per tile when pairing an order's events.
TILE_SIZE = 256

_SUSPECT_COLUMNS = ("event_id", "order_id", "account_id", "symbol")
_TRADE_COLUMNS = (*_SUSPECT_COLUMNS, "side", "quantity", "event_time")


def is_large_placement(settings: Settings) -> Column:
    """Return whether an event is a placement with a quantity of at least ``spoof_min_quantity``."""
    return is_type(NEW) & (col("quantity") >= settings.spoof_min_quantity)


def is_spoofing_candidate(settings: Settings) -> Column:
    """Return whether an event is a large placement or a cancel."""
    return is_large_placement(settings) | is_type(CANCEL)


def spoofing_group_key(settings: Settings) -> Column:
    """Return the spoofing detector's hashed group key, or null for events that it ignores."""
    return when(is_spoofing_candidate(settings), hash_group_key("order_id"))


def detect_spoofing(
    events: DataFrame, settings: Settings = DEFAULTS, hot: HotGroupSizes | None = None
) -> DataFrame:
    """Return one alert per large placement and cancel of the same order timestamped at or before the deadline."""
    pairs = find_quick_cancels(events, settings, hot)
    return pairs.select(
        "order_id", "account_id", "symbol", "latency_ms", lit(SPOOFING).alias("pattern")
    )


def find_quick_cancels(
    events: DataFrame, settings: Settings = DEFAULTS, hot: HotGroupSizes | None = None
) -> DataFrame:
    """Return the (placement, cancel) pairs that trigger spoofing alerts, with both event IDs.

    Within an order, placements are sorted by deadline and cancels by event time, so a placement matches exactly the
    cancels that precede it. The cost therefore scales with the number of alerts, not the number of possible pairs.
    """
    sort_time = unix_micros("event_time") + when(
        is_type(NEW), settings.spoof_cancel_us
    ).otherwise(0)
    candidates = events.filter(is_spoofing_candidate(settings))
    keyed = filter_valid_times(candidates).select(
        *_SUSPECT_COLUMNS,
        "event_time",
        is_type(NEW).alias("is_new"),
        sort_time.alias("at"),
    )
    order_by = ("at", "is_new", "event_id")
    placement_flag = col("is_new").cast("int")
    counts = {
        "cancels": cumulative(F.sum, 1 - placement_flag),
        "placements": cumulative(F.sum, placement_flag),
        "all_placements": over_group(F.sum, placement_flag),
    }
    timelines = (
        SkewAwareGroups.of(keyed, "order_id", like=candidates, hot=hot)
        .unique(order_by)
        .running(order_by, counts)
    )
    return (
        timelines.transform(_build_candidate_pairs)
        .rows()
        .filter(unix_micros("cancel.event_time") <= col("at"))
        .select(
            col("event_id").alias("new_event_id"),
            col("cancel.event_id").alias("cancel_event_id"),
            "order_id",
            "account_id",
            "symbol",
            millis_between("event_time", "cancel.event_time").alias("latency_ms"),
        )
    )


def find_spoofing_suspects(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return distinct large placements cancelled by the deadline, with the ``latency_ms`` to the order's first cancel."""

    def filter_quickly_cancelled(df: DataFrame) -> DataFrame:
        latency_ms = millis_between("event_time", "first_cancel")
        suspects = df.filter(is_type(NEW) & (latency_ms <= settings.spoof_cancel_ms))
        return suspects.select(
            *_TRADE_COLUMNS, latency_ms.alias("latency_ms")
        ).distinct()

    candidates = events.filter(is_spoofing_candidate(settings))
    orders = SkewAwareGroups.of(
        filter_valid_times(candidates).select(*_TRADE_COLUMNS, "event_type"),
        "order_id",
        like=candidates,
    )
    first_cancel = F.min(when(is_type(CANCEL), col("event_time")))
    return (
        orders.totals(first_cancel=first_cancel)
        .transform(filter_quickly_cancelled)
        .rows()
    )


def with_opposite_fills(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return suspects followed shortly by opposite-side fills of other orders for the same account and symbol.

    Time is bucketed by the lookahead interval, so only fills in a suspect's bucket or the next one are considered.
    Fills are summed both overall and for the suspect's own order, and the latter sum is subtracted.
    """
    lookahead_sec = settings.opposite_fill_sec
    bucket = unix_seconds(bucket_start("event_time", lookahead_sec))
    flipped_suspects = materialize(find_spoofing_suspects(events, settings)).withColumn(
        "side", opposite_side()
    )
    bucketed_suspects = flipped_suspects.filter(col("side").isNotNull()).withColumn(
        "span", explode(array(bucket, bucket + lookahead_sec))
    )
    fills = events.filter(is_type(FILL) & col("side").isin(BUY, SELL)).select(
        *_TRADE_COLUMNS
    )
    combined = union_by_name(
        bucketed_suspects, filter_valid_times(fills).withColumn("span", bucket)
    )
    groups = SkewAwareGroups.of(
        combined,
        "span",
        "account_id",
        "symbol",
        "side",
        like=[bucketed_suspects, fills.withColumn("span", bucket)],
    )
    is_suspect = col("latency_ms").isNotNull()
    suspect_groups = groups.having(
        col("is_suspected"), is_suspected=F.max(is_suspect)
    ).unique(EVENT_ORDER)

    fill_flag = when(~is_suspect, 1)
    fill_quantity = when(~is_suspect, col("quantity"))
    lookahead_us = lookahead_sec * MICROS_PER_SECOND
    with_totals = sum_over_time_range(
        suspect_groups,
        lit(True),
        0,
        lookahead_us,
        fills=fill_flag,
        shares=fill_quantity,
    )
    with_order_totals = sum_over_time_range(
        with_totals,
        is_suspect,
        0,
        lookahead_us,
        ["order_id"],
        own_fills=fill_flag,
        own_shares=fill_quantity,
    )
    return (
        with_order_totals.rows()
        .groupBy(*_SUSPECT_COLUMNS, "latency_ms")
        .agg(
            F.sum(col("fills") - col("own_fills")).alias("opposite_fills"),
            F.sum(col("shares") - col("own_shares")).alias("opposite_quantity"),
        )
        .filter("opposite_fills > 0")
    )


def _build_candidate_pairs(timelines: DataFrame) -> DataFrame:
    """Pair placements with cancels using a tiled cross join.

    An order's placements form the rows of a matrix and its cancels the columns. Each event is replicated only to tiles
    where it has a match, which bounds the collected lists by the tile size and spreads a hot order across the cluster.
    """
    is_new = col("is_new")
    cancels = col("cancels")
    placements = col("placements")
    tile_rows = when(is_new, _get_tile_ids(placements, placements)).otherwise(
        _get_tile_ids(placements + 1, col("all_placements"))
    )
    tile_columns = _get_tile_ids(when(is_new, 1).otherwise(cancels), cancels)
    return (
        timelines.filter(
            when(is_new, cancels > 0).otherwise(placements < col("all_placements"))
        )
        .withColumn("tile_row", explode(tile_rows))
        .withColumn("tile_column", explode(tile_columns))
        .groupBy("order_id", "tile_row", "tile_column")
        .agg(
            collect_list(
                when(is_new, struct("account_id", "symbol", *EVENT_ORDER, "at"))
            ).alias("placed"),
            collect_list(when(~is_new, struct(*EVENT_ORDER))).alias("pulled"),
        )
        .select("order_id", "pulled", inline("placed"))
        .withColumn("cancel", explode("pulled"))
    )


def _get_tile_ids(first: Column, last: Column) -> Column:
    """Return the IDs of the tiles covering the 1-based event positions ``first`` through ``last``."""
    return sequence(floor((first - 1) / TILE_SIZE), floor((last - 1) / TILE_SIZE))
