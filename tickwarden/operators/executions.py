"""Compare executed trades with market data and aggregate them into positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tickwarden.functions.clock import MICROS_PER_SECOND, utc_date
from tickwarden.functions.events import BUY, FILL, SELL, is_type, on_side, total
from tickwarden.operators.bars import get_latest_bars
from tickwarden.operators.merging import union_by_name
from tickwarden.operators.scans import cumulative
from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.operators.timelines import filter_valid_times
from tickwarden.settings import DEFAULTS, Settings

BASIS_POINTS = 10_000


def compare_executions_to_market(
    fills: DataFrame, clean_bars: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Compute executed VWAP, participation rate and the count of fills outside the day's range, per symbol and day."""
    valid_fills = fills.filter(
        "NOT is_busted AND price IS NOT NULL AND quantity > 0 AND dt IS NOT NULL"
    )
    daily_groups = SkewAwareGroups.of(
        valid_fills.select("symbol", "dt", "price", "quantity"),
        "symbol",
        "dt",
        like=like,
    )
    price = col("price")
    total_quantity = F.sum("quantity")
    off_range_count = count_if((price < col("low")) | (price > col("high")))
    return (
        daily_groups.lookup(
            clean_bars.select("symbol", "dt", "low", "high", "close", "volume")
        )
        .rows()
        .groupBy("symbol", "dt")
        .agg(
            count("*").alias("fill_count"),
            total_quantity.alias("executed_quantity"),
            (F.sum(price * col("quantity")) / total_quantity).alias("executed_vwap"),
            F.max("close").alias("market_close"),
            try_divide(total_quantity, F.max("volume")).alias("participation"),
            when(count("close") > 0, off_range_count).alias("off_range_fills"),
        )
    )


def fills_vs_prevailing_bar(
    events: DataFrame, intraday_bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each priced fill with the latest completed bar of the same symbol and day, using an as-of join.

    Fills and bars are sorted into one timeline and the latest bar is forward-filled, which avoids a range join.
    """
    fills = events.filter(is_type(FILL) & col("price").isNotNull())
    fill_day = utc_date("event_time").alias("day")
    bar_day = utc_date("bar_time").alias("day")
    trades = filter_valid_times(fills).select(
        "symbol",
        fill_day,
        unix_micros("event_time").alias("at"),
        "event_id",
        "event_time",
        "price",
    )
    bar_end_us = unix_micros("bar_time") + settings.bar_length_sec * MICROS_PER_SECOND
    bars = get_latest_bars(intraday_bars, "bar_time").select(
        "symbol",
        bar_day,
        bar_end_us.alias("at"),
        struct("bar_time", col("close").alias("bar_close")).alias("bar"),
    )
    key_dfs = [
        fills.select("symbol", fill_day),
        intraday_bars.select("symbol", bar_day),
    ]
    daily_groups = SkewAwareGroups.of(
        union_by_name(trades, bars), "symbol", "day", like=key_dfs
    )
    # A bar has a null event id, so it sorts before any fills at its exact end time.
    sort_cols = ("at", "event_id")
    timeline = (
        daily_groups.unique(sort_cols)
        .running(sort_cols, {"prevailing": cumulative(F.max, col("bar"))})
        .rows()
    )
    deviation_bps = try_divide(
        BASIS_POINTS * (col("price") - col("bar_close")), col("bar_close")
    )
    return (
        timeline.filter("event_id IS NOT NULL AND prevailing IS NOT NULL")
        .select("event_id", "symbol", "event_time", "price", "prevailing.*")
        .withColumn("deviation_bps", deviation_bps)
    )


def net_positions(fills: DataFrame) -> DataFrame:
    """Compute daily bought and sold quantities and the running net position. The window has only one row per day."""
    bought, sold = (total(when(on_side(side), col("quantity"))) for side in (BUY, SELL))
    daily_totals = (
        fills.filter("NOT is_busted AND quantity IS NOT NULL AND dt IS NOT NULL")
        .filter(col("side").isin(BUY, SELL))
        .groupBy("account_id", "symbol", "dt")
        .agg(bought.alias("bought"), sold.alias("sold"))
    )
    running_window = (
        Window.partitionBy("account_id", "symbol")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn(
        "net_position", F.sum(col("bought") - col("sold")).over(running_window)
    )
