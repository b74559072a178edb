"""Cleaning and auditing of price bars.

Repeated fetches are deduplicated by a partial aggregation before any shuffle. After that a symbol has at most one bar
per calendar day, so its window partition stays small regardless of the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)

from tickwarden.functions.clock import utc_date
from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.settings import DEFAULTS, Settings

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

_MIN_FETCH_TIME = -(2**63)


def daily_bar_window() -> WindowSpec:
    """Return a window over cleaned daily bars, partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("dt")


def filter_valid_bars(bars: DataFrame, period_col: str = "dt") -> DataFrame:
    """Keep the bars with a non-null ``period_col``, close and volume."""
    return bars.filter(
        col(period_col).isNotNull()
        & col("close").isNotNull()
        & col("volume").isNotNull()
    )


def get_latest_bars(bars: DataFrame, period_col: str = "dt") -> DataFrame:
    """Return the latest valid bar per symbol and ``period_col``. An invalid refetch never replaces a valid bar."""
    fetch_order = coalesce(unix_micros("fetched_at"), lit(_MIN_FETCH_TIME))
    if "line_no" in bars.columns:
        # Break ties on fetch time: prefer the regular feed, then the last line of the last downloaded file.
        fetch_order = struct(
            fetch_order,
            col("line_no").isNull(),
            *sorted({"download_id", "line_no"} & set(bars.columns)),
        )
    latest_values = [
        max_by(name, fetch_order).alias(name)
        for name in OHLCV_COLUMNS
        if name in bars.columns
    ]
    return (
        filter_valid_bars(bars, period_col)
        .groupBy("symbol", period_col)
        .agg(*latest_values, F.max("fetched_at").alias("fetched_at"))
    )


def with_daily_returns(clean_bars: DataFrame) -> DataFrame:
    """Add the relative change from the symbol's previous close; null for its first bar or after a zero close."""
    prev_close = lag("close").over(daily_bar_window())
    return clean_bars.withColumn(
        "daily_return", try_divide(col("close") - prev_close, prev_close)
    )


def clean_market_bars(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate daily bars and add returns. Outliers are flagged, not dropped, since one may be a real crash."""
    threshold = settings.outlier_deviations * stddev_samp("daily_return").over(
        Window.partitionBy("symbol")
    )
    is_outlier = coalesce(F.abs("daily_return") > threshold, lit(False))
    return with_daily_returns(get_latest_bars(bars)).withColumn(
        "is_outlier", is_outlier
    )


def flag_outliers_iteratively(
    clean_bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repeat the outlier test, excluding returns already flagged, until it finds no new outliers.

    Each round removes the largest remaining absolute returns, so the remainder is always the n smallest. A running
    standard deviation ordered by magnitude therefore gives the threshold of every possible round, and a single
    descending scan selects those that apply. No round needs another pass over the data.
    """
    sorted_returns = sort_array(
        collect_list(struct("size", "dt", "limit", "daily_return")), asc=False
    )
    initial_state = struct(
        lit(True).alias("going"), array().cast("array<double>").alias("limits")
    )
    exceeded = transform("limits", lambda threshold: col("size") > threshold)
    return (
        _get_outlier_candidates(clean_bars, settings)
        .groupBy("symbol")
        .agg(sorted_returns.alias("moves"))
        .withColumn(
            "limits",
            aggregate(
                "moves",
                initial_state,
                _next_outlier_threshold,
                lambda walk: walk.limits,
            ),
        )
        .select("symbol", "limits", inline("moves"))
        .select(
            "symbol",
            "dt",
            "daily_return",
            array_position(exceeded, True).cast("int").alias("flagged_round"),
        )
        .filter(col("flagged_round") > 0)
    )


def _get_outlier_candidates(clean_bars: DataFrame, settings: Settings) -> DataFrame:
    """Select the few returns that could be outliers, each with the threshold (``limit``) of a round starting at it.

    The descending scan never passes a return that is within its own threshold and those of all larger returns.
    """
    running_window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = running_window.orderBy("size", "dt")
    desc_window = running_window.orderBy(desc("size"), desc("dt"))
    return (
        with_daily_returns(clean_bars)
        .filter(col("daily_return").isNotNull())
        .withColumn("size", F.abs("daily_return"))
        .withColumn(
            "limit",
            settings.outlier_deviations * stddev_samp("daily_return").over(asc_window),
        )
        .withColumn("stands_out", col("size") > F.min("limit").over(desc_window))
        .withColumn("is_reachable", F.min("stands_out").over(desc_window))
        .filter("is_reachable")
    )


def _next_outlier_threshold(walk: Column, move: Column) -> Column:
    """Update the accumulator ``walk`` with the next daily return, ``move``.

    A return above the current threshold is already flagged. Any other starts a new round or ends the scan.
    """
    is_unchanged = ~walk.going | (move["size"] > try_element_at(walk.limits, lit(-1)))
    starts_round = coalesce(move["size"] > move["limit"], lit(False))
    thresholds = when(starts_round, array_append(walk.limits, move["limit"])).otherwise(
        walk.limits
    )
    return when(is_unchanged, walk).otherwise(
        struct(starts_round.alias("going"), thresholds.alias("limits"))
    )


def find_missing_days(bars: DataFrame) -> DataFrame:
    """Find the ranges of trading days missing between consecutive bars of each symbol.

    A trading day is one on which any symbol has a bar. That calendar has only one row per date, so it is numbered in
    a single task and broadcast.
    """
    symbol_dates = filter_valid_bars(bars).select("symbol", "dt")
    date_window = Window.orderBy("dt")
    calendar = (
        symbol_dates.select("dt")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(date_window),
                "day_before": lag("dt").over(date_window),
                "day_after": lead("dt").over(date_window),
            }
        )
    )
    gaps = (
        symbol_dates.distinct()
        .join(broadcast(calendar), "dt")
        .select(
            "symbol",
            lag("day_after").over(daily_bar_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(daily_bar_window()) - 1).alias(
                "missing_days"
            ),
        )
    )
    return gaps.filter(col("missing_days") > 0)


def find_revisions(bars: DataFrame) -> DataFrame:
    """Find the fetches whose close or volume differs from the previous fetch of the same bar."""
    fetches = filter_valid_bars(bars).select(
        "symbol", "dt", "fetched_at", "close", "volume"
    )
    daily_groups = SkewAwareGroups.of(fetches, "symbol", "dt", like=bars).unique(
        ["fetched_at"]
    )

    def with_previous_values(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "old_close": lag("close").over(window),
                "old_volume": lag("volume").over(window),
            }
        )

    lagged = daily_groups.trailing(["fetched_at"], 1, with_previous_values).rows()
    return lagged.filter(
        (col("close") != col("old_close")) | (col("volume") != col("old_volume"))
    ).select(
        "symbol",
        "dt",
        "fetched_at",
        "old_close",
        col("close").alias("new_close"),
        "old_volume",
        col("volume").alias("new_volume"),
    )


def aggregate_daily_bars(intraday_bars: DataFrame) -> DataFrame:
    """Aggregate intraday bars into daily OHLCV bars by UTC date."""
    return (
        get_latest_bars(intraday_bars, "bar_time")
        .groupBy("symbol", utc_date("bar_time").alias("dt"))
        .agg(
            min_by("open", "bar_time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "bar_time").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("bar_count"),
        )
    )
