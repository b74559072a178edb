"""Market analytics and comparisons of executions with market data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.functions.clock import timestamp_literal
from tickwarden.functions.events import FILL, is_type
from tickwarden.jobs.incremental import refresh_analytics
from tickwarden.operators import executions
from tickwarden.operators.analytics import intraday_analytics, rolling_analytics
from tickwarden.operators.bars import (
    aggregate_daily_bars,
    get_latest_bars,
    flag_outliers_iteratively,
)
from tickwarden.operators.fills import build_fills, apply_corrections
from tickwarden.operators.securities import with_security_on_day
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.sources.raw import RawData


def daily_ohlcv_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate intraday bars into daily open, high, low, close and volume."""
    return aggregate_daily_bars(RawData(spark, folder).intraday_bars())


def intraday_rolling_analytics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling VWAP, volatility and spread over each symbol's intraday bars."""
    metrics = intraday_analytics(RawData(spark, folder).intraday_bars(), settings)
    return metrics.select(
        "symbol",
        "bar_time",
        "close",
        "log_return",
        "vwap",
        "volatility",
        "spread_proxy",
    )


def iterative_return_outliers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect return outliers iteratively, including those masked by a larger outlier in a single pass."""
    return flag_outliers_iteratively(
        get_latest_bars(RawData(spark, folder).market_bars()), settings
    )


def incremental_market_analytics(
    spark: SparkSession,
    folder: str,
    stored_at: datetime = datetime(2024, 3, 25, tzinfo=timezone.utc),
) -> DataFrame:
    """Store analytics for bars fetched before ``stored_at``, then return the rows refreshed by later fetches."""
    bars = RawData(spark, folder).market_bars()
    lake = Lake.temporary(spark)
    is_initial_load = col("fetched_at") < timestamp_literal(stored_at)
    lake["gold_market_analytics"].replace(
        rolling_analytics(get_latest_bars(bars.filter(is_initial_load)))
    )
    refreshed = refresh_analytics(lake, bars.filter(~is_initial_load))
    return refreshed.select("symbol", "dt", "close", "volume", "vwap", "volatility")


def executed_vwap_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compare corrected executions per symbol and day with that day's market bar."""
    raw = RawData(spark, folder)
    events = raw.order_events()
    fills = apply_corrections(build_fills(events), raw.trade_corrections())
    return executions.compare_executions_to_market(
        fills, get_latest_bars(raw.market_bars()), like=events.filter(is_type(FILL))
    )


def fills_vs_prevailing_bar(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each fill's price deviation from the last completed intraday bar to identify off-market trades."""
    raw = RawData(spark, folder)
    return executions.fills_vs_prevailing_bar(
        raw.order_events(), raw.intraday_bars(), settings
    )


def fills_point_in_time_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each fill with its security's name, sector and status as of the trade date."""
    raw = RawData(spark, folder)
    fills = raw.order_events().filter(is_type(FILL)).select("event_id", "symbol", "dt")
    enriched = with_security_on_day(
        fills.distinct(), raw.securities_master(), like=fills
    )
    return enriched.select(
        "event_id", "symbol", "dt", "valid_from", "name", "sector", "status"
    )
