"""Analyst reports and dashboard queries, computed from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators import alerts, orders, reports
from tickwarden.operators.analytics import (
    last_bars,
    market_analytics,
    rolling_analytics,
)
from tickwarden.operators.bars import (
    clean_market_bars,
    get_latest_bars,
    filter_valid_bars,
)
from tickwarden.operators.executions import net_positions
from tickwarden.operators.fills import (
    build_fills,
    apply_corrections,
    compute_fill_updates,
)
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.raw import RawData
from tickwarden.sources.scratch import materialize


def alert_volume_by_pattern(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count alerts per pattern."""
    return reports.alert_volume(_build_alerts(spark, folder, settings))


def top_flagged_accounts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 accounts with the most alerts."""
    return reports.top_accounts(_build_alerts(spark, folder, settings))


def top_severity_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 50 alerts with the highest risk scores."""
    return reports.top_alerts(_build_alerts(spark, folder, settings))


def risk_score_distribution(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the risk score distribution for each pattern."""
    return reports.score_distribution(_build_alerts(spark, folder, settings))


def alert_detail(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every alert with its order date."""
    return alerts.alert_detail(
        materialize(_build_alerts(spark, folder, settings)),
        RawData(spark, folder).order_events(),
    )


def alert_daily_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate alerts by day, pattern and symbol."""
    return reports.daily_trend(alert_detail(spark, folder, settings))


def alerts_on_outlier_days(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return outlier price moves with alert metrics for the same symbol and day."""
    clean_bars = clean_market_bars(RawData(spark, folder).market_bars(), settings)
    return reports.alerts_on_outliers(clean_bars, alert_detail(spark, folder, settings))


def symbol_trend(
    spark: SparkSession,
    folder: str,
    symbol: str = "XQZETA",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the daily close, VWAP, volatility and spread for ``symbol``. Only that symbol's bars are read."""
    return reports.symbol_trend(
        rolling_analytics(
            get_latest_bars(RawData(spark, folder).market_bars()), settings
        ),
        symbol,
    )


def sector_volatility_latest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean volatility and spread per sector for the latest day."""
    raw = RawData(spark, folder)
    recent_bars = last_bars(get_latest_bars(raw.market_bars()), settings)
    analytics = market_analytics(recent_bars, raw.securities_master(), settings)
    return reports.sector_volatility(
        analytics, reports.latest_day(filter_valid_bars(raw.market_bars()))
    )


def busted_trades_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate busted trades per symbol after all corrections. Only corrected fills can be busted."""
    raw = RawData(spark, folder)
    return reports.busted_trades(
        compute_fill_updates(build_fills(raw.order_events()), raw.trade_corrections())
    )


def order_lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its time range, event counts, filled quantity, average price and final status."""
    return orders.summarize_lifecycles(RawData(spark, folder).order_events())


def account_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute event counts by type and the order-to-trade ratio per account and day."""
    return orders.daily_activity(RawData(spark, folder).order_events())


def account_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily turnover and running net position per account and symbol, after corrections."""
    raw = RawData(spark, folder)
    return net_positions(
        apply_corrections(build_fills(raw.order_events()), raw.trade_corrections())
    )


def _build_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    return alerts.surveillance_alerts(RawData(spark, folder).order_events(), settings)
