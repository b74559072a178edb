"""Machine learning models trained on the raw tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickwarden.models.abuse import score_holdout_orders
from tickwarden.models.forecast import fit_by_sector
from tickwarden.models.peers import assign_peer_groups
from tickwarden.operators.analytics import market_analytics
from tickwarden.operators.bars import get_latest_bars
from tickwarden.sources.raw import RawData


def abuse_classifier(
    spark: SparkSession,
    folder: str,
    score_from: datetime = datetime(2024, 3, 20, tzinfo=timezone.utc),
) -> DataFrame:
    """Score orders starting at or after ``score_from`` with an abuse classifier trained on earlier labelled orders."""
    raw = RawData(spark, folder)
    return score_holdout_orders(raw.order_events(), raw.order_labels(), score_from)


def account_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts by trading style so that each can be compared with its peers."""
    return assign_peer_groups(RawData(spark, folder).order_events())


def volatility_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress the next day's absolute log return on rolling volatility and report the fit per sector."""
    raw = RawData(spark, folder)
    return fit_by_sector(
        market_analytics(get_latest_bars(raw.market_bars()), raw.securities_master())
    )
