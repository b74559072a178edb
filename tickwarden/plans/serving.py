"""Serving layer for analysts and dashboards: SQL views over the lake, and the warehouse tables."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.functions.clock import timestamp_literal
from tickwarden.jobs import layers
from tickwarden.jobs.corrections import apply_corrections
from tickwarden.jobs.serving import register_tables
from tickwarden.jobs.warehouse import load_warehouse, refresh_daily_summary
from tickwarden.operators.analytics import rolling_analytics
from tickwarden.operators.bars import get_latest_bars
from tickwarden.operators.reports import table_sizes
from tickwarden.session import run_concurrently
from tickwarden.settings import REPORT_ONLY
from tickwarden.sources.lake import Lake
from tickwarden.sources.raw import RawData


def register_serving_tables(
    spark: SparkSession, folder: str, database: str = "tickwarden_preview"
) -> DataFrame:
    """Write and register the serving tables, apply fill corrections, and count each table's rows via the catalog."""
    raw = RawData(spark, folder)
    lake = Lake.temporary(spark)
    events = raw.order_events()
    run_concurrently(
        spark,
        lambda: layers.store_order_tables(lake, events, REPORT_ONLY),
        lambda: layers.store_analytics(
            lake, get_latest_bars(raw.market_bars()), raw.securities_master()
        ),
    )
    view_names = register_tables(lake, database)
    apply_corrections(lake, raw.trade_corrections())
    views = run_concurrently(
        spark,
        *[
            partial(spark.table, qualified_name)
            for qualified_name in view_names.values()
        ],
    )
    return table_sizes(dict(zip(view_names, views, strict=True)))


def warehouse_upsert(
    spark: SparkSession,
    folder: str,
    first_load: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
    reload_from: date = date(2024, 2, 15),
) -> DataFrame:
    """Load the warehouse from bars fetched before ``first_load``, then upsert dates from ``reload_from`` onwards."""
    bars = RawData(spark, folder).market_bars()
    lake = Lake.temporary(spark)
    load_warehouse(
        lake,
        rolling_analytics(
            get_latest_bars(
                bars.filter(col("fetched_at") < timestamp_literal(first_load))
            )
        ),
    )
    load_warehouse(
        lake, rolling_analytics(get_latest_bars(bars)).filter(col("dt") >= reload_from)
    )
    return lake["warehouse_market_analytics"].read()


def daily_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the summary table of VWAP and volatility per day and symbol."""
    analytics = rolling_analytics(get_latest_bars(RawData(spark, folder).market_bars()))
    return refresh_daily_summary(Lake.temporary(spark), analytics)
