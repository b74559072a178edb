"""Queries that write and read back the bronze, silver and gold tables, individually or through the full batch job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.jobs import layers
from tickwarden.jobs.batch import run_batch
from tickwarden.jobs.downloads import land_downloads
from tickwarden.jobs.incremental import (
    IncrementalOrderLoad,
    create_order_tables,
    run_increment,
)
from tickwarden.jobs.reports import curated_sizes, order_outcomes
from tickwarden.operators.bars import get_latest_bars
from tickwarden.operators.bronze import enforce_schema
from tickwarden.operators.fills import FILL_COLUMNS
from tickwarden.operators.orders import sequence_events
from tickwarden.operators.securities import latest_snapshot
from tickwarden.operators.sieves import Sieve
from tickwarden.session import run_concurrently
from tickwarden.settings import DEFAULTS, REPORT_ONLY, Settings
from tickwarden.sources import schemas
from tickwarden.sources.lake import Lake
from tickwarden.sources.raw import RawData
from tickwarden.sources.scratch import materialize, create_temp_dir


def batch_run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full batch job with report-only quality gates and return row and symbol counts per curated table."""
    lake = Lake.temporary(spark)
    run_batch(RawData(spark, folder), lake, REPORT_ONLY)
    return curated_sizes(lake)


def batch_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery by stopping the batch job after silver and rerunning it. Only bronze reflects the second load."""
    raw = RawData(spark, folder)
    lake_root = create_temp_dir(spark, "lake")
    run_batch(raw, Lake(spark, lake_root), REPORT_ONLY, last_layer="silver")
    reopened_lake = Lake(spark, lake_root)
    run_batch(raw, reopened_lake, REPORT_ONLY)
    return curated_sizes(reopened_lake)


def conform_bar_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest downloaded price files into a raw folder and conform them to the market bars schema."""
    landing_zone = RawData(spark, create_temp_dir(spark, "raw"))
    land_downloads(RawData(spark, folder).bar_downloads(), landing_zone)
    return enforce_schema(
        landing_zone.as_delivered("market_bars"), schemas.MARKET_BARS
    ).drop("fetched_at")


def bronze_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw daily bars, cast to the bronze schema."""
    raw_bars = RawData(spark, folder).as_delivered("market_bars")
    return layers.land_market(Lake.temporary(spark), raw_bars).select(
        *schemas.MARKET_BARS
    )


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw order events, cast to the bronze schema."""
    raw_events = RawData(spark, folder).as_delivered("order_events")
    return layers.land_orders(Lake.temporary(spark), raw_events).select(
        *schemas.ORDER_EVENTS
    )


def silver_market(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest valid bar per symbol and day, with its daily return and outlier flag."""
    silver_bars = layers.store_market(
        Lake.temporary(spark), RawData(spark, folder).market_bars(), settings
    )
    return silver_bars.drop("fetched_at")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated order events with a per-order sequence number and final order status."""
    silver_events = layers.store_orders(
        Lake.temporary(spark), RawData(spark, folder).order_events(), REPORT_ONLY
    )
    return silver_events.drop("is_placed")


def silver_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the securities history after merging the feed's latest snapshot."""
    raw = RawData(spark, folder)
    snapshot = latest_snapshot(raw.securities_feed())
    return layers.store_securities(
        Lake.temporary(spark), snapshot, raw.securities_master()
    )


def securities_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the securities history after merging every feed snapshot in date order."""
    raw = RawData(spark, folder)
    return layers.store_securities(
        Lake.temporary(spark), raw.securities_feed(), raw.securities_master()
    )


def gold_market_analytics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rolling VWAP, volatility and spread per symbol and day, enriched with the security's name and sector."""
    raw = RawData(spark, folder)
    lake = Lake.temporary(spark)
    analytics = layers.store_analytics(
        lake, get_latest_bars(raw.market_bars()), raw.securities_master(), settings
    )
    return analytics.drop("fetched_at")


def gold_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated fills before any corrections are applied."""
    return layers.store_fills(
        Lake.temporary(spark), RawData(spark, folder).order_events()
    ).select(*FILL_COLUMNS)


def gold_surveillance_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scored alerts from the spoofing, wash-trade and rapid-ordering detectors."""
    return layers.store_alerts(
        Lake.temporary(spark), RawData(spark, folder).order_events(), settings
    )


def incremental_silver_orders(
    spark: SparkSession, folder: str, second_from: date = date(2024, 3, 18)
) -> DataFrame:
    """Load the events booked before ``second_from``, upsert the rest, and return the inserted and updated rows."""
    initial_batch, incremental_batch = _split_into_landings(
        RawData(spark, folder), second_from
    )
    lake = Lake.temporary(spark)
    lake["silver_orders"].replace(sequence_events(initial_batch))
    changes = (
        IncrementalOrderLoad(lake, incremental_batch, REPORT_ONLY)
        .merge()
        .filter(col("change_type").isin("insert", "update"))
    )
    return changes.select(
        "event_id", "order_id", "sequence_no", "final_status", "change_type"
    )


def incremental_surveillance_alerts(
    spark: SparkSession, folder: str, second_from: date = date(2024, 3, 28)
) -> DataFrame:
    """Load the events booked before ``second_from``, upsert the rest, and return the refreshed alerts."""
    (initial_batch, incremental_batch), lake = _split_into_landings(
        RawData(spark, folder), second_from
    ), Lake.temporary(spark)
    layers.store_alerts(lake, layers.store_orders(lake, initial_batch, REPORT_ONLY))
    incremental_load = IncrementalOrderLoad(
        lake, materialize(incremental_batch), REPORT_ONLY
    )
    incremental_load.merge()
    return incremental_load.refresh_alerts()


def incremental_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries through to gold in order and summarize each order's events, status, fills and alerts.

    Redelivered events are deduplicated by ``event_id``, keeping the earliest delivery.
    """
    deliveries = RawData(spark, folder).as_delivered("order_deliveries")
    lake = Lake.temporary(spark)
    create_order_tables(lake)
    for index, (delivery_no,) in enumerate(
        sorted(deliveries.select("delivery_no").distinct().collect())
    ):
        batch = layers.land_orders(
            lake, deliveries.filter(col("delivery_no") == delivery_no)
        )
        if index:
            previous_ids = deliveries.filter(col("delivery_no") < delivery_no).select(
                col("event_id").cast("string")
            )
            seen_ids = Sieve.of(batch, "event_id").passing(previous_ids).distinct()
            batch = materialize(
                batch.join(materialize(seen_ids), "event_id", "left_anti")
            )
        IncrementalOrderLoad(lake, batch, REPORT_ONLY).carry_to_gold()
    return order_outcomes(lake)


def price_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each symbol's history from downloaded price files and return the stored bars with their analytics."""
    raw = RawData(spark, folder)
    lake = Lake.temporary(spark)
    landing_dir = create_temp_dir(spark, "raw")
    landing_zone = RawData(
        spark, landing_dir, paths={"market_bars": f"{landing_dir}/price_history"}
    )

    def load_initial_bars() -> None:
        clean_bars = layers.store_market(
            lake, layers.land_market(lake, raw.as_delivered("market_bars"))
        )
        layers.store_analytics(lake, clean_bars, raw.securities_master())

    run_concurrently(
        spark,
        load_initial_bars,
        lambda: lake["silver_securities"].replace(raw.securities_master()),
        lambda: land_downloads(raw.bar_downloads(), landing_zone),
    )
    run_increment(landing_zone, lake, REPORT_ONLY)
    bars = (
        lake["silver_market"]
        .read()
        .select("symbol", "dt", "close", "volume", "daily_return", "is_outlier")
    )
    analytics = lake["gold_market_analytics"].read()
    return bars.join(
        analytics.select(
            "symbol", "dt", "vwap", "volatility", "spread_proxy", "sector"
        ),
        ["symbol", "dt"],
    )


def _split_into_landings(
    raw: RawData, second_from: date
) -> tuple[DataFrame, DataFrame]:
    in_initial_batch = (col("dt") < second_from).eqNullSafe(True)
    return raw.order_events().filter(in_initial_batch), raw.order_events().filter(
        ~in_initial_batch
    )
