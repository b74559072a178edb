"""Trade correction queries on the fills table: versioning, audit trail and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.jobs.corrections import (
    apply_corrections,
    merge_corrections,
    version_history,
)
from tickwarden.jobs.layers import store_fills
from tickwarden.operators.fills import FILL_COLUMNS, build_audit_trail, build_fills
from tickwarden.operators.wash import recheck_after_busts
from tickwarden.sources.lake import Lake
from tickwarden.sources.raw import RawData
from tickwarden.sources.tables import VERSION_COLUMN, Table


def apply_trade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each correction batch as a new table version and return all fills."""
    raw = RawData(spark, folder)
    lake = Lake.temporary(spark)
    store_fills(lake, raw.order_events())
    apply_corrections(lake, raw.trade_corrections())
    return lake["gold_fills"].read().select(*FILL_COLUMNS)


def fills_as_of_version(
    spark: SparkSession, folder: str, version: int = 3
) -> DataFrame:
    """Merge all corrections into the fills table, then time travel to ``version``, capped at the latest version."""
    table = store_corrected_fills(RawData(spark, folder), Lake.temporary(spark))
    return (
        table.read(min(version, table.versions()[-1].number))
        .select(*FILL_COLUMNS)
        .drop("event_time", "dt")
    )


def fills_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operation and row counts for each version of the fills table."""
    return version_history(
        store_corrected_fills(RawData(spark, folder), Lake.temporary(spark))
    )


def fills_compact_history(
    spark: SparkSession, folder: str, version: int = 3
) -> DataFrame:
    """Compact all versions up to ``version`` into a new base snapshot and return the remaining history."""
    table = store_corrected_fills(RawData(spark, folder), Lake.temporary(spark))
    table.compact(min(version, table.versions()[-1].number))
    table.reclaim()
    return table.history().select(
        "event_id", col(VERSION_COLUMN).alias("version"), "quantity", "is_busted"
    )


def correction_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fill's values before and after every batch that corrects it, along with unmatched corrections."""
    raw = RawData(spark, folder)
    return build_audit_trail(build_fills(raw.order_events()), raw.trade_corrections())


def wash_alerts_after_busts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wash-trade alert and whether it still applies after excluding busted trades."""
    raw = RawData(spark, folder)
    return recheck_after_busts(raw.order_events(), raw.trade_corrections())


def store_corrected_fills(raw: RawData, lake: Lake) -> Table:
    """Write the fills table and merge each correction batch as a new version."""
    store_fills(lake, raw.order_events())
    return merge_corrections(lake["gold_fills"], raw.trade_corrections()).table
