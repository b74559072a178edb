"""Schema enforcement and lineage for raw data ingested into the bronze layer."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tickwarden.functions.parsing import iso_date, iso_instant
from tickwarden.sources import schemas

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
REJECTED_BY = "_rejected_by"


def enforce_schema(df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Cast columns to the types in ``schema``. Invalid values become null, and extra columns pass through."""
    source_types = dict(df.dtypes)
    missing = [name for name in schema if name not in source_types]
    if missing:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
    casts = {
        name: _safe_cast(col(name), source_types[name], dtype)
        for name, dtype in schema.items()
        if source_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file path. The path is empty for DataFrames built in memory."""
    try:
        source_file = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        source_file = lit("")
    return df.withColumns({INGESTED_AT: current_timestamp(), SOURCE_FILE: source_file})


def to_bronze_market(raw_df: DataFrame) -> DataFrame:
    """Return typed daily bars with lineage. A missing ``fetched_at`` column defaults to the ingestion time."""
    df = with_lineage(raw_df)
    if "fetched_at" not in raw_df.columns:
        df = df.withColumn("fetched_at", col(INGESTED_AT))
    return enforce_schema(df, schemas.MARKET_BARS)


def to_bronze_orders(raw_df: DataFrame) -> DataFrame:
    """Return typed order events with lineage. A feed without order chains may omit ``parent_order_id``."""
    df = with_lineage(raw_df)
    if "parent_order_id" not in raw_df.columns:
        df = df.withColumn("parent_order_id", lit(None))
    return enforce_schema(df, schemas.ORDER_EVENTS)


def mark_rejected(df: DataFrame, reason: str | None) -> DataFrame:
    """Tag every row of a batch with its rejection ``reason``, if there is one."""
    return df.withColumn(REJECTED_BY, lit(reason)) if reason else df


def filter_accepted(bronze_df: DataFrame) -> DataFrame:
    """Filter out the rows of rejected batches."""
    return (
        bronze_df.filter(col(REJECTED_BY).isNull())
        if REJECTED_BY in bronze_df.columns
        else bronze_df
    )


def _safe_cast(value: Column, source_type: str, target_type: str) -> Column:
    if target_type == "timestamp" and source_type in ("string", "timestamp_ntz"):
        return iso_instant(value.cast("string"))
    if target_type == "date" and source_type == "string":
        return iso_date(value)
    return (
        value.cast(target_type)
        if source_type == "void"
        else value.try_cast(target_type)
    )
