"""Streaming sources backed by directories of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.events import has_event_time
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.folders import Folder
from tickwarden.sources.schemas import Schema, to_ddl


def read_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at ``path``. ``files_per_batch`` rate-limits backlog processing."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark's file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    )


def with_watermark(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to timestamped events and set a watermark. State and rows older than the allowed lateness are dropped."""
    return events.filter(has_event_time()).withWatermark(
        "event_time", f"{settings.lateness_sec} seconds"
    )
