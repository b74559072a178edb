"""Typed readers for raw tables. By default, each table is a file or directory named ``<table>.<format>``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators.bronze import enforce_schema
from tickwarden.session import create_local_df
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder

# Reader options per format. Text formats are read as strings so the same casting rules apply to all values.
FORMAT_OPTIONS = {
    "parquet": {"mergeSchema": True},
    "orc": {"mergeSchema": True},
    "csv": {"header": True, "enforceSchema": False, "escape": '"'},
    "json": {"primitivesAsString": True},
}


@dataclass(frozen=True)
class RawData:
    """The raw input tables. Rows are not deduplicated, and unparseable dates and timestamps become null.

    ``paths`` overrides the location of any table that is not stored in ``folder`` under its default name.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMAT_OPTIONS:
            raise ValueError(
                f"the formats are {', '.join(FORMAT_OPTIONS)}, not {self.format}"
            )
        unknown_tables = self.paths.keys() - schemas.RAW_TABLES.keys()
        if unknown_tables:
            raise ValueError(f"unknown raw tables: {', '.join(sorted(unknown_tables))}")

    def path(self, table: str) -> str:
        return (
            self.paths.get(table) or f"{self.folder.rstrip('/')}/{table}.{self.format}"
        )

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a directory-based table, creating it if needed."""
        df.write.save(
            self.path(table), self.format, "append", **FORMAT_OPTIONS[self.format]
        )

    def as_delivered(self, table: str) -> DataFrame:
        """Read a table with the schema of its source files, for ingestion into bronze."""
        return self.spark.read.load(
            self.path(table), self.format, **FORMAT_OPTIONS[self.format]
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with exactly the columns and types of its declared schema."""
        schema = schemas.RAW_TABLES[table]
        if self.format == "csv":
            # With an explicit schema, the CSV reader would match columns by position rather than by name.
            return enforce_schema(self.as_delivered(table), schema).select(*schema)
        string_columns = (
            schema
            if self.format == "json"
            else schemas.RAW_STRING_COLUMNS.get(table, ())
        )
        read_schema = schemas.to_ddl(
            {**schema, **dict.fromkeys(string_columns, "string")}
        )
        return enforce_schema(
            self.spark.read.load(self.path(table), self.format, read_schema), schema
        )

    def read_or_empty(self, table: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        if self.has(table):
            return self.read(table)
        return create_local_df(
            self.spark, [], schemas.to_ddl(schemas.RAW_TABLES[table])
        )

    def order_events(self) -> DataFrame:
        return self.read("order_events")

    def order_labels(self) -> DataFrame:
        return self.read("order_labels")

    def order_stream(self) -> DataFrame:
        return self.read("order_stream")

    def trade_corrections(self) -> DataFrame:
        return self.read("trade_corrections")

    def market_bars(self) -> DataFrame:
        return self.read("market_bars")

    def intraday_bars(self) -> DataFrame:
        return self.read("intraday_bars")

    def bar_downloads(self) -> DataFrame:
        return self.read("bar_downloads")

    def securities_master(self) -> DataFrame:
        return self.read("securities_master")

    def securities_feed(self) -> DataFrame:
        return self.read("securities_feed")
