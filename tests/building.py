"""Builders for small test inputs. All accounts, orders and prices in the tests are synthetic."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources import schemas

# Aligned with the boundaries of 10, 30, 45 and 60 second buckets.
START = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count()


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def date_at(day_offset: int) -> date:
    return START.date() + timedelta(days=day_offset)


def make_event(
    order_id: str, event_type: str, seconds: float | None, **overrides: object
) -> dict:
    """Build an order event ``seconds`` after ``START``, with a monotonically increasing event ID."""
    return {
        "event_id": f"E{next(_id_counter):07d}",
        "order_id": order_id,
        "account_id": "A",
        "symbol": "S",
        "event_type": event_type,
        "side": "BUY",
        "price": 10.0,
        "quantity": 100,
        "event_time": None if seconds is None else time_at(seconds),
        "dt": date_at(0),
        "file_no": 1,
    } | overrides


def make_large_event_log(
    spark: SparkSession, num_events: int, days: int = 1
) -> DataFrame:
    """Build ``num_events`` events in two partitions, as NEW/FILL pairs booked round-robin across ``days`` days."""
    return spark.range(num_events, numPartitions=2).selectExpr(
        "concat('B', id) AS event_id",
        "concat('O', id div 2) AS order_id",
        "concat('A', id div 2 % 997) AS account_id",
        "concat('S', id div 2 % 499) AS symbol",
        "if(id % 2 = 0, 'NEW', 'FILL') AS event_type",
        "'BUY' AS side",
        "double(10 + id % 89) AS price",
        "100L AS quantity",
        f"timestamp_millis({int(START.timestamp()) * 1000} + id * 10) AS event_time",
        f"date_add(DATE '{date_at(0)}', int(id div 2 % {days})) AS dt",
        "string(NULL) AS parent_order_id",
    )


def make_bar(day_offset: int, close: float | None, **overrides: object) -> dict:
    """Build a daily bar ``day_offset`` days after ``START``."""
    prices = {"open": close, "high": close, "low": close, "close": close}
    return {
        "symbol": "S",
        "dt": date_at(day_offset),
        **prices,
        "volume": 100,
        "fetched_at": START,
    } | overrides


def make_correction(
    correction_id: int,
    batch_no: int,
    event_id: str,
    quantity: int | None,
    is_busted: bool = False,
) -> dict:
    return dict(
        zip(
            schemas.TRADE_CORRECTIONS,
            (correction_id, batch_no, event_id, quantity, is_busted),
        )
    )


def make_arrow_table(rows: Iterable[Mapping], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def frame(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: schemas.Schema = schemas.ORDER_EVENTS,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def deliver(folder: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to a raw table, storing dates and timestamps as strings where the source feed does."""
    string_columns = schemas.RAW_STRING_COLUMNS.get(table, ())
    raw_rows = [
        {**row, **{name: str(row[name]) for name in string_columns}} for row in rows
    ]
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    raw_schema = {
        **schemas.RAW_TABLES[table],
        **dict.fromkeys(string_columns, "string"),
    }
    pq.write_table(
        make_arrow_table(raw_rows, raw_schema), path / f"{uuid.uuid4().hex}.parquet"
    )
    return str(path)
