"""Schemas for the input tables (after casting) and the warehouse."""

from collections.abc import Mapping

Schema = Mapping[str, str]

_OHLCV_FIELDS = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}
_SECURITY_ATTRIBUTES = {"name": "string", "sector": "string", "status": "string"}

EVENT = {
    "event_id": "string",
    "order_id": "string",
    "account_id": "string",
    "symbol": "string",
    "event_type": "string",
    "side": "string",
    "price": "double",
    "quantity": "bigint",
    "event_time": "timestamp",
}

MARKET_BARS = {
    "symbol": "string",
    "dt": "date",
    **_OHLCV_FIELDS,
    "fetched_at": "timestamp",
}
INTRADAY_BARS = {
    "symbol": "string",
    "bar_time": "timestamp",
    **_OHLCV_FIELDS,
    "fetched_at": "timestamp",
}
BAR_DOWNLOADS = {
    "download_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

ORDER_EVENTS = {**EVENT, "dt": "date", "parent_order_id": "string"}
ORDER_DELIVERIES = {**ORDER_EVENTS, "delivery_no": "bigint"}
ORDER_STREAM = {**EVENT, "file_no": "int"}
ORDER_LABELS = {"order_id": "string", "label": "string", "pattern": "string"}
TRADE_CORRECTIONS = {
    "correction_id": "bigint",
    "batch_no": "int",
    "event_id": "string",
    "quantity": "bigint",
    "is_busted": "boolean",
    "reason": "string",
}
SIMPLE_CORRECTIONS = {
    "event_id": "string",
    "quantity": "bigint",
    "is_busted": "boolean",
}

SECURITIES_MASTER = {
    "symbol": "string",
    **_SECURITY_ATTRIBUTES,
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}
SECURITIES_FEED = {"symbol": "string", "as_of": "date", **_SECURITY_ATTRIBUTES}
SECURITIES_LIST = {"symbol": "string", **_SECURITY_ATTRIBUTES}

RAW_TABLES = {
    "market_bars": MARKET_BARS,
    "intraday_bars": INTRADAY_BARS,
    "bar_downloads": BAR_DOWNLOADS,
    "order_events": ORDER_EVENTS,
    "order_deliveries": ORDER_DELIVERIES,
    "order_stream": ORDER_STREAM,
    "order_labels": ORDER_LABELS,
    "trade_corrections": TRADE_CORRECTIONS,
    "securities_master": SECURITIES_MASTER,
    "securities_feed": SECURITIES_FEED,
    "securities_list": SECURITIES_LIST,
}

# Columns that feeds deliver as strings even in typed file formats.
RAW_STRING_COLUMNS = {
    "order_events": ("event_time", "dt"),
    "order_deliveries": ("event_time", "dt"),
    "market_bars": ("dt",),
}

WAREHOUSE_ANALYTICS = {
    "dt": "date",
    "symbol": "string",
    "close": "double",
    "volume": "bigint",
    "vwap": "double",
    "volatility": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
