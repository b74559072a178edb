"""Data lake table definitions and their paths under the lake root."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tickwarden.sources.layouts import TableLayout
from tickwarden.sources.scratch import create_temp_dir
from tickwarden.sources.tables import Table

# Partition by day and sort by symbol within each file. Partitioning by symbol as well
# would produce one small file per symbol per day.
_DAILY_PARTITIONING = {"partition_by": ("dt",), "sort_by": ("symbol",)}
# Cluster warehouse tables by symbol and sort by date to match the dashboards' access pattern.
_SYMBOL_CLUSTERED_LAYOUT = TableLayout(cluster_by=("symbol",), sort_by=("dt",))
# Events already processed by a streaming job. Each micro-batch reads only the hourly partitions it covers.
_LEDGER_LAYOUT = TableLayout(partition_by=("hour",), sort_by=("event_time",))

CURATED_TABLES = {
    "bronze_market": TableLayout(**_DAILY_PARTITIONING, yearly=True, as_delivered=True),
    "bronze_orders": TableLayout(partition_by=("dt",), as_delivered=True),
    "silver_market": TableLayout(
        key=("symbol", "dt"), **_DAILY_PARTITIONING, yearly=True
    ),
    # Each detector filters on event type, so sorting by it lets scans skip irrelevant Parquet pages.
    "silver_orders": TableLayout(
        key=("event_id",), partition_by=("dt",), sort_by=("event_type", "symbol")
    ),
    "silver_securities": TableLayout(sort_by=("symbol", "valid_from")),
    "gold_market_analytics": TableLayout(
        key=("symbol", "dt"), **_DAILY_PARTITIONING, yearly=True
    ),
    "gold_fills": TableLayout(key=("event_id",), **_DAILY_PARTITIONING),
    "gold_surveillance_alerts": TableLayout(partition_by=("pattern",)),
}

TABLES = CURATED_TABLES | {
    "reports_detection": TableLayout(),
    "warehouse_market_analytics": _SYMBOL_CLUSTERED_LAYOUT,
    "warehouse_staging": _SYMBOL_CLUSTERED_LAYOUT,
    "warehouse_daily_summary": _SYMBOL_CLUSTERED_LAYOUT,
    "live_events": _LEDGER_LAYOUT,
    "live_file_times": TableLayout(),
    "live_late_arrivals": TableLayout(key=("event_id",)),
    "live_order_counts": TableLayout(key=("window_start", "symbol")),
    "live_sessions": TableLayout(sort_by=("account_id", "symbol")),
    "live_order_status": TableLayout(sort_by=("order_id",)),
    "live_sector_turnover": TableLayout(sort_by=("minute_start",)),
    "live_spoofing": TableLayout(key=("new_event_id", "cancel_event_id")),
    "live_bursts": TableLayout(key=("account_id", "symbol", "bucket_start")),
    "live_wash_trades": TableLayout(
        key=("order_id", "account_id", "symbol", "bucket_start", "price")
    ),
    "seen_sessions": _LEDGER_LAYOUT,
    "seen_order_status": _LEDGER_LAYOUT,
    "seen_sector_turnover": _LEDGER_LAYOUT,
    "seen_spoofing": _LEDGER_LAYOUT,
    "seen_bursts": _LEDGER_LAYOUT,
    "seen_wash_trades": _LEDGER_LAYOUT,
}


class Lake:
    """A collection of tables under one root. ``lake["gold_fills"]`` is stored at ``<root>/gold/fills``.

    ``layer_roots`` overrides the root per layer: ``{"gold": "s3a://curated"}`` stores it at ``s3a://curated/fills``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layer_roots: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layer_roots = {
            layer: path.rstrip("/") for layer, path in (layer_roots or {}).items()
        }
        self._tables: dict[str, Table] = {}
        unknown_layers = self._layer_roots.keys() - {
            name.partition("_")[0] for name in TABLES
        }
        if unknown_layers:
            raise ValueError(f"unknown layers: {', '.join(sorted(unknown_layers))}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch directory. It is deleted when the application exits."""
        return cls(spark, create_temp_dir(spark, "lake"))

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables.setdefault(
                name, Table(self.spark, self.path(name), TABLES[name])
            )
        return self._tables[name]

    def path(self, name: str) -> str:
        layer, _, table_name = name.partition("_")
        layer_root = self._layer_roots.get(layer, f"{self.root}/{layer}")
        return f"{layer_root}/{table_name}"
