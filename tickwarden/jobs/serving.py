"""Job that exposes the curated tables to analysts as SQL views."""

from __future__ import annotations

from functools import partial

from tickwarden.session import run_concurrently
from tickwarden.sources.folders import Folder
from tickwarden.sources.lake import Lake
from tickwarden.sources.schemas import quoted
from tickwarden.sources.views import create_view

DATABASE = "tickwarden"

SERVED_TABLES = {
    "market_analytics": "gold_market_analytics",
    "fills": "gold_fills",
    "surveillance_alerts": "gold_surveillance_alerts",
    "orders": "silver_orders",
}


def register_tables(lake: Lake, database: str = DATABASE) -> dict[str, str]:
    """Register the served tables as views in the session catalog, and return their qualified names.

    The views reflect later writes automatically, so they only need to be registered again after a schema change.
    """
    location = (
        Folder(lake.spark, f"{lake.root}/serving")
        .uri()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'"
    )
    run_concurrently(
        lake.spark,
        *[
            partial(create_view, lake[table], database, name)
            for name, table in SERVED_TABLES.items()
        ],
    )
    return {name: f"{quoted(database)}.{name}" for name in SERVED_TABLES}
