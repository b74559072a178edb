"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwarden.plans import (
    audits,
    corrections,
    dashboards,
    layers,
    learning,
    live,
    market,
    serving,
    surveillance,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        layers,
        surveillance,
        market,
        corrections,
        dashboards,
        audits,
        serving,
        live,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
