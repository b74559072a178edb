"""Jobs that run data quality checks on a raw data delivery before ingestion."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickwarden.operators import quality
from tickwarden.operators.merging import union_by_name
from tickwarden.session import run_concurrently, create_local_df
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.raw import RawData

# A delivery may omit these columns entirely, so they are excluded from null checks.
OPTIONAL_COLUMNS = ("fetched_at", "parent_order_id")

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("order_events", "symbol", "securities_master"),
    ("order_events", "symbol", "market_bars"),
    ("market_bars", "symbol", "securities_master"),
    ("order_labels", "order_id", "order_events"),
    ("trade_corrections", "event_id", "order_events"),
)


def check_raw_data(raw: RawData, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate the raw bars and events and return one row per check. Unparseable dates and times count as nulls."""

    def check_table(name: str) -> DataFrame:
        df = raw.read(name)
        required_columns = [
            column for column in df.columns if column not in OPTIONAL_COLUMNS
        ]
        return union_by_name(
            quality.non_empty(df, name), quality.no_nulls(df, name, required_columns)
        )

    checks = [partial(check_table, name) for name in ("market_bars", "order_events")]
    return _run_checks(
        raw,
        [*checks, lambda: quality.has_new_parent(raw.order_events(), "order_events")],
        settings,
    )


def check_links(raw: RawData, settings: Settings = DEFAULTS) -> DataFrame:
    """Check referential integrity and return one row per foreign key with its orphan row count."""

    def check_foreign_key(child: str, key: str, parent: str) -> DataFrame:
        orphans = quality.find_orphans(raw.read(child), raw.read(parent), key)
        return quality.check_no_violations(
            orphans, f"known_in_{parent}", f"{child}.{key}"
        )

    return _run_checks(
        raw,
        [partial(check_foreign_key, *foreign_key) for foreign_key in FOREIGN_KEYS],
        settings,
    )


def _run_checks(
    raw: RawData, checks: Sequence[Callable[[], DataFrame]], settings: Settings
) -> DataFrame:
    """Run ``checks`` concurrently and enforce the results only after all of them have finished."""
    results = run_concurrently(
        raw.spark, *[lambda check=check: check().collect() for check in checks]
    )
    report = create_local_df(
        raw.spark, [row for rows in results for row in rows], quality.REPORT_SCHEMA
    )
    quality.enforce_checks(report, settings)
    return report
