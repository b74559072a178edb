"""Steps that write the bronze, silver and gold tables. Each returns its output, read back from storage.

Bronze is append-only. Silver and gold tables are rebuilt as new versions, so every step is safe to rerun.
Quality checks count rows during the write and are enforced before the version is committed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickwarden.operators import quality
from tickwarden.operators.alerts import find_hot_event_groups, surveillance_alerts
from tickwarden.operators.analytics import market_analytics
from tickwarden.operators.bars import clean_market_bars
from tickwarden.operators.bronze import (
    mark_rejected,
    to_bronze_market,
    to_bronze_orders,
)
from tickwarden.operators.fills import build_fills, apply_corrections
from tickwarden.operators.orders import sequence_events
from tickwarden.operators.securities import merge_snapshots
from tickwarden.operators.skew import HotGroupSizes
from tickwarden.session import observed, run_concurrently, create_local_df
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources import schemas
from tickwarden.sources.lake import Lake
from tickwarden.sources.tables import Audit, Table, AggregateAudit

logger = logging.getLogger(__name__)


def land_market(
    lake: Lake,
    raw_bars: DataFrame,
    settings: Settings = DEFAULTS,
    failure: str | None = None,
) -> DataFrame:
    """Cast raw daily bars and append them to bronze with lineage and, if the delivery was rejected, its ``failure``."""
    return _append_to_bronze(
        lake,
        "bronze_market",
        mark_rejected(to_bronze_market(raw_bars), failure),
        settings,
    )


def land_orders(
    lake: Lake,
    raw_events: DataFrame,
    settings: Settings = DEFAULTS,
    failure: str | None = None,
) -> DataFrame:
    """Cast raw order events and append them to bronze with lineage and, if the delivery was rejected, its ``failure``."""
    return _append_to_bronze(
        lake,
        "bronze_orders",
        mark_rejected(to_bronze_orders(raw_events), failure),
        settings,
    )


def store_market(
    lake: Lake, bars: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean all fetched ``bars`` and overwrite the silver market table with the result."""
    return _overwrite_table(lake["silver_market"], clean_market_bars(bars, settings))


def store_orders(
    lake: Lake,
    events: DataFrame,
    settings: Settings = DEFAULTS,
    hot: HotGroupSizes | None = None,
    conflicts: Observation | None = None,
) -> DataFrame:
    """Overwrite the silver orders table, unless the orphan event check fails the job."""
    return _overwrite_table(
        lake["silver_orders"],
        sequence_events(events, hot, conflicts),
        orphan_event_audit(settings),
    )


def orphan_event_audit(settings: Settings) -> Audit:
    """Build an audit of silver events whose order has no NEW event. Sequencing flags them, so no shuffle is needed."""
    # Avoid ``count_if``: it makes Spark copy every row two more times during the write.
    return AggregateAudit(
        [count(when(~col("is_placed"), 1)).alias("orphans")],
        lambda totals: quality.enforce_checks(
            quality.check_no_violations(
                totals, "has_new_parent", "silver_orders", "orphans"
            ),
            settings,
        ),
    )


def store_securities(
    lake: Lake, snapshots: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Merge ``snapshots`` into the securities dimension. A new table is seeded from ``history`` or starts empty.

    The table metadata records the latest merged snapshot as a high-water mark. Earlier snapshots are skipped, since
    merging them again would treat their stale values as new changes.
    """
    table = lake["silver_securities"]
    if table.exists():
        history = table.read()
    elif history is None:
        history = create_local_df(
            lake.spark, [], schemas.to_ddl(schemas.SECURITIES_MASTER)
        )
    high_water_mark = table.notes().get("as_of")
    if high_water_mark:
        snapshots = snapshots.filter(
            col("as_of") >= date.fromisoformat(high_water_mark)
        )
    latest_as_of = snapshots.agg(F.max("as_of").cast("string")).first()[0]
    return _overwrite_table(
        table,
        merge_snapshots(history, snapshots),
        as_of=latest_as_of or high_water_mark,
    )


def store_analytics(
    lake: Lake,
    clean_bars: DataFrame,
    securities: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the gold market analytics table."""
    return _overwrite_table(
        lake["gold_market_analytics"],
        market_analytics(clean_bars, securities, settings),
    )


def store_fills(
    lake: Lake, events: DataFrame, *, are_distinct: bool = False
) -> DataFrame:
    """Overwrite the gold fills table, preserving previously merged corrections."""
    table = lake["gold_fills"]
    fills = build_fills(events, are_distinct=are_distinct)
    if table.exists():
        return _overwrite_table(
            table,
            apply_corrections(
                fills, table.read().filter(col("correction_id").isNotNull())
            ),
        )
    # Fills read directly from the silver files are already partitioned by date.
    return _overwrite_table(
        table, fills, in_place=are_distinct and table.layout.suits(fills)
    )


def store_alerts(
    lake: Lake,
    events: DataFrame,
    settings: Settings = DEFAULTS,
    hot: Sequence[HotGroupSizes] | None = None,
) -> DataFrame:
    """Overwrite the gold alerts table."""
    return _overwrite_table(
        lake["gold_surveillance_alerts"], surveillance_alerts(events, settings, hot=hot)
    )


def store_order_tables(
    lake: Lake, events: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Overwrite silver orders and rebuild fills and alerts from them, so the event log is fully scanned only once."""
    hot_orders, hot_for_detectors = find_hot_event_groups(events, settings)
    conflicts = Observation()
    silver = store_orders(lake, events, settings, hot_orders, conflicts)
    # Conflicting rows with the same ID all count as trades. Silver keeps only one of them, or all for a hot order.
    is_complete = not observed(conflicts).get("found", True)
    source = silver if is_complete else events
    run_concurrently(
        lake.spark,
        lambda: store_alerts(lake, source, settings, hot_for_detectors),
        lambda: store_fills(lake, source, are_distinct=is_complete and not hot_orders),
    )


def _append_to_bronze(
    lake: Lake, name: str, df: DataFrame, settings: Settings
) -> DataFrame:
    audit = AggregateAudit(
        [count("*").alias("rows")],
        lambda totals: quality.enforce_checks(
            quality.non_empty(totals, name, "rows"), settings
        ),
    )
    version = lake[name].append(df, audit)
    logger.info("%s: landed version %d", name, version)
    return lake[name].written_by(version)


def _overwrite_table(
    table: Table,
    df: DataFrame,
    audit: Audit | None = None,
    *,
    in_place: bool = False,
    **metadata: object,
) -> DataFrame:
    version = table.replace(df, audit, in_place=in_place, **metadata)
    logger.info("%s: stored version %d", table.folder.path, version)
    return table.read()
