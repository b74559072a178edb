"""Incremental jobs that update a table by recomputing only the rows affected by new input.

Each job is idempotent and produces the same result as a full rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickwarden.functions.events import FILL, is_type
from tickwarden.jobs.deliveries import land_delivery
from tickwarden.jobs.layers import (
    orphan_event_audit,
    store_alerts,
    store_fills,
    store_market,
    store_orders,
)
from tickwarden.operators.alerts import (
    refreshed_alerts,
    get_common_bucket_sec,
    surveillance_alerts,
)
from tickwarden.operators.analytics import refreshed_analytics
from tickwarden.operators.bronze import filter_accepted
from tickwarden.operators.fills import build_fills
from tickwarden.operators.merging import union_by_name
from tickwarden.operators.orders import events_of_orders, resequenced, sequence_events
from tickwarden.operators.securities import with_current_security
from tickwarden.operators.sieves import Sieve
from tickwarden.operators.skew import HotGroupSizes, find_hot_groups, hash_group_key
from tickwarden.operators.timelines import get_time_lower_bound
from tickwarden.session import run_concurrently, create_local_df
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.sources.raw import RawData
from tickwarden.sources.schemas import ORDER_EVENTS, to_ddl
from tickwarden.sources.scratch import materialize
from tickwarden.sources.tables import Table

ORDER_TABLES = {
    "silver_orders": sequence_events,
    "gold_fills": build_fills,
    "gold_surveillance_alerts": surveillance_alerts,
}


def create_order_tables(lake: Lake) -> None:
    """Create any missing curated order tables so that they can be read before the first load."""
    for name, build in ORDER_TABLES.items():
        if not lake[name].exists():
            lake[name].create(
                build(create_local_df(lake.spark, [], to_ddl(ORDER_EVENTS))).schema
            )


def run_increment(raw: RawData, lake: Lake, settings: Settings = DEFAULTS) -> None:
    """Ingest a delivery of events, bars or both into a lake built by the batch job, and propagate it to gold.

    Every step is driven by the ingested data rather than by the previous step's changes, so a run that fails midway
    can be completed by rerunning it.
    """

    def process_orders(events: DataFrame) -> None:
        IncrementalOrderLoad(
            lake, events, replace(settings, fail_on_error=False)
        ).carry_to_gold()

    def process_market(new_bars: DataFrame) -> None:
        # One new return can change any outlier flag for its symbol, so the silver bars are fully rebuilt.
        store_market(lake, filter_accepted(lake["bronze_market"].read()), settings)
        refresh_analytics(lake, new_bars, lake["silver_securities"].read(), settings)

    steps = {
        table: step
        for table, step in {
            "order_events": process_orders,
            "market_bars": process_market,
        }.items()
        if raw.has(table)
    }
    run_concurrently(
        lake.spark,
        *map(partial, steps.values(), land_delivery(raw, lake, settings, list(steps))),
    )


@dataclass(frozen=True)
class IncrementalOrderLoad:
    """Incremental load of new ``events`` into a lake. Full rows are read only from date partitions they can affect.

    Tables that have not been written yet are built from scratch instead of updated.
    """

    lake: Lake
    events: DataFrame
    settings: Settings = DEFAULTS

    def carry_to_gold(self) -> None:
        """Update the silver orders, gold fills and gold alerts."""
        run_concurrently(
            self.lake.spark,
            self.add_fills,
            lambda: (self.merge(), self.refresh_alerts()),
        )

    def merge(self) -> DataFrame:
        """Merge the events into silver orders with the same quality check as a full run, and return the changed rows."""
        if not self._silver.is_written():
            return store_orders(self.lake, self.events, self.settings).withColumn(
                "change_type", lit("insert")
            )
        candidates = self._silver.read_beside(
            self._known_orders, Sieve.of(self._known_orders, "order_id").passing
        )
        changes = resequenced(
            events_of_orders(candidates, self._known_orders, self._hot),
            self.events,
            self._hot,
        )
        return self._silver.written_by(
            self._silver.merge(
                changes, orphan_event_audit(self.settings), in_place=True
            )
        )

    def add_fills(self) -> DataFrame:
        """Insert and return the new fills. Redelivered fills keep their existing corrections."""
        table = self.lake["gold_fills"]
        if not table.is_written():
            return store_fills(self.lake, self.events)
        # Merges never delete fills, so the IDs across all versions match those of the current version.
        existing_ids = (
            table.history().filter(table.layout.beside(self.events)).select("event_id")
        )
        candidate_ids = Sieve.of(self.events.filter(is_type(FILL)), "event_id").passing(
            existing_ids
        )
        new_fills = build_fills(self.events).join(
            candidate_ids, "event_id", "left_anti"
        )
        return table.written_by(table.merge(new_fills, in_place=True))

    def refresh_alerts(self) -> DataFrame:
        """Refresh the alerts and return all of them. Call after ``merge``. Threshold changes require the batch job."""
        table = self.lake["gold_surveillance_alerts"]
        if not table.is_written():
            return store_alerts(self.lake, self._silver.read(), self.settings)
        # Merges only resequence events and detectors ignore duplicates, so all versions can be read without a join.
        history = self._silver.history()
        recent = history.filter(
            col("event_time")
            >= get_time_lower_bound(
                self.events, "event_time", get_common_bucket_sec(self.settings)
            )
        )
        candidates = history.filter(
            self._silver.layout.beside(union_by_name(self._known_orders, recent))
        )
        table.replace(
            refreshed_alerts(table.read(), candidates, self.events, self.settings)
        )
        return table.read()

    @property
    def _silver(self) -> Table:
        return self.lake["silver_orders"]

    @cached_property
    def _known_orders(self) -> DataFrame:
        """IDs and dates of incoming orders that already exist in silver. Scans these two columns in all partitions."""
        order_dates = Sieve.of(self.events, "order_id").passing(
            self._silver.history().select("order_id", "dt")
        )
        return materialize(
            events_of_orders(order_dates, self.events, self._hot).distinct()
        )

    @cached_property
    def _hot(self) -> HotGroupSizes:
        return find_hot_groups(
            [self._silver.history(), self.events], hash_group_key("order_id")
        )[0]


def refresh_analytics(
    lake: Lake,
    new_bars: DataFrame,
    securities: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new, late-arriving or restated bars into the analytics table, and return the recomputed rows.

    ``securities`` is required if the table includes security names and sectors.
    """
    table = lake["gold_market_analytics"]
    refreshed = refreshed_analytics(table.read(), new_bars, settings)
    if securities is not None:
        refreshed = with_current_security(refreshed, securities)
    return table.written_by(table.merge(refreshed))
