"""Data quality checks. Each check returns report rows, and ``enforce_checks`` raises an error for failed ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tickwarden.functions.clock import utc_date
from tickwarden.functions.events import FILL, NEW, is_type, total
from tickwarden.operators.merging import join_on
from tickwarden.operators.sieves import Sieve
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

logger = logging.getLogger(__name__)

REPORT_SCHEMA = "check_name string, subject string, observed bigint, passed boolean"


class QualityError(Exception):
    """Raised when a data quality check fails and ``fail_on_error`` is set."""


def non_empty(df: DataFrame, subject: str, count_col: str | None = None) -> DataFrame:
    """Check that ``df`` is not empty and report its row count. Pass ``count_col`` to sum pre-aggregated counts."""
    count = _count_rows(count_col)
    return df.agg(
        _build_check_result("non_empty", subject, count, count > 0).alias("gate")
    ).select("gate.*")


def no_nulls(df: DataFrame, subject: str, columns: Sequence[str]) -> DataFrame:
    """Check that each of ``columns`` has no nulls, using a single scan."""
    null_counts = {name: F.count("*") - F.count(name) for name in columns}
    results = [
        _build_check_result("no_nulls", f"{subject}.{name}", count, count == 0)
        for name, count in null_counts.items()
    ]
    return df.agg(array(*results).alias("gates")).select(inline("gates"))


def check_no_violations(
    violations: DataFrame, check_name: str, subject: str, count_col: str | None = None
) -> DataFrame:
    """Check that there are no ``violations`` and report their count. Pass ``count_col`` to sum pre-aggregated counts."""
    count = _count_rows(count_col)
    return violations.agg(
        _build_check_result(check_name, subject, count, count == 0).alias("gate")
    ).select("gate.*")


def has_new_parent(events: DataFrame, subject: str) -> DataFrame:
    """Check that every event belongs to an order that has a NEW event."""
    return check_no_violations(
        orphan_events(events.select("event_id", "order_id", "event_type")),
        "has_new_parent",
        subject,
    )


def enforce_checks(report: DataFrame, settings: Settings = DEFAULTS) -> list[Row]:
    """Run and log the checks in ``report``. If ``fail_on_error`` is set, raise ``QualityError`` listing any failures."""
    results = report.collect()
    for result in results:
        logger.log(
            logging.INFO if result.passed else logging.WARNING,
            "quality gate %s",
            _format_check_result(result),
        )
    failures = [_format_check_result(result) for result in results if not result.passed]
    if failures and settings.fail_on_error:
        raise QualityError("; ".join(failures))
    return results


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the ``children`` whose ``key`` has no match in ``parents``. Rows with a null key are always orphans."""
    keys = children.select(key, lit(False).alias("is_parent")).union(
        parents.select(key, lit(True))
    )
    return join_on(children, _find_orphan_keys(keys, key), [key], "left_semi")


def orphan_events(events: DataFrame) -> DataFrame:
    """Return the distinct events of orders with no NEW event. A NEW event counts regardless of its timestamp."""
    unplaced_orders = _find_unplaced_orders(events)
    candidates = Sieve.of(unplaced_orders, "order_id").passing(
        events.filter(~is_type(NEW))
    )
    return join_on(candidates, unplaced_orders, ["order_id"], "left_semi").distinct()


def without_orphans(events: DataFrame) -> DataFrame:
    """Drop orphan events without deduplicating the rest. Full rows are shuffled only for candidate orphans."""
    unplaced_orders = _find_unplaced_orders(events)
    prefilter = Sieve.of(unplaced_orders, "order_id")
    return prefilter.failing(events).unionByName(
        join_on(prefilter.passing(events), unplaced_orders, ["order_id"], "left_anti")
    )


def reconcile_orders(events: DataFrame) -> DataFrame:
    """Reconcile raw and silver row counts per booking date, counting duplicates, invalid times, late rows and fills."""
    projected = events.select(
        "event_id",
        "dt",
        is_type(FILL).alias("is_fill"),
        utc_date("event_time").alias("day"),
    )
    return (
        projected.groupBy(*projected.columns)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("dt")
        .agg(
            F.sum("deliveries").alias("raw_rows"),
            F.sum(col("deliveries") - 1).alias("repeated_rows"),
            F.count("*").alias("silver_rows"),
            count_if("is_fill").alias("fill_rows"),
            count_if(col("day").isNull()).alias("unreadable_time_rows"),
            count_if(col("day") < col("dt")).alias("late_rows"),
        )
    )


def _find_unplaced_orders(events: DataFrame) -> DataFrame:
    return _find_orphan_keys(
        events.select("order_id", is_type(NEW).eqNullSafe(True).alias("is_parent")),
        "order_id",
    )


def _find_orphan_keys(keys: DataFrame, key: str) -> DataFrame:
    """Find keys with no parent, shuffling only keys. The result is materialized so Spark knows how small it is."""
    flagged_keys = keys.groupBy(key).agg(F.max("is_parent").alias("is_known"))
    return materialize(
        flagged_keys.filter(~col("is_known") | col(key).isNull()).select(key)
    )


def _count_rows(count_col: str | None) -> Column:
    return total(col(count_col)) if count_col else F.count("*")


def _build_check_result(
    check_name: str, subject: str, observed: Column, passed: Column
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(subject).alias("subject"),
        observed.alias("observed"),
        passed.alias("passed"),
    )


def _format_check_result(result: Row) -> str:
    return f"{result.check_name} on {result.subject} {'passed' if result.passed else 'failed'}, observed {result.observed}"
