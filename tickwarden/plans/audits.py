"""Data quality checks and profiling queries for the raw data."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.jobs.diagnostics import compare_burst_plans
from tickwarden.jobs.gates import check_links, check_raw_data
from tickwarden.operators import bars, profiles, quality
from tickwarden.operators.orders import lifecycle_violations
from tickwarden.operators.securities import audit_history
from tickwarden.settings import DEFAULTS, REPORT_ONLY, Settings
from tickwarden.sources.raw import RawData


def quality_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every quality gate on the raw bars and events in report-only mode and return the results."""
    return check_raw_data(RawData(spark, folder), REPORT_ONLY)


def cross_table_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity by counting rows that reference a missing symbol, order or event."""
    return check_links(RawData(spark, folder), REPORT_ONLY)


def orphan_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events whose order has no NEW event."""
    columns = [
        "event_id",
        "order_id",
        "account_id",
        "symbol",
        "event_type",
        "event_time",
        "dt",
    ]
    return quality.orphan_events(RawData(spark, folder).order_events().select(*columns))


def order_lifecycle_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose events are missing, repeated, out of order or of unknown type."""
    return lifecycle_violations(RawData(spark, folder).order_events())


def order_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw, silver and fill row counts for each booking date."""
    return quality.reconcile_orders(RawData(spark, folder).order_events())


def missing_bar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each symbol's price history. Gaps silently lengthen return periods and rolling windows."""
    return bars.find_missing_days(RawData(spark, folder).market_bars())


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily bars that were restated by a later fetch."""
    return bars.find_revisions(RawData(spark, folder).market_bars())


def securities_master_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each symbol's history has exactly one current version, no overlaps and no gaps."""
    return audit_history(RawData(spark, folder).securities_master())


def symbol_skew_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile data skew in the burst detector's input across symbols, accounts and time buckets."""
    return profiles.profile_symbol_skew(RawData(spark, folder).order_events(), settings)


def burst_skew_diagnostic(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the burst detector's run time and task skew with and without hot-key mitigation."""
    return compare_burst_plans(RawData(spark, folder).order_events(), settings)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct accounts and orders per symbol."""
    return profiles.estimate_active_accounts(RawData(spark, folder).order_events())


def approx_cancel_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order-to-cancel latency quantiles, as a baseline for assessing the spoofing threshold."""
    return profiles.estimate_cancel_latency_quantiles(
        RawData(spark, folder).order_events()
    )


def approx_hot_account_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent (account, symbol) pairs in the order log."""
    return profiles.find_hot_account_symbols(RawData(spark, folder).order_events())
