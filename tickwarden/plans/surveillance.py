"""Market abuse detectors for the order log and their evaluation against labelled orders."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.risk import vectorized_risk_score
from tickwarden.operators import bursts, evaluation, spoofing, wash
from tickwarden.operators.alerts import surveillance_alerts
from tickwarden.operators.chains import find_chain_roots
from tickwarden.operators.rings import detect_trade_rings
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.raw import RawData


def detect_spoofing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect large orders that are cancelled shortly after placement."""
    return spoofing.detect_spoofing(RawData(spark, folder).order_events(), settings)


def spoofing_with_opposite_fill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect suspected spoofing orders followed by an opposite-side fill for the same account."""
    return spoofing.with_opposite_fills(RawData(spark, folder).order_events(), settings)


def detect_wash_trades(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect orders where an account bought and sold at the same price within the same time bucket."""
    return wash.detect_wash_trades(RawData(spark, folder).order_events(), settings)


def wash_trades_by_distance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect opposite-side fills with the same account and price that are close in time, ignoring bucket boundaries."""
    return wash.detect_wash_trades_by_proximity(
        RawData(spark, folder).order_events(), settings
    )


def detect_rapid_ordering(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect orders that belong to a burst of placements and cancellations."""
    return bursts.detect_rapid_ordering(RawData(spark, folder).order_events(), settings)


def rapid_order_bursts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect order bursts by account, symbol and time bucket."""
    return bursts.detect_order_bursts(RawData(spark, folder).order_events(), settings)


def rapid_ordering_trailing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect events whose trailing window contains a burst, including bursts that span bucket boundaries."""
    return bursts.detect_trailing_bursts(
        RawData(spark, folder).order_events(), settings
    )


def order_burst_sessions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect bursts using sessions that close after an inactivity gap."""
    return bursts.detect_burst_sessions(RawData(spark, folder).order_events(), settings)


def layering_price_ladders(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect layering: same-side orders placed at several price levels and cancelled unfilled."""
    return bursts.detect_price_ladders(RawData(spark, folder).order_events(), settings)


def alerts_scored_in_pandas(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score all alerts on Arrow batches in Python, which allows scoring logic beyond column expressions."""
    return surveillance_alerts(
        RawData(spark, folder).order_events(), settings, vectorized_risk_score
    )


def order_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root of each order's parent chain."""
    return find_chain_roots(RawData(spark, folder).order_events())


def matched_trade_rings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect groups of accounts that repeatedly take opposite sides of identical trades."""
    return detect_trade_rings(RawData(spark, folder).order_events(), settings)


def detection_precision_recall(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each detector's precision and recall."""
    raw = RawData(spark, folder)
    return evaluation.precision_recall(
        surveillance_alerts(raw.order_events(), settings), raw.order_labels()
    )


def detection_errors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each detector's false positives and false negatives for review during tuning."""
    raw = RawData(spark, folder)
    return evaluation.detection_errors(
        surveillance_alerts(raw.order_events(), settings), raw.order_labels()
    )


def spoofing_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spoofing detector's precision and recall over a grid of cancel latency and order size thresholds."""
    raw = RawData(spark, folder)
    return evaluation.sweep_spoofing(raw.order_events(), raw.order_labels())


def wash_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wash-trade detector's precision and recall over a range of bucket widths."""
    raw = RawData(spark, folder)
    return evaluation.sweep_wash_trades(raw.order_events(), raw.order_labels())


def rapid_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the burst detector's precision and recall over a grid of bucket widths and count thresholds."""
    raw = RawData(spark, folder)
    return evaluation.sweep_bursts(raw.order_events(), raw.order_labels())
