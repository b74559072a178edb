"""Alert patterns and their risk scores.

Detectors decide whether to raise an alert, so the score only ranks severity: it starts at ``BASE_SCORE`` at the
detector's threshold and rises to 1.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, when

from tickwarden.settings import DEFAULTS, Settings

SPOOFING = "spoofing"
WASH_TRADE = "wash_trade"
RAPID_ORDERING = "rapid_ordering"

# The score at a detector's threshold, the maximum added for severity, and the fixed score for wash trades.
BASE_SCORE = 0.7
SEVERITY_WEIGHT = 0.3
WASH_TRADE_SCORE = 0.9


def spoofing_score(latency_ms: Column, settings: Settings = DEFAULTS) -> Column:
    """Score a spoofing alert. Lower cancel latency gives a higher score."""
    return _score_from_severity(1 - latency_ms / settings.spoof_cancel_ms)


def burst_score(order_count: Column, settings: Settings = DEFAULTS) -> Column:
    """Score a rapid-ordering alert. The score reaches 1 at twice the event count threshold."""
    return _score_from_severity(
        (order_count - settings.rapid_count) / settings.rapid_count
    )


def risk_score(
    pattern: Column,
    latency_ms: Column,
    order_count: Column,
    settings: Settings = DEFAULTS,
) -> Column:
    """Score an alert by pattern. Returns null if the pattern's input metric is null, and 0 for an unknown pattern."""
    return (
        when(pattern == SPOOFING, spoofing_score(latency_ms, settings))
        .when(pattern == WASH_TRADE, WASH_TRADE_SCORE)
        .when(pattern == RAPID_ORDERING, burst_score(order_count, settings))
        .otherwise(0.0)
    )


def vectorized_risk_score(
    pattern: Column,
    latency_ms: Column,
    order_count: Column,
    settings: Settings = DEFAULTS,
) -> Column:
    """Compute ``risk_score`` with a pandas UDF, as a starting point for models that cannot be expressed in SQL."""
    cancel_ms = settings.spoof_cancel_ms
    count_threshold = settings.rapid_count

    @pandas_udf("double")
    def score(
        patterns: pd.Series, latencies: pd.Series, counts: pd.Series
    ) -> pd.Series:
        severity = (1 - latencies / cancel_ms).where(
            patterns == SPOOFING, (counts - count_threshold) / count_threshold
        )
        scaled_scores = BASE_SCORE + SEVERITY_WEIGHT * severity.clip(0, 1)
        fixed_scores = (patterns == WASH_TRADE) * WASH_TRADE_SCORE
        return scaled_scores.where(
            patterns.isin([SPOOFING, RAPID_ORDERING]), fixed_scores
        )

    # Mark the UDF nondeterministic, or Spark inlines it into filters on the score and evaluates it twice per row.
    return score.asNondeterministic()(pattern, latency_ms, order_count)


def _score_from_severity(severity: Column) -> Column:
    clipped = when(severity > 1, 1.0).when(severity < 0, 0.0).otherwise(severity)
    return BASE_SCORE + SEVERITY_WEIGHT * clipped
