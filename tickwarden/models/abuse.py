"""A logistic regression classifier that combines many weak abuse signals, whereas each rule tests a single threshold.

All signals are binary features derived from the order log alone. Orders are therefore pre-aggregated by signals and
label, and the counts are used as sample weights. This gives the same fit as training on every order, in a single scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when

from tickwarden.functions.clock import timestamp_literal, millis_between
from tickwarden.functions.events import CANCEL, FILL, is_type
from tickwarden.operators.bursts import detect_rapid_ordering
from tickwarden.operators.merging import union_by_name
from tickwarden.operators.rings import get_trade_participants
from tickwarden.operators.timelines import filter_valid_times
from tickwarden.operators.wash import detect_wash_trades
from tickwarden.session import run_concurrently
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

# Thresholds for binarizing time to cancel, order size and burst size.
_CANCEL_THRESHOLDS_MS = (500, 1_000, 3_000, 10_000)
_SIZE_THRESHOLDS = (300, 800, 1_500, 3_000)
_BURST_THRESHOLDS = (3, 5, 7)


@dataclass(frozen=True)
class AbuseModel:
    """A fitted logistic regression model: the intercept and one coefficient per signal, in log odds of abuse."""

    intercept: float = 0.0
    per_signal: tuple[float, ...] = ()


def score_holdout_orders(
    events: DataFrame, labels: DataFrame, score_from: datetime
) -> DataFrame:
    """Score the orders that start at or after ``score_from``, training only on the labels of earlier orders."""
    orders = materialize(build_order_signals(events))
    is_holdout = col("started_at") >= timestamp_literal(score_from)
    return score(orders.filter(is_holdout), fit(orders.filter(~is_holdout), labels))


def build_order_signals(events: DataFrame) -> DataFrame:
    """Return one row per order with its start time and ``signals`` from its own events and related trading activity."""
    order_events = filter_valid_times(events).select(
        "order_id",
        "event_time",
        "quantity",
        when(is_type(CANCEL), col("event_time")).alias("cancel_time"),
        is_type(FILL).alias("is_filled"),
        col("parent_order_id").isNotNull().alias("is_chained"),
    )
    true_lit = lit(True)
    burst_settings = Settings(rapid_count=_BURST_THRESHOLDS[0] - 1)
    context_features = run_concurrently(
        events.sparkSession,
        lambda: detect_rapid_ordering(events, burst_settings).select(
            "order_id", "order_count"
        ),
        lambda: detect_wash_trades(events).select(
            "order_id", true_lit.alias("is_washed")
        ),
        lambda: get_trade_participants(events, DEFAULTS, "order_id").select(
            "order_id", true_lit.alias("is_matched")
        ),
    )
    flags = ("is_filled", "is_chained", "is_washed", "is_matched")
    orders = (
        union_by_name(order_events, *context_features)
        .groupBy("order_id")
        .agg(
            F.min("event_time").alias("started_at"),
            millis_between(F.min("event_time"), F.min("cancel_time")).alias(
                "cancel_ms"
            ),
            *[F.max(name).alias(name) for name in ("quantity", "order_count", *flags)],
        )
    )
    cancel_flags = [
        col("cancel_ms") <= threshold for threshold in _CANCEL_THRESHOLDS_MS
    ]
    size_flags = [col("quantity") >= threshold for threshold in _SIZE_THRESHOLDS]
    burst_flags = [col("order_count") >= threshold for threshold in _BURST_THRESHOLDS]
    signals = [
        *map(col, flags),
        *cancel_flags,
        *size_flags,
        *burst_flags,
        *[cancel_flags[1] & flag for flag in size_flags],
    ]
    return orders.select(
        "order_id", "started_at", array(*map(_to_indicator, signals)).alias("signals")
    )


def fit(orders: DataFrame, labels: DataFrame) -> AbuseModel:
    """Fit the model on the labelled ``orders``. Falls back to a constant score unless both classes are present."""
    is_abuse = _to_indicator(col("label") == "abuse").alias("label")
    weighted_samples = materialize(
        orders.join(labels, "order_id").groupBy("signals", is_abuse).count()
    )
    min_label, max_label = weighted_samples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return AbuseModel({None: 0.0, 0: -math.inf, 1: math.inf}[min_label])
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.001, maxIter=40, tol=1e-4
    )
    model = estimator.fit(
        weighted_samples.withColumn("features", array_to_vector(col("signals")))
    )
    return AbuseModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def score(orders: DataFrame, model: AbuseModel) -> DataFrame:
    """Return each order's ``abuse_score`` from 0 to 1, using a column expression to stay in whole-stage codegen."""
    terms = (
        weight * col("signals")[index] for index, weight in enumerate(model.per_signal)
    )
    log_odds = sum(terms, lit(model.intercept))
    return orders.select("order_id", (1 / (1 + exp(-log_odds))).alias("abuse_score"))


def _to_indicator(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("tinyint")
