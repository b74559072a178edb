"""Cluster accounts into peer groups by trading style."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickwarden.functions.events import CANCEL, NEW, is_type
from tickwarden.operators.bursts import filter_book_events
from tickwarden.session import run_concurrently
from tickwarden.sources.scratch import materialize

STYLE_FEATURES = ("cancel_ratio", "log_size")


def compute_trading_styles(events: DataFrame) -> DataFrame:
    """Compute the cancel ratio and mean log order size of each account that placed a positive quantity."""
    return (
        filter_book_events(events)
        .select("event_id", "account_id", "event_type", "quantity")
        .distinct()
        .groupBy("account_id")
        .agg(
            try_divide(count_if(is_type(CANCEL)), count_if(is_type(NEW))).alias(
                "cancel_ratio"
            ),
            avg(when(is_type(NEW), ln("quantity"))).alias("log_size"),
        )
        .filter(col("log_size").isNotNull())
    )


def assign_peer_groups(
    events: DataFrame, num_groups: int = 3, num_runs: int = 8
) -> DataFrame:
    """Return each account's style features and ``peer_group``, using k-means on the standardized features.

    K-means can converge to a poor local optimum, so ``num_runs`` models are fitted concurrently with different seeds
    and the one with the lowest training cost is used.
    """
    styles = materialize(compute_trading_styles(events))
    stats = styles.agg(*map(_mean_and_stddev, STYLE_FEATURES)).first()
    if not any(stats[name].deviation for name in STYLE_FEATURES):
        return styles.withColumn("peer_group", lit(0))
    standardized = array(*[_standardize(name, stats[name]) for name in STYLE_FEATURES])
    features_df = styles.withColumn("features", array_to_vector(standardized))
    kmeans = partial(
        KMeans, k=num_groups, maxIter=100, tol=0.01, predictionCol="peer_group"
    )
    models = run_concurrently(
        events.sparkSession,
        *[partial(kmeans(seed=seed).fit, features_df) for seed in range(num_runs)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _mean_and_stddev(name: str) -> Column:
    has_variance = F.min(name) < F.max(name)
    return struct(
        avg(name).alias("mean"), when(has_variance, stddev_pop(name)).alias("deviation")
    ).alias(name)


def _standardize(name: str, stats: Row) -> Column:
    return (col(name) - stats.mean) / stats.deviation if stats.deviation else lit(0.0)
