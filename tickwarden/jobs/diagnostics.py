"""Opt-in benchmark of the burst detector on a given event log, with and without skew handling."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    spark_partition_id,
    try_divide,
    when,
)

from tickwarden.functions.events import has_event_time
from tickwarden.operators.bursts import (
    BURST_GROUP_KEY,
    bucket_book_events,
    burst_group_key,
    detect_rapid_ordering,
)
from tickwarden.operators.skew import HotGroupSizes
from tickwarden.session import run_concurrently, create_local_df, get_parallelism
from tickwarden.settings import DEFAULTS, Settings

_REPORT_SCHEMA = (
    "variant string, spread_groups int, flagged_orders bigint, seconds double, "
    "tasks bigint, task_rows bigint, largest_task_rows bigint, largest_whole_group bigint, imbalance double"
)


def burst_variants(
    events: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, HotGroupSizes]:
    """Return the groups each variant splits: the largest, however small, up to the maximum hot group count, or none."""
    group_sizes = (
        events.filter(has_event_time())
        .groupBy(burst_group_key(settings).alias("group"))
        .count()
        .filter("group IS NOT NULL")
    )
    largest_groups = group_sizes.orderBy(desc("count"), "group").take(
        2 * get_parallelism(events.sparkSession)
    )
    return {"spread": dict(largest_groups), "unspread": {}}


def compare_burst_plans(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the detector with and without skew handling, and report each variant's run time and task skew.

    ``imbalance`` is the ratio of max to mean rows per task, and ``largest_whole_group`` is the size of the largest
    unsplit group, which more tasks cannot reduce. Both variants flag the same orders. The ``unspread`` variant
    deliberately sends a hot group to a single task, so try it on a day of events before a year. On small inputs,
    adaptive query execution coalesces the data into a few tasks.
    """
    spark = events.sparkSession
    variants = burst_variants(events, settings)
    # Measuring task load first also warms up the cluster, so warm-up time is not counted against the first variant.
    task_loads = run_concurrently(
        spark,
        *[
            partial(_measure_task_load, events, settings, hot)
            for hot in variants.values()
        ],
    )
    report = []
    for (variant, hot), task_load in zip(variants.items(), task_loads, strict=True):
        start_time = time.perf_counter()
        flagged_count = detect_rapid_ordering(events, settings, hot).count()
        report.append(
            (
                variant,
                len(hot),
                flagged_count,
                time.perf_counter() - start_time,
                *task_load,
            )
        )
    return create_local_df(spark, report, _REPORT_SCHEMA)


def explain_burst_plans(events: DataFrame, settings: Settings = DEFAULTS) -> None:
    """Print the physical plan of each variant."""
    for variant, hot in burst_variants(events, settings).items():
        print(f"== {variant} ==")
        detect_rapid_ordering(events, settings, hot).explain("formatted")


def _measure_task_load(
    events: DataFrame, settings: Settings, hot: HotGroupSizes
) -> tuple:
    """Measure the distribution of deduplicated events across tasks and the size of the largest unsplit group."""
    bucketed = bucket_book_events(
        events, settings.rapid_window_sec, "order_id", hot=hot
    )
    group_counts = (
        bucketed.unique(["event_id"])
        .rows()
        .groupBy(*BURST_GROUP_KEY, spark_partition_id().alias("task"))
        .count()
    )
    unsplit_count = when(~bucketed.is_hot, col("count")) if hot else col("count")
    per_task = group_counts.groupBy("task").agg(
        F.sum("count").alias("n"), F.max(unsplit_count).alias("whole")
    )
    metrics = (
        count("*"),
        F.sum("n"),
        F.max("n"),
        F.max("whole"),
        try_divide(F.max("n"), avg("n")),
    )
    return tuple(per_task.agg(*metrics).first())
