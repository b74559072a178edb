"""Tests for skew handling: hot key detection, distribution across tasks, and parity with plain window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, spark_partition_id

from tests.comparing import assert_rows, assert_results_equal
from tickwarden.operators.scans import (
    over_following,
    over_preceding,
    over_group,
    cumulative,
)
from tickwarden.operators.skew import HOT_ROWS_SETTING, SkewAwareGroups

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a third have a null key. Some values are null."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "500")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 50 END AS key",
        "id",
        "nullif(hash(id) % 9, 0) AS value",
    )


def ordered_window():
    return Window.partitionBy("key").orderBy("id")


def max_partition_rows(df):
    return (
        df.groupBy(spark_partition_id())
        .agg(count("total").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def test_only_skewed_keys_are_marked_hot(rows):
    assert_rows(
        SkewAwareGroups.of(rows, "key").hot.select("key").distinct(), [(0,), (None,)]
    )
    assert SkewAwareGroups.of(rows, "id").hot is None


def test_totals_match_window_without_partition_skew(rows):
    totals_df = SkewAwareGroups.of(rows, "key").totals(total=F.sum("id")).rows()
    assert_results_equal(
        totals_df, rows.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )
    assert max_partition_rows(totals_df) < ROW_COUNT / 6


def test_running_aggregates_match_windows_without_partition_skew(rows):
    value = col("value")
    result = SkewAwareGroups.of(rows, "key").running(
        ["id"],
        {
            "total": cumulative(F.sum, value),
            "highest": over_preceding(F.max, value),
            "next": over_following(F.min, col("id")),
        },
        {"peak": over_group(F.max, col("total")), "sum": over_group(F.sum, value)},
    )
    expected_df = rows.withColumns(
        {
            "total": F.sum(value).over(ordered_window()),
            "highest": F.max(value).over(
                ordered_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next": lead("id").over(ordered_window()),
        }
    )
    group_window = Window.partitionBy("key")
    expected_df = expected_df.withColumns(
        {
            "peak": F.max("total").over(group_window),
            "sum": F.sum(value).over(group_window),
        }
    )
    assert_results_equal(result.rows(), expected_df)
    assert max_partition_rows(result.rows()) < ROW_COUNT / 4


@pytest.mark.parametrize("lookback", [1, 20, 300])
def test_trailing_windows_span_block_boundaries(rows, lookback):
    def add_moving_sum(df, window):
        return df.withColumn(
            "total", F.sum("value").over(window.rowsBetween(-lookback, 0))
        )

    assert_results_equal(
        SkewAwareGroups.of(rows, "key")
        .trailing(["id"], lookback, add_moving_sum)
        .rows(),
        add_moving_sum(rows, ordered_window()),
    )


def test_deduplication_keeps_preferred_row(rows):
    expected_df = (
        rows.groupBy("key", "value").agg(F.min("id").alias("id")).select(*rows.columns)
    )
    assert_results_equal(
        SkewAwareGroups.of(rows.union(rows), "key")
        .unique(["value"], prefer=["id"])
        .rows(),
        expected_df,
    )


def test_duplicates_do_not_count_toward_having_threshold(rows):
    large_groups = (
        SkewAwareGroups.of(rows.union(rows), "key")
        .unique(["id"])
        .having(col("size") > 40, size=count("*"))
    )
    assert_rows(
        large_groups.rows().groupBy("key").count(),
        [(0, ROW_COUNT // 3), (None, ROW_COUNT // 3)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(rows, how):
    lookup_df = rows.sparkSession.range(20).selectExpr("int(id) AS key", "-id AS found")
    assert_results_equal(
        SkewAwareGroups.of(rows, "key").lookup(lookup_df, how).rows(),
        rows.join(lookup_df, "key", how),
    )
