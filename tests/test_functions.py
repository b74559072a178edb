"""Test column expressions for parsing, time bucketing and risk scoring. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from tests.awkward import INVALID_DATES, INVALID_TIMESTAMPS
from tests.building import time_at
from tests.comparing import assert_rows
from tickwarden.functions.clock import bucket_start, utc_date
from tickwarden.functions.parsing import (
    iso_date,
    iso_instant,
    plain_decimal,
    whole_number,
)
from tickwarden.functions.risk import risk_score, vectorized_risk_score
from tickwarden.session import create_local_df


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def assert_parses(spark, parser, expected: dict):
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert_rows(
        input_df.select("text", parser(col("text")).alias("value")), expected.items()
    )


def test_timestamps_parse_with_microsecond_precision_and_default_to_utc(zoned):
    valid = {
        "2024-03-04T12:00:00": time_at(0),
        "2024-03-04 12:00:01.5": time_at(1.5),
        "2024-03-04T12:00:00.1234569Z": time_at(0.123456),
        "2024-03-04T07:00:00-05:00": time_at(0),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc),
    }
    invalid = (
        *INVALID_TIMESTAMPS,
        "2024-03-04T12:00:00\n",
        "2024-03-04T12:00:00.",
        "2024-03-04T12:00:60",
        None,
    )
    assert_parses(zoned, iso_instant, valid | dict.fromkeys(invalid))


def test_parses_only_complete_valid_dates(spark):
    assert_parses(
        spark,
        iso_date,
        {"2024-02-29": date(2024, 2, 29), "2024-03-04T": None}
        | dict.fromkeys(INVALID_DATES),
    )


def test_parses_only_plain_numbers(spark):
    assert_parses(
        spark,
        plain_decimal,
        {"1.5": 1.5, "-.5": -0.5, "2.": 2.0, "1e3": None, "NaN": None, "1d": None},
    )
    assert_parses(
        spark,
        whole_number,
        {"12": 12, "-3": -3, "1.0": None, "9" * 20: None, "-": None},
    )


def test_buckets_and_dates_are_epoch_aligned_including_before_1970(zoned):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    timestamps = create_local_df(
        zoned,
        [(time_at(44.999999),), (time_at(45),), (before_epoch,)],
        "time timestamp",
    )
    assert_rows(
        timestamps.select(
            bucket_start("time", 45).alias("bucket"), utc_date("time").alias("day")
        ),
        [
            (time_at(0), date(2024, 3, 4)),
            (time_at(45), date(2024, 3, 4)),
            (before_epoch.replace(second=15, microsecond=0), date(1969, 12, 31)),
        ],
    )


@pytest.mark.parametrize("scorer", [risk_score, vectorized_risk_score])
def test_risk_scores_scale_from_threshold_to_one(spark, scorer):
    cases = [
        ("spoofing", 500.0, None, 0.7),
        ("spoofing", 250.0, None, 0.85),
        ("spoofing", -40.0, None, 1.0),
        ("spoofing", 900.0, None, 0.7),
        ("spoofing", None, None, None),
        ("wash_trade", None, None, 0.9),
        ("rapid_ordering", None, 6, 0.7),
        ("rapid_ordering", None, 9, 0.85),
        ("rapid_ordering", None, 400, 1.0),
        ("unheard_of", 1.0, 1, 0.0),
        (None, None, None, 0.0),
    ]
    alerts = create_local_df(
        spark,
        [case[:3] for case in cases],
        "pattern string, latency_ms double, order_count bigint",
    )
    assert_rows(alerts.withColumn("score", scorer(*map(col, alerts.columns))), cases)
