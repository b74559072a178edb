"""Test market bar cleaning and rolling metrics against hand-calculated values."""

from __future__ import annotations

import math

from tests.building import time_at, make_bar, date_at, frame
from tests.comparing import assert_rows
from tickwarden.operators.bars import (
    clean_market_bars,
    aggregate_daily_bars,
    get_latest_bars,
    find_missing_days,
    flag_outliers_iteratively,
    find_revisions,
)
from tickwarden.settings import Settings
from tickwarden.sources.schemas import INTRADAY_BARS, MARKET_BARS, SECURITIES_MASTER


def make_price_series(spark, *closes):
    return frame(
        spark, [make_bar(day, close) for day, close in enumerate(closes)], MARKET_BARS
    )


def test_latest_bars_keep_entire_row_from_latest_valid_fetch(spark):
    fetches = [
        make_bar(0, 10.0),
        make_bar(0, 11.0, open=None, fetched_at=time_at(1)),
        make_bar(0, None, fetched_at=time_at(2)),
        make_bar(1, 12.0, volume=None),
        make_bar(2, 13.0, dt=None),
    ]
    latest = get_latest_bars(frame(spark, fetches * 2, MARKET_BARS))
    assert_rows(latest.select("dt", "open", "close"), [(date_at(0), None, 11.0)])


def test_null_fetch_time_is_treated_as_oldest(spark):
    fetches = [
        make_bar(0, 10.0, fetched_at=None),
        make_bar(1, 11.0, fetched_at=None),
        make_bar(1, 12.0),
    ]
    assert_rows(
        get_latest_bars(frame(spark, fetches, MARKET_BARS)).select("close"),
        [(10.0,), (12.0,)],
    )


def test_highest_line_number_breaks_fetch_time_ties(spark):
    bars = [make_bar(0, float(line_no), line_no=line_no) for line_no in (3, 9, 2)]
    assert_rows(
        get_latest_bars(frame(spark, bars, MARKET_BARS | {"line_no": "int"})).select(
            "close"
        ),
        [(9.0,)],
    )


def test_return_outlier_is_flagged_and_retained(spark):
    cleaned = clean_market_bars(
        make_price_series(spark, 100.0, 100.0, 100.0, 100.0, 100.0, 200.0),
        Settings(outlier_deviations=2),
    )
    assert_rows(
        cleaned.select("daily_return", "is_outlier"),
        [(None, False), *[(0.0, False)] * 4, (1.0, True)],
    )


def test_masked_outlier_is_flagged_in_second_iteration(spark):
    closes = [100.0] * 15 + [150.0] * 15 + [15_000.0] * 15
    assert_rows(
        flag_outliers_iteratively(make_price_series(spark, *closes)),
        [("S", date_at(30), 99.0, 1), ("S", date_at(15), 0.5, 2)],
    )


def test_gaps_are_counted_in_trading_days(spark):
    bars = [make_bar(day, 1.0, symbol="FULL") for day in (0, 1, 2, 5, 6, 7)] + [
        make_bar(1, 1.0),
        make_bar(2, None),
        make_bar(6, 1.0),
    ]
    assert_rows(
        find_missing_days(frame(spark, bars, MARKET_BARS)),
        [("S", date_at(2), date_at(5), 2)],
    )


def test_only_close_or_volume_changes_count_as_revisions(spark, either_route):
    fetches = [
        make_bar(0, 10.0),
        make_bar(0, 10.0, high=99.0, fetched_at=time_at(1)),
        make_bar(0, 11.0, fetched_at=time_at(2)),
    ]
    assert_rows(
        find_revisions(frame(spark, fetches * 2, MARKET_BARS)),
        [("S", date_at(0), time_at(2), 10.0, 11.0, 100, 100)],
    )


def test_daily_open_comes_from_earliest_bar_even_if_null(spark):
    bars = [
        make_bar(0, 12.0, bar_time=time_at(600)),
        make_bar(0, 10.0, open=None, bar_time=time_at(0)),
        make_bar(0, 15.0, bar_time=time_at(300)),
    ]
    assert_rows(
        aggregate_daily_bars(frame(spark, bars, INTRADAY_BARS)),
        [("S", date_at(0), None, 15.0, 10.0, 12.0, 300, 3)],
    )
