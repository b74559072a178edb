"""Tests for reports, rankings and profiles, using datasets small enough to verify by hand."""

from __future__ import annotations

import math

from tests.building import (
    time_at,
    make_bar,
    make_correction,
    date_at,
    deliver,
    make_event,
    frame,
)
from tests.comparing import assert_rows
from tickwarden.jobs.gates import check_links
from tickwarden.models.forecast import fit_by_sector
from tickwarden.operators import executions, profiles
from tickwarden.operators.fills import (
    build_audit_trail,
    build_fills,
    get_earliest_fills,
)
from tickwarden.operators.quality import reconcile_orders
from tickwarden.operators.wash import recheck_after_busts
from tickwarden.session import create_local_df
from tickwarden.settings import REPORT_ONLY
from tickwarden.sources.raw import RawData
from tickwarden.sources.schemas import (
    INTRADAY_BARS,
    MARKET_BARS,
    ORDER_EVENTS,
    TRADE_CORRECTIONS,
)

FILLS_SCHEMA = {**ORDER_EVENTS, "is_busted": "boolean"}
ALERTS_SCHEMA = dict.fromkeys(["order_id", "account_id", "symbol", "pattern"], "string")
ALERTS_SCHEMA |= {
    "latency_ms": "double",
    "order_count": "bigint",
    "risk_score": "double",
    "dt": "date",
}


def make_fill(**overrides):
    return make_event("O", "FILL", 0, is_busted=False) | overrides


def make_alert(score=0.9, **overrides):
    return make_event("O", "NEW", 0, pattern="spoofing", risk_score=score) | overrides


def test_execution_price_range_is_inclusive(spark):
    trades = [
        make_fill(price=9.0),
        make_fill(price=11.0),
        make_fill(price=12.0, quantity=200),
        make_fill(dt=date_at(1)),
        make_fill(dt=date_at(2)),
    ]
    ignored = [
        make_fill(is_busted=True),
        make_fill(price=None),
        make_fill(quantity=0),
        make_fill(dt=None),
    ]
    bars_df = frame(
        spark,
        [
            make_bar(0, 10.0, low=9.0, high=11.0, volume=800),
            make_bar(1, 10.0, volume=0),
        ],
        MARKET_BARS,
    )
    assert_rows(
        executions.compare_executions_to_market(
            frame(spark, trades + ignored, FILLS_SCHEMA), bars_df
        ),
        [
            ("S", date_at(0), 3, 400, 11.0, 10.0, 0.5, 1),
            ("S", date_at(1), 1, 100, 10.0, 10.0, None, 0),
            ("S", date_at(2), 1, 100, 10.0, None, None, None),
        ],
    )


def test_fills_match_latest_completed_bar_of_same_day(spark):
    times = {
        "too early": 299.999999,
        "at the end": 300,
        "after a zero": 600,
        "next day": 86_400,
        "untimed": None,
    }
    events_df = frame(
        spark,
        [
            make_event("O", "FILL", seconds, event_id=event_id)
            for event_id, seconds in times.items()
        ]
        * 2,
    )
    bars_df = frame(
        spark,
        [
            make_bar(0, 8.0, bar_time=time_at(0)),
            make_bar(0, 0.0, bar_time=time_at(300)),
        ],
        INTRADAY_BARS,
    )
    result_df = executions.fills_vs_prevailing_bar(events_df, bars_df).select(
        "event_id", "bar_time", "deviation_bps"
    )
    assert_rows(
        result_df,
        [("at the end", time_at(0), 2500.0), ("after a zero", time_at(300), None)],
    )


def test_net_positions_accumulate_and_exclude_busted_or_invalid_fills(spark):
    trades = [
        make_fill(),
        make_fill(side="SELL", quantity=30),
        make_fill(side="SELL", dt=date_at(3)),
    ]
    ignored = [
        make_fill(is_busted=True),
        make_fill(quantity=None, dt=date_at(1)),
        make_fill(side="SHORT", dt=date_at(2)),
        make_fill(dt=None),
    ]
    positions_df = executions.net_positions(
        frame(spark, trades + ignored, FILLS_SCHEMA)
    )
    assert_rows(
        positions_df,
        [("A", "S", date_at(0), 100, 30, 70), ("A", "S", date_at(3), 0, 100, -30)],
    )


def test_reconciliation_counts_duplicates_late_bookings_and_nulls(spark):
    events = [make_fill()] * 3 + [
        make_event("O", "NEW", None),
        make_event("O", "NEW", 0, dt=None),
    ]
    events += [
        make_event("O", "NEW", seconds, dt=date_at(1))
        for seconds in (43_199.999999, 43_200)
    ]
    expected = [
        (date_at(0), 4, 2, 2, 1, 1, 0),
        (date_at(1), 2, 0, 2, 0, 0, 1),
        (None, 1, 0, 1, 0, 0, 0),
    ]
    assert_rows(reconcile_orders(frame(spark, events)), expected)


def test_audit_trail_carries_null_quantity_across_batches(spark):
    corrections = [
        make_correction(1, 1, "F", 70),
        make_correction(2, 1, "F", None, True),
    ]
    corrections += [make_correction(0, 2, "F", 5), make_correction(4, 2, "?", 1)]
    audit_df = build_audit_trail(
        build_fills(frame(spark, [make_fill(event_id="F")])),
        frame(spark, corrections * 2, TRADE_CORRECTIONS),
    )
    expected = [
        ("F", 1, 2, True, 100, False, None, True),
        ("F", 2, 0, True, None, True, 5, False),
    ]
    assert_rows(
        audit_df.drop("reason"), [*expected, ("?", 2, 4, False, None, None, None, None)]
    )


def test_earliest_fills_exclude_null_times_and_break_ties_by_id(spark):
    times = {"A": None, "C": 1, "B": 1, "D": 0, "E": 2}
    fills_df = frame(
        spark,
        [
            make_event("O", "FILL", seconds, event_id=event_id)
            for event_id, seconds in times.items()
        ],
    )
    assert_rows(
        get_earliest_fills(fills_df, 3).select("fill_rank", "event_id"),
        [(1, "D"), (2, "B"), (3, "C")],
    )


def test_wash_alert_clears_when_own_fill_or_all_opposite_fills_are_busted(spark):
    legs = {
        "busted": ("BUY", 10.0),
        "left": ("BUY", 10.0),
        "lifted": ("SELL", 10.0),
        "alone": ("BUY", 9.0),
    }
    legs["only sell"] = ("SELL", 9.0)
    events = [
        make_fill(event_id=name, order_id=name, side=side, price=price)
        for name, (side, price) in legs.items()
    ]
    corrections = [
        make_correction(i, 1, name, 1, True)
        for i, name in enumerate(["busted", "lifted", "only sell"])
    ]
    corrections.append(make_correction(9, 2, "lifted", 1))
    rechecked_df = recheck_after_busts(
        frame(spark, events), frame(spark, corrections, TRADE_CORRECTIONS)
    )
    assert_rows(
        rechecked_df.select("order_id", "still_flagged"),
        [(name, name in ("left", "lifted")) for name in legs],
    )


def test_symbols_with_equal_counts_share_a_rank(spark):
    events = [
        make_event("O", "NEW", 0),
        make_event("O", "CANCEL", 44.999999),
        make_event("O", "FILL", 1),
        make_event("O", "NEW", None),
    ]
    events += [make_event("P", "NEW", seconds, symbol="T") for seconds in (0, 45)] + [
        make_event("Q", "NEW", 0, symbol="U")
    ]
    expected = [("S", 2, 0.4, 1, 2, 1), ("T", 2, 0.4, 1, 1, 1), ("U", 1, 0.2, 1, 1, 3)]
    assert_rows(profiles.profile_symbol_skew(frame(spark, events * 2)), expected)


def test_hot_account_symbol_threshold_is_inclusive(spark):
    events_df = frame(
        spark, [make_event("O", "NEW", 0, account_id=account) for account in "AAAABBCD"]
    )
    assert_rows(
        profiles.find_hot_account_symbols(events_df, 0.25),
        [("A", "S", 4), ("B", "S", 2)],
    )


def test_regression_predicts_next_move_and_requires_feature_variance(spark):
    series = {
        "line": [(None, 9.0), (1.0, 9.0), (2.0, -3.0), (3.0, 5.0), (9.0, 7.0)],
        None: [(1.0, 1.0)] * 3,
    }
    rows = [
        (str(sector), sector, date_at(i), *pair)
        for sector, pairs in series.items()
        for i, pair in enumerate(pairs)
    ]
    analytics_df = create_local_df(
        spark,
        rows,
        "symbol string, sector string, dt date, volatility double, log_return double",
    )
    assert_rows(
        fit_by_sector(analytics_df),
        [("line", 3, 1.0, 2.0, 1.0), (None, 2, None, None, None)],
    )


def test_referential_integrity_checks_count_all_orphan_rows(spark, tmp_path):
    deliver(
        tmp_path,
        "order_events",
        [make_fill(event_id="F"), *[make_fill(symbol="s")] * 2],
    )
    deliver(tmp_path, "market_bars", [make_bar(0, 1.0), make_bar(0, 1.0, symbol="s")])
    deliver(tmp_path, "securities_master", [{"symbol": "S"}])
    deliver(tmp_path, "order_labels", [{"order_id": "O"}, {"order_id": None}])
    deliver(tmp_path, "trade_corrections", [make_correction(1, 1, "F", 1)])
    report_df = check_links(RawData(spark, str(tmp_path)), REPORT_ONLY).select(
        "observed", "passed"
    )
    assert_rows(
        report_df,
        [(2, False), (0, True), (1, False), (1, False), (0, True)],
        ordered=True,
    )
