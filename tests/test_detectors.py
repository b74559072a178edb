"""Boundary tests for the detector thresholds. Input events are duplicated, which must not affect the results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from tests.building import time_at, make_event, frame
from tests.comparing import assert_rows, assert_results_equal
from tickwarden.operators.alerts import surveillance_alerts, with_order_dates
from tickwarden.operators.bursts import (
    detect_burst_sessions,
    detect_rapid_ordering,
    detect_order_bursts,
    detect_price_ladders,
    detect_trailing_bursts,
)
from tickwarden.operators.spoofing import (
    TILE_SIZE,
    detect_spoofing,
    with_opposite_fills,
)
from tickwarden.operators.wash import (
    detect_wash_trades,
    detect_wash_trades_by_proximity,
)
from tickwarden.settings import Settings


def log(spark, *event_groups):
    return frame(spark, [event for group in event_groups for event in group] * 2)


def make_cancelled_order(order_id, placed_at, cancelled_at, **overrides):
    return [
        make_event(order_id, "NEW", placed_at, **overrides),
        make_event(order_id, "CANCEL", cancelled_at),
    ]


def make_buy_sell_fills(name, bought_at, sold_at, **overrides):
    return [
        make_event(f"{name} buy", "FILL", bought_at, **overrides),
        make_event(f"{name} sell", "FILL", sold_at, side="SELL", **overrides),
    ]


def make_burst(start):
    return [
        event
        for i in range(4)
        for event in make_cancelled_order(f"burst {i}", start + i, start + i + 0.5)
    ]


def test_spoofing_requires_large_quantity_and_fast_cancel(spark, either_route):
    events = log(
        spark,
        make_cancelled_order("at both limits", 0, 0.5, quantity=2000),
        make_cancelled_order("stamped backwards", 1, 0, quantity=5000),
        make_cancelled_order("too slow", 0, 0.500001, quantity=5000),
        make_cancelled_order("too small", 0, 0.1, quantity=1999),
        make_cancelled_order("no size", 0, 0.1, quantity=None),
        make_cancelled_order("no time", 0, None, quantity=5000),
    )
    assert_rows(
        detect_spoofing(events),
        [
            ("at both limits", "A", "S", 500.0, "spoofing"),
            ("stamped backwards", "A", "S", -1000.0, "spoofing"),
        ],
    )


def test_order_spanning_multiple_tiles_yields_each_pair_once(spark, either_route):
    rng = Random(1)
    placement_ticks, cancel_ticks = (
        [rng.randrange(400) for _ in range(count)]
        for count in (TILE_SIZE + 9, 2 * TILE_SIZE + 1)
    )
    events = log(
        spark,
        [make_event("O", "NEW", tick / 4, quantity=2000) for tick in placement_ticks],
        [make_event("O", "CANCEL", tick / 4) for tick in cancel_ticks],
    )
    expected_latencies = [
        (250.0 * (end - start),)
        for start in placement_ticks
        for end in cancel_ticks
        if end - start <= 2
    ]
    assert_rows(detect_spoofing(events).select("latency_ms"), expected_latencies)


def test_opposite_fills_come_from_other_orders_within_ten_seconds(spark, either_route):
    fills = [
        make_event("at once", "FILL", 5, side="SELL", quantity=7),
        make_event("at the limit", "FILL", 15, side="SELL", quantity=None),
        make_event("before", "FILL", 4.999999, side="SELL"),
        make_event("after", "FILL", 15.000001, side="SELL"),
        make_event("same side", "FILL", 6),
        make_event("spoof", "FILL", 6, side="SELL"),
    ]
    events = log(
        spark,
        make_cancelled_order("spoof", 5, 5.2, quantity=2000),
        make_cancelled_order("alone", 60, 60.2, quantity=2000),
        fills,
    )
    assert_rows(
        with_opposite_fills(events).drop("event_id"), [("spoof", "A", "S", 200.0, 2, 7)]
    )


def test_only_proximity_detector_flags_wash_trade_across_bucket_boundary(
    spark, either_route
):
    events = log(
        spark,
        make_buy_sell_fills("inside", 0, 9.999, price=1.0),
        make_buy_sell_fills("across", 5, 15, price=2.0),
        make_buy_sell_fills("far apart", 5, 15.000001, price=3.0),
        make_buy_sell_fills("unpriced", 0, 1, price=None),
        [make_event("stranger", "FILL", 1, side="SELL", price=1.0, account_id="B")],
    )
    assert_rows(
        detect_wash_trades(events).select("order_id"),
        [("inside buy",), ("inside sell",)],
    )
    assert_rows(
        detect_wash_trades_by_proximity(events).select(
            "order_id", "counterpart_count", "gap_ms"
        ),
        [
            ("inside buy", 1, 9999),
            ("inside sell", 1, 9999),
            ("across buy", 1, 10_000),
            ("across sell", 1, 10_000),
        ],
    )


def test_flags_each_order_in_burst_once(spark, either_route):
    below_threshold_events = [
        make_event("quiet", "NEW", second, account_id="B") for second in range(6)
    ]
    events = log(
        spark,
        make_burst(0),
        below_threshold_events,
        [make_event("quiet", "MODIFY", 1, account_id="B")],
    )
    assert_rows(detect_order_bursts(events), [("A", "S", time_at(0), 8)])
    flagged = detect_rapid_ordering(events)
    assert_rows(
        flagged, [(f"burst {i}", "A", "S", 8, "rapid_ordering") for i in range(4)]
    )
    assert_results_equal(detect_rapid_ordering(events, hot={}), flagged)


def test_trailing_counts_and_sessions_detect_burst_across_bucket_boundary(
    spark, either_route
):
    events = log(
        spark,
        make_burst(43),
        [
            make_event("one gap earlier", "NEW", -2),
            make_event("one window earlier", "NEW", 1.5),
        ],
    )
    assert detect_order_bursts(events).isEmpty()
    counts = detect_trailing_bursts(events).select("event_time", "trailing_count")
    assert_rows(counts, [(time_at(45.5), 7), (time_at(46), 8), (time_at(46.5), 8)])
    assert_rows(
        detect_burst_sessions(events),
        [("A", "S", time_at(-2), time_at(46.5), 10, 4, 6)],
    )


def test_trailing_counts_and_sessions_match_brute_force_with_custom_thresholds(spark):
    """The event rate is close to the thresholds, so many counts fall just below or just above them."""
    rng = Random(2)
    settings = Settings(rapid_window_sec=5, rapid_count=3)
    times = sorted(rng.randrange(2000) for _ in range(600))
    events = frame(spark, [make_event("O", "NEW", time) for time in times])

    reference_counts = [
        (time_at(time), sum(time - 5 < other <= time for other in times))
        for time in times
    ]
    trailing_bursts = detect_trailing_bursts(events, settings).select(
        "event_time", "trailing_count"
    )
    assert_rows(trailing_bursts, [row for row in reference_counts if row[1] > 3])

    session_starts = [
        index
        for index, time in enumerate(times)
        if index == 0 or time - times[index - 1] > 5
    ]
    reference_sessions = [
        (time_at(times[start]), end - start)
        for start, end in pairwise([*session_starts, len(times)])
    ]
    sessions = detect_burst_sessions(events, settings).select(
        "first_time", "event_count"
    )
    assert_rows(sessions, [row for row in reference_sessions if row[1] > 3])


def test_price_ladder_requires_four_levels_cancelled_without_fills(spark, either_route):
    layered_orders = [
        make_cancelled_order(f"layer {price}", 1, 11, price=price)
        for price in (1.0, 2.0, 3.0, 4.0)
    ]
    filled_order = [
        *make_cancelled_order("filled", 1, 2, price=5.0),
        make_event("filled", "FILL", 99),
    ]
    events = log(
        spark,
        *layered_orders,
        filled_order,
        make_cancelled_order("rests", 1, 11.000001, price=6.0),
        make_cancelled_order("backwards", 1, 0, price=7.0),
    )
    assert_rows(
        detect_price_ladders(events),
        [("A", "S", "BUY", time_at(0), 4, 4, 1.0, 4.0, 400)],
    )


def test_alert_threshold_is_configurable(spark):
    events = log(
        spark,
        make_cancelled_order("fast", 99, 99, quantity=2000),
        make_buy_sell_fills("wash", 0, 1),
        make_burst(0),
    )
    assert_rows(
        surveillance_alerts(events, Settings(alert_threshold=0.9)).drop(
            "account_id", "symbol"
        ),
        [
            ("fast", "spoofing", 0.0, None, 1.0),
            ("wash buy", "wash_trade", None, None, 0.9),
            ("wash sell", "wash_trade", None, None, 0.9),
        ],
    )


def test_joining_order_dates_does_not_duplicate_alerts(spark, either_route):
    events = log(spark, make_burst(0))
    dated_alerts = with_order_dates(detect_rapid_ordering(events), events)
    assert_rows(dated_alerts.select("dt"), [(time_at(0).date(),)] * 4)
