"""Test order lifecycles and their data quality checks."""

from __future__ import annotations

import pytest

from tests.building import time_at, make_event, frame
from tests.comparing import assert_rows
from tickwarden.operators import quality
from tickwarden.operators.fills import build_fills, get_earliest_fills
from tickwarden.operators.merging import union_by_name
from tickwarden.settings import REPORT_ONLY


def test_fills_default_to_not_busted_and_rank_by_time(spark):
    events = [
        make_event("late", "FILL", 9),
        make_event("first", "FILL", 1),
        make_event("tied", "FILL", 1),
        make_event("bad", "FILL", None),
    ]
    fills = build_fills(frame(spark, [*events, *events, make_event("odd", "fill", 0)]))
    assert_rows(
        fills.select("order_id", "is_busted"),
        [(fill["order_id"], False) for fill in events],
    )
    assert_rows(
        get_earliest_fills(fills, 2).select("fill_rank", "order_id"),
        [(1, "first"), (2, "tied")],
    )


def test_row_with_null_join_key_is_an_orphan(spark):
    children = frame(
        spark,
        [
            make_event("known", "FILL", 0),
            make_event("unknown", "FILL", 0),
            make_event(None, "FILL", 0),
        ],
    )
    parents = frame(spark, [make_event("known", "NEW", 0), make_event(None, "NEW", 0)])
    assert_rows(
        quality.find_orphans(children, parents, "order_id").select("order_id"),
        [("unknown",), (None,)],
    )


def test_failed_checks_raise_with_check_names_unless_report_only(spark):
    events = frame(spark, [make_event("O", "FILL", 0, price=None)] * 2)
    report = union_by_name(
        quality.non_empty(events, "log"),
        quality.no_nulls(events, "log", ["price", "quantity"]),
        quality.has_new_parent(events, "log"),
    )
    with pytest.raises(
        quality.QualityError,
        match="^no_nulls on log.price failed.*; has_new_parent on log failed",
    ):
        quality.enforce_checks(report)
    assert [tuple(check) for check in quality.enforce_checks(report, REPORT_ONLY)] == [
        ("non_empty", "log", 2, True),
        ("no_nulls", "log.price", 2, False),
        ("no_nulls", "log.quantity", 0, True),
        ("has_new_parent", "log", 1, False),
    ]
