"""Tests for the securities dimension (SCD Type 2) and the job that maintains it."""

from __future__ import annotations

from tests.building import date_at, frame
from tests.comparing import assert_rows, assert_results_equal
from tickwarden.jobs.layers import store_securities
from tickwarden.sources.schemas import SECURITIES_FEED, SECURITIES_MASTER

ACME = {"symbol": "S", "name": "Acme", "sector": "Energy", "status": None}
HISTORY_COLUMNS = ("symbol", "sector", "valid_from", "valid_to", "is_current")


def version(start, end=None, **overrides):
    return (
        ACME
        | {
            "valid_from": date_at(start),
            "valid_to": end and date_at(end),
            "is_current": end is None,
        }
        | overrides
    )


def make_snapshot(day_offset, **overrides):
    return ACME | {"as_of": date_at(day_offset)} | overrides


def test_store_securities_builds_history_from_empty_and_is_idempotent(spark, lake):
    snapshots_df = frame(
        spark,
        [make_snapshot(0), make_snapshot(7, sector="Banking"), make_snapshot(14)],
        SECURITIES_FEED,
    )
    first_run_df = store_securities(lake, snapshots_df)
    assert_rows(
        first_run_df.select(*HISTORY_COLUMNS),
        [
            ("S", "Energy", date_at(0), date_at(7), False),
            ("S", "Banking", date_at(7), date_at(14), False),
            ("S", "Energy", date_at(14), None, True),
        ],
    )
    assert_results_equal(store_securities(lake, snapshots_df), first_run_df)
