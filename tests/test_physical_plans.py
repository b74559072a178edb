"""Test the scans and shuffle counts in the physical plans of the highest-volume queries."""

from __future__ import annotations

import re

import pytest

from tests.building import date_at, make_event, frame
from tickwarden.jobs.diagnostics import compare_burst_plans
from tickwarden.jobs.layers import store_fills
from tickwarden.operators import rings
from tickwarden.operators.alerts import surveillance_alerts
from tickwarden.operators.fills import build_fills
from tickwarden.operators.skew import HOT_ROWS_SETTING
from tickwarden.operators.wash import detect_wash_trades
from tickwarden.plans import audits, dashboards, layers, live, surveillance
from tickwarden.settings import DEFAULTS
from tickwarden.sources.raw import RawData
from tickwarden.sources.views import create_view


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        surveillance.detect_spoofing,
        surveillance.rapid_order_bursts,
        surveillance.rapid_ordering_trailing,
        surveillance.order_burst_sessions,
        audits.order_lifecycle_violations,
        dashboards.order_lifecycle_summary,
        dashboards.account_daily_activity,
        live.order_counts_backfill,
    ],
)
def test_query_uses_one_scan_and_one_shuffle_including_deduplication(
    spark, sample_folder, plan_of, query
):
    plan = plan_of(query(spark, sample_folder))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)


def test_detectors_push_down_filters_and_avoid_joins_and_python_udfs(
    spark, sample_folder, plan_of
):
    plan = plan_of(surveillance_alerts(RawData(spark, sample_folder).order_events()))
    assert (
        len(re.findall(r"PushedFilters: .*event_type", plan))
        == steps(plan, "Scan")
        == 3
    )
    assert not re.search("Join|Cartesian|Python|parent_order_id", plan)


def test_detectors_sample_event_log_once(spark, sample_folder, monkeypatch):
    events = RawData(spark, sample_folder).order_events()
    sample_calls = []
    original_sample = type(events).sample
    monkeypatch.setattr(
        type(events),
        "sample",
        lambda *args, **kwargs: sample_calls.append(1)
        or original_sample(*args, **kwargs),
    )
    surveillance_alerts(events)
    assert len(sample_calls) == 1


def test_hot_key_rows_are_materialized_to_avoid_rescan(spark, sample_folder, plan_of):
    events = RawData(spark, sample_folder).order_events()
    plan = plan_of(detect_wash_trades(events, hot={0: 1}))
    assert len(re.findall(r"PushedFilters: .*event_type", plan)) == 1


def test_pandas_udf_scores_each_alert_once(spark, sample_folder, plan_of):
    assert (
        steps(
            plan_of(surveillance.alerts_scored_in_pandas(spark, sample_folder)),
            "ArrowEvalPython",
        )
        <= 3
    )


def test_fills_are_deduplicated_without_sorting(spark, sample_folder, plan_of):
    assert "Sort" not in plan_of(
        build_fills(RawData(spark, sample_folder).order_events())
    )


def test_shared_trade_join_is_materialized(spark, sample_folder, plan_of):
    participants = rings.get_trade_participants(
        RawData(spark, sample_folder).order_events(), DEFAULTS
    )
    links = rings._find_links_by_trade(
        participants.selectExpr("*", "1 AS outsiders", "1 AS account_size")
    )
    assert "Join" not in plan_of(links)


def test_refreshed_alerts_are_read_from_gold_table(spark, awkward_folder):
    files = layers.incremental_surveillance_alerts(spark, awkward_folder).inputFiles()
    assert files and all(
        re.search("gold/surveillance_alerts/.*_version=1", file) for file in files
    )


def test_symbol_trend_pushes_down_symbol_filter(spark, sample_folder, plan_of):
    plan = plan_of(dashboards.symbol_trend(spark, sample_folder, "ANY"))
    assert re.search(r"PushedFilters: .*EqualTo\(symbol,ANY\)", plan)


def test_partitions_without_merges_are_pruned_from_join(spark, lake, plan_of):
    fills = store_fills(
        lake,
        frame(spark, [make_event("O", "FILL", 0, dt=date_at(day)) for day in range(3)]),
    )
    lake["gold_fills"].merge(fills.limit(1))
    plan = plan_of(lake["gold_fills"].read())
    assert re.search(r"PartitionFilters: \[\(xxhash64\(dt", plan) and re.search(
        r"PartitionFilters: \[NOT", plan
    )
    create_view(lake["gold_fills"], "default", "merged_fills")
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*xxhash64\(dt",
                plan_of(spark.table("merged_fills")),
            )
        )
        == 2
    )


def test_diagnostic_compares_both_plans_without_hot_keys(spark, sample_folder):
    mitigated, baseline = compare_burst_plans(
        RawData(spark, sample_folder).order_events()
    ).collect()
    assert mitigated.spread_groups > baseline.spread_groups == 0
    assert mitigated.largest_whole_group < baseline.largest_whole_group
    assert mitigated.largest_task_rows < baseline.largest_task_rows
    assert mitigated.flagged_orders == baseline.flagged_orders > 0


def test_diagnostic_reports_reduced_skew_for_hot_bucket(spark):
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events = [
        make_event(f"O{i}", "NEW", 1, account_id=str(i % 3 and i)) for i in range(3000)
    ]
    mitigated, baseline = compare_burst_plans(frame(session, events)).collect()
    assert mitigated.flagged_orders == baseline.flagged_orders == 1000
    assert baseline.largest_task_rows >= 1000 > 3 * mitigated.largest_task_rows
