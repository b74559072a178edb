"""End-to-end tests for the CLI commands against a shared lake."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.building import make_bar, date_at, deliver, make_event
from tests.comparing import assert_matches_sql, assert_rows
from tickwarden.cli import main
from tickwarden.plans import (
    corrections_sql,
    dashboards_sql,
    layers_sql,
    live_sql,
    surveillance_sql,
)

REPORT_STATEMENTS = {
    "alert_volume": dashboards_sql.ALERT_VOLUME,
    "top_accounts": dashboards_sql.TOP_ACCOUNTS,
    "top_alerts": dashboards_sql.TOP_ALERTS,
    "score_distribution": dashboards_sql.SCORE_DISTRIBUTION,
    "alert_detail": dashboards_sql.DATED_ALERTS,
    "alert_trend": dashboards_sql.DAILY_ALERT_TREND,
    "alerts_on_outliers": dashboards_sql.ALERTS_ON_OUTLIERS,
    "detection_quality": surveillance_sql.DETECTION_QUALITY,
    "busted_trades": dashboards_sql.BUSTED_TRADES,
    "net_positions": dashboards_sql.NET_POSITIONS,
    "fills_history": corrections_sql.VERSION_HISTORY,
    "account_activity": dashboards_sql.DAILY_ACTIVITY,
    "table_sizes": layers_sql.SIZES_AFTER_ONE_RUN,
}


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture(scope="module")
def root(run, awkward_folder, tmp_path_factory):
    """Build a lake, apply corrections and return its root directory."""
    lake_dir = tmp_path_factory.mktemp("operated")
    config = lake_dir / "settings.toml"
    config.write_text("fail_on_error = false\nrapid_count = 99\n")
    assert (
        run(
            "batch",
            "--raw",
            awkward_folder,
            "--lake",
            lake_dir,
            "--config",
            config,
            "--set",
            "rapid_count=6",
        )
        == 0
    )
    assert run("corrections", "--raw", awkward_folder, "--lake", lake_dir) == 0
    return lake_dir


@pytest.fixture
def output_of(spark, run, tmp_path):
    def run_and_read_output(*args):
        assert run(*args, "--output", tmp_path / "output") == 0
        return spark.read.parquet(str(tmp_path / "output"))

    return run_and_read_output


def test_trend_matches_reference_sql(output_of, root, awkward_folder):
    assert_matches_sql(
        output_of("trend", "XQZETA", "--lake", root),
        dashboards_sql.SYMBOL_TREND,
        awkward_folder,
    )


def test_read_returns_historical_fills_version(output_of, root, awkward_folder):
    fills = output_of("read", "gold_fills", "--version", 0, "--lake", root)
    assert_matches_sql(
        fills.drop("batch_no", "correction_id"), layers_sql.FILLS, awkward_folder
    )


def test_tables_are_queryable_by_name_after_repeated_registration(
    run, output_of, root, awkward_folder
):
    sql = """SELECT symbol, count(*) AS busted_count, sum(quantity) AS busted_quantity
        FROM desk.fills WHERE is_busted GROUP BY symbol"""
    assert run("register", "--lake", root, "--database", "desk") == 0
    busted_trades = output_of(
        "register", "--lake", root, "--database", "desk", "--sql", sql
    )
    assert_matches_sql(busted_trades, dashboards_sql.BUSTED_TRADES, awkward_folder)


def test_warehouse_load_outputs_rejected_rows(output_of, root):
    rejected = output_of("warehouse", "--lake", root, "--since", "2024-03-01").collect()
    assert rejected and all(
        len(row.symbol) > 16 and row.dt.month == 3 for row in rejected
    )


def test_stream_resumes_without_double_counting(run, output_of, root, awkward_folder):
    feed = f"{awkward_folder}/order_stream.parquet"
    for _ in range(2):
        assert (
            run("stream", "order_counts", "--feed", feed, "--lake", root, "--once") == 0
        )
    assert_matches_sql(
        output_of("read", "live_order_counts", "--lake", root),
        live_sql.LIVE_COUNTS,
        awkward_folder,
    )


def test_purge_lists_unused_files_from_previous_runs(spark, run, lake, capsys):
    for row_count in (1, 2):
        lake["reports_detection"].replace(spark.range(row_count))
    assert run("purge", "--lake", lake.root, "--tables", "reports_detection") == 0
    unused_paths = [
        Path(line.removeprefix("unused "))
        for line in capsys.readouterr().out.splitlines()
        if "unused /" in line
    ]
    assert [path.name for path in unused_paths if path.exists()] == [
        "0000000001.json",
        "0000000002.json",
        "_version=0",
    ]


def test_predefined_query_matches_reference_sql(output_of, awkward_folder):
    spoofed_orders = output_of("query", "detect_spoofing", "--raw", awkward_folder)
    assert_matches_sql(spoofed_orders, surveillance_sql.SPOOFED_ORDERS, awkward_folder)


@pytest.mark.parametrize(
    ("name", "option", "value"),
    [
        ("spoofing_with_opposite_fill", "--set", "opposite_fill_sec=1"),
        ("layering_price_ladders", "--set", "ladder_levels=2"),
        ("layering_price_ladders", "--set", "ladder_cancel_sec=1"),
        ("fills_vs_prevailing_bar", "--set", "bar_length_sec=60"),
        ("symbol_trend", "--param", "symbol=UNKNOWN"),
        ("abuse_classifier", "--param", "score_from=2024-03-27"),
    ],
)
def test_query_applies_settings_and_parameters(
    spark, run, sample_folder, tmp_path, name, option, value
):
    for output, extra_args in (("plain", ()), ("tuned", (option, value))):
        assert (
            run(
                "query",
                name,
                "--raw",
                sample_folder,
                "--output",
                tmp_path / output,
                *extra_args,
            )
            == 0
        )
    assert (
        spark.read.parquet(str(tmp_path / "plain")).count()
        != spark.read.parquet(str(tmp_path / "tuned")).count()
    )


def test_query_rejects_unsupported_settings_and_parameters(run, tmp_path, caplog):
    assert (
        run(
            "query",
            "bronze_market",
            "--raw",
            tmp_path,
            "--set",
            "rapid_count=3",
            "--param",
            "symbol=S",
        )
        == 1
    )
    assert "does not take settings, symbol" in caplog.text


def test_input_paths_layer_paths_and_securities_are_configurable(
    spark, run, output_of, tmp_path
):
    events_path = deliver(
        tmp_path / "desk",
        "order_events",
        [make_event("O", "NEW", 0), make_event("O", "FILL", 1, event_id="F")],
    )
    config = tmp_path / "desk.toml"
    config.write_text(f"""
        run_date = {date_at(2)}
        securities.S = {{ name = "Sample", sector = "tech" }}
        inputs.market_bars = "{deliver(tmp_path / "vendor", "market_bars", [make_bar(0, 10.0)])}"
        layers.gold = "{tmp_path / "curated"}"
    """)
    lake_args = ("--lake", tmp_path / "lake", "--config", config)
    assert (
        run(
            "batch",
            "--raw",
            tmp_path,
            "--input",
            f"order_events={events_path}",
            *lake_args,
        )
        == 0
    )
    assert (tmp_path / "curated" / "fills").is_dir() and not (
        tmp_path / "lake" / "gold"
    ).exists()
    assert_rows(
        output_of("read", "silver_securities", *lake_args),
        [("S", "Sample", "tech", None, date_at(2), None, True)],
    )

    (tmp_path / "busts.csv").write_text("event_id,quantity,is_busted\nF,,true\n")
    csv_args = (
        "--format",
        "csv",
        "--input",
        f"trade_corrections={tmp_path / 'busts.csv'}",
    )
    assert (
        run(
            "corrections",
            "--raw",
            tmp_path,
            *csv_args,
            *lake_args,
            "--output",
            tmp_path / "outcomes",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "outcomes")), [("F", "applied", None, True)]
    )


def test_skew_explain_prints_both_physical_plans(run, awkward_folder, capsys):
    assert run("skew", "--raw", awkward_folder, "--explain") == 0
    assert capsys.readouterr().out.count("== Physical Plan ==") == 2


def test_failed_quality_checks_and_missing_tables_exit_with_error_message(
    run, awkward_folder, tmp_path, caplog
):
    assert run("gates", "--raw", awkward_folder) == 1
    assert "has_new_parent on order_events failed" in caplog.records[-1].message
    assert run("report", "top_alerts", "--lake", tmp_path) == 1
    assert "no table is stored" in caplog.records[-1].message
    assert run("corrections", "--raw", awkward_folder, "--lake", tmp_path) == 1


def test_unknown_setting_fails_fast(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("batch", "--raw", tmp_path, "--lake", tmp_path, "--set", "speed=high")
    assert "unknown settings: speed" in capsys.readouterr().err
