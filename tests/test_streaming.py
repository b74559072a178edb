"""Tests for streaming jobs across micro-batches: out-of-order data, late data, restarts and batch retries."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, monotonically_increasing_id

from tests.building import time_at, make_correction, date_at, deliver, make_event, frame
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_results_equal,
    run_sql,
    collect_tuples,
)
from tickwarden.jobs.corrections import version_history
from tickwarden.jobs.layers import store_fills
from tickwarden.plans import live, live_sql
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.manifests import Manifest
from tickwarden.sources.raw import RawData
from tickwarden.sources.schemas import (
    ORDER_STREAM,
    RAW_TABLES,
    SECURITIES_MASTER,
    TRADE_CORRECTIONS,
)
from tickwarden.streaming import sinks
from tickwarden.streaming.alerts import spoofing_alerts
from tickwarden.streaming.catalog import STREAM_JOBS
from tickwarden.streaming.corrections import correct_fills
from tickwarden.streaming.counts import (
    backfill_counts,
    count_orders,
    count_by_sliding_window,
)
from tickwarden.streaming.inputs import read_stream
from tickwarden.streaming.landing import ingest_events, watch_late_arrivals
from tickwarden.streaming.runs import Replay

# Only the sliding window counts use a watermark, so only they need extra allowed lateness to include every event.
SETTINGS = {"order_counts": Settings(lateness_sec=86_400)}

STATEMENTS = {
    "order_counts": live_sql.LIVE_COUNTS,
    "events": live_sql.DISTINCT_LIVE_EVENTS,
    "sessions": live_sql.ACTIVITY_SESSIONS,
    "order_status": live_sql.ORDER_STATUS,
    "spoofing": live_sql.LIVE_SPOOFING,
    "wash_trades": live_sql.LIVE_WASH_TRADES,
    "bursts": live_sql.LIVE_BURSTS,
    "sector_turnover": live_sql.SECTOR_TURNOVER,
    "gold": live_sql.ORDER_OUTCOMES,
}
STREAMS_WITH_LEDGER = [
    "sessions",
    "order_status",
    "spoofing",
    "wash_trades",
    "bursts",
    "sector_turnover",
]
SECONDS_PER_DAY = 86_400


def drain(lake, job_name, feed_dir, files_per_batch=None):
    job = STREAM_JOBS[job_name]
    job.prepare(
        read_stream(lake.spark, feed_dir, job.schema, files_per_batch), lake, DEFAULTS
    ).drain()


def make_abusive_order(order_id, start):
    """Build an order that triggers every alert type. Return its initial events and those that complete the patterns."""
    initial_events = [
        make_event(order_id, "NEW", start, quantity=2000),
        make_event(order_id, "FILL", start + 1),
    ]
    initial_events += [make_event(order_id, "CANCEL", start + 2) for _ in range(5)]
    return initial_events, [
        make_event(order_id, "CANCEL", start + 0.1),
        make_event(order_id, "FILL", start + 3, side="SELL"),
    ]


def make_securities_master(sector, spark):
    record = {
        "symbol": "S",
        "sector": sector,
        "valid_from": date_at(0),
        "is_current": True,
    }
    return frame(spark, [record], SECURITIES_MASTER)


@contextmanager
def unreadable(files):
    """Temporarily corrupt ``files`` so that any job that reads one fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def make_out_of_order_deliveries(df):
    """Split ``df`` into three out-of-order deliveries, spreading duplicate rows across them."""
    return Replay(df, monotonically_increasing_id() % 3)


def replay_with_crash(replay, prepare_job, monkeypatch):
    """Crash the job after it writes its second batch but before Spark commits it, so the batch is retried on restart."""
    replay.deliver(0)
    prepare_job().drain()
    replay.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sinks, "short_lived_workspaces", power_cut)
        prepare_job().drain()
    replay.play_to(prepare_job())


@contextmanager
def power_cut():
    """Simulate a failure immediately after a batch is written."""
    yield
    raise OSError("power cut")


def test_corrections_retain_latest_versions_and_compact_older_ones(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "VERSIONS_BEFORE_FOLDING", 3)
    store_fills(lake, frame(spark, [make_event("O", "FILL", 0, event_id="F")]))
    corrections_df = frame(
        spark,
        [make_correction(i, i, "F", i, True) for i in range(1, 7)],
        TRADE_CORRECTIONS,
    )
    replay = Replay(corrections_df, col("batch_no"))
    replay.play_to(correct_fills(replay.stream, lake, Settings(audit_versions=2)))
    table = lake["gold_fills"]
    assert [
        table.read(version.number).first().quantity for version in table.versions()
    ] == [4, 5, 6]
    assert len(Manifest.load(table.folder).writes) == 4
    assert_rows(
        version_history(table).select("version", "busted_rows"),
        [(4, 1), (5, 1), (6, 1)],
    )


def test_older_correction_never_overwrites_newer_one(
    spark, lake, awkward_folder, monkeypatch
):
    raw = RawData(spark, awkward_folder)
    uncorrected_df = store_fills(lake, raw.order_events())
    replay = make_out_of_order_deliveries(raw.trade_corrections())
    replay_with_crash(replay, lambda: correct_fills(replay.stream, lake), monkeypatch)
    fills_df = (
        lake["gold_fills"]
        .read()
        .select("event_id", "symbol", "quantity", "is_busted", "correction_id")
    )
    assert_matches_sql(
        fills_df.filter("correction_id IS NOT NULL"),
        live_sql.EFFECTIVE_CORRECTIONS,
        awkward_folder,
    )
    assert fills_df.count() == uncorrected_df.count()


def test_spoofing_is_detected_when_cancel_arrives_before_placement(spark, lake):
    early_events = [
        make_event("first", "CANCEL", 0.1),
        make_event("second", "NEW", 0, quantity=2000),
    ]
    late_events = [
        make_event("first", "NEW", 0, quantity=2000),
        make_event("second", "CANCEL", 0.5),
        make_event("second", "CANCEL", 0.501),
    ]
    events = [
        *early_events,
        *[event | {"file_no": 2} for event in late_events + early_events],
    ]
    replay = Replay(frame(spark, events, ORDER_STREAM), col("file_no"))
    replay.play_to(spoofing_alerts(replay.stream, lake))
    alerts_df = (
        lake["live_spoofing"].read().select("order_id", "latency_ms", "risk_score")
    )
    assert_rows(alerts_df, [("first", 100.0, 0.94), ("second", 500.0, 0.7)])


def test_expired_windows_are_evicted_and_only_updated_windows_are_written(spark, lake):
    file_no_by_minute = {0: 1, 1: 1, 30: 2, 31: 3, 2: 4, 25: 4}
    events = [
        make_event("O", "NEW", 60 * minute, file_no=file_no)
        for minute, file_no in file_no_by_minute.items()
    ]
    replay = Replay(frame(spark, events, ORDER_STREAM), col("file_no"))
    query = replay.play_to(count_orders(replay.stream, lake))

    (state,) = [progress for progress in query.recentProgress if progress.numInputRows][
        -1
    ].stateOperators
    assert (state.numRowsTotal, state.numRowsDroppedByWatermark) == (6, 2)
    table = lake["live_order_counts"]
    assert_rows(
        table.written_by(table.versions()[-1].number).select("window_start"),
        [(time_at(1470),), (time_at(1500),)],
    )
    assert table.read().count() == 10


def test_counting_file_by_file_drops_only_late_rows(spark, sample_folder):
    def collect_counts(result):
        return {row[:3]: row[3] for row in collect_tuples(result)}

    actual_counts = collect_counts(
        live.stream_counts_with_late_files(spark, sample_folder)
    )
    min_counts, max_counts = (
        collect_counts(run_sql(sql, sample_folder))
        for sql in (live_sql.ON_TIME_LIVE_COUNTS, live_sql.LIVE_COUNTS)
    )
    assert min_counts.keys() <= actual_counts.keys() < max_counts.keys()
    assert all(
        min_counts.get(window, 1) <= count <= max_counts[window]
        for window, count in actual_counts.items()
    )


def test_backfill_matches_streaming_windows_with_uneven_slide(spark, awkward_folder):
    events_df = RawData(spark, awkward_folder).order_events()
    settings = Settings(count_window_sec=50, count_slide_sec=20)
    assert_results_equal(
        backfill_counts(events_df, settings),
        count_by_sliding_window(events_df.distinct(), settings),
    )


def test_late_arrivals_match_sql_when_streamed_file_by_file(
    spark, lake, awkward_folder
):
    replay = Replay(RawData(spark, awkward_folder).order_stream(), col("file_no"))
    replay.play_to(watch_late_arrivals(replay.stream, lake))
    assert_matches_sql(
        lake["live_late_arrivals"].read(), live_sql.LATE_ARRIVALS, awkward_folder
    )


def test_long_running_stream_keeps_version_and_file_counts_bounded(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "VERSIONS_BEFORE_FOLDING", 4)
    for second in range(9):
        feed_dir = deliver(tmp_path, "order_stream", [make_event("O", "NEW", second)])
    ingest_events(
        read_stream(spark, feed_dir, ORDER_STREAM, files_per_batch=1), lake
    ).drain()

    table = lake["live_events"]
    assert_rows(
        table.read().select("event_time"), [(time_at(second),) for second in range(9)]
    )
    # Six batches were compacted into one file and three were written since. Superseded files remain until the next compaction.
    assert (len(table.versions()), len(table.read().inputFiles())) == (4, 4)
    assert len(list(Path(table.folder.path).rglob("*.parquet"))) == 8
    assert len(table.folder.names("manifests")) == 7
