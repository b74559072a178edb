"""Tests for raw data ingestion and for full and incremental loads of the lake layers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import (
    time_at,
    make_bar,
    make_correction,
    date_at,
    deliver,
    make_event,
    frame,
)
from tests.comparing import assert_rows, assert_results_equal
from tickwarden.jobs import layers
from tickwarden.jobs.corrections import apply_corrections
from tickwarden.jobs.downloads import land_downloads
from tickwarden.jobs.incremental import IncrementalOrderLoad
from tickwarden.operators.bars import get_latest_bars
from tickwarden.operators.bronze import (
    INGESTED_AT,
    SOURCE_FILE,
    to_bronze_market,
    to_bronze_orders,
)
from tickwarden.operators.quality import QualityError
from tickwarden.session import create_local_df
from tickwarden.settings import REPORT_ONLY
from tickwarden.sources.lake import CURATED_TABLES
from tickwarden.sources.raw import RawData
from tickwarden.sources.schemas import (
    MARKET_BARS,
    ORDER_EVENTS,
    TRADE_CORRECTIONS,
    to_ddl,
)

DERIVED_TABLES = [name for name in CURATED_TABLES if not name.startswith("bronze")]


def test_bronze_casts_strings_and_preserves_extra_columns(spark):
    columns = ["symbol", "dt", "open", "high", "low", "close", "volume", "venue"]
    string_schema = to_ddl(dict.fromkeys(columns, "string"))
    raw_df = create_local_df(
        spark, [(" s", "2024-03-04", "1.5", "x", None, "2", "100", "X")], string_schema
    )
    bronze_df = to_bronze_market(raw_df)
    assert_rows(
        bronze_df.select(*columns), [(" s", date_at(0), 1.5, None, None, 2.0, 100, "X")]
    )
    assert_rows(bronze_df.select(col("fetched_at") == col(INGESTED_AT)), [(True,)])
    with pytest.raises(ValueError, match="lacks the columns event_id"):
        to_bronze_orders(raw_df)


def test_bronze_appends_every_ingestion_with_source_file(spark, lake, tmp_path):
    source_path = deliver(tmp_path, "order_events", [make_event("O", "NEW", 1.5)])
    for _ in range(2):
        layers.land_orders(
            lake, RawData(spark, str(tmp_path)).as_delivered("order_events")
        )
    bronze_df = lake["bronze_orders"].read()
    assert_rows(
        bronze_df.select("event_time", col(SOURCE_FILE).contains(source_path)),
        [(time_at(1.5), True)] * 2,
    )
    assert bronze_df.select(INGESTED_AT).distinct().count() == 2


def test_ingestion_rejects_empty_input(spark, lake):
    with pytest.raises(QualityError, match="non_empty on bronze_market"):
        layers.land_market(lake, frame(spark, [], MARKET_BARS))
    assert not lake["bronze_market"].exists()


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_other_file_formats_match_parquet(spark, tmp_path, file_format):
    deliver(
        tmp_path,
        "order_events",
        [
            make_event('say "O", twice', "NEW", 0.25),
            make_event("O", "FILL", None, price=None),
        ],
    )
    parquet_source = RawData(spark, str(tmp_path))
    other_source = RawData(spark, str(tmp_path), file_format)
    other_source.append(
        "order_events",
        parquet_source.as_delivered("order_events").select(*sorted(ORDER_EVENTS)),
    )
    assert_results_equal(other_source.order_events(), parquet_source.order_events())
    bronze_df = to_bronze_orders(other_source.as_delivered("order_events"))
    assert_results_equal(bronze_df.select(*ORDER_EVENTS), parquet_source.order_events())


def test_ingests_downloads_as_raw_bars_and_records_skipped_downloads(
    spark, awkward_folder, tmp_path
):
    target = RawData(spark, str(tmp_path))
    assert land_downloads(RawData(spark, awkward_folder).bar_downloads(), target) == 4
    assert_rows(
        target.as_delivered("skipped_downloads").select("download_id"),
        [(4,), (5,), (6,), (7,)],
    )
    assert target.market_bars().filter("dt IS NOT NULL").count() == 4
    assert len(target.market_bars().inputFiles()) == 1


def test_fetch_time_ties_prefer_feed_then_highest_download_id_and_line_no(spark):
    rows = [
        make_bar(0, 1.0),
        make_bar(0, 2.0, download_id=9, line_no=9),
        make_bar(1, 3.0, download_id=1, line_no=9),
    ]
    rows += [
        make_bar(1, 4.0, download_id=2, line_no=3),
        make_bar(1, 5.0, download_id=2, line_no=2),
    ]
    bars = frame(
        spark, rows, {**MARKET_BARS, "download_id": "bigint", "line_no": "int"}
    )
    assert_rows(get_latest_bars(bars).select("close"), [(1.0,), (4.0,)])


def test_incremental_load_accepts_events_for_earlier_orders_and_rejects_orphans(
    spark, lake
):
    layers.store_orders(lake, frame(spark, [make_event("old", "NEW", 0)]))
    IncrementalOrderLoad(
        lake, frame(spark, [make_event("old", "FILL", 9, dt=date_at(30))])
    ).merge()
    with pytest.raises(QualityError, match="observed 1"):
        IncrementalOrderLoad(
            lake, frame(spark, [make_event("unknown", "FILL", 9)])
        ).merge()
    assert_rows(
        lake["silver_orders"].read().select("order_id", "final_status"),
        [("old", "FILL")] * 2,
    )


def test_late_arriving_new_event_resolves_orphan_events(spark, lake):
    layers.store_orders(lake, frame(spark, [make_event("O", "MODIFY", 0)]), REPORT_ONLY)
    changes = IncrementalOrderLoad(
        lake, frame(spark, [make_event("O", "NEW", 1)])
    ).merge()
    assert_rows(
        changes.select("sequence_no", "is_placed", "change_type"),
        [(1, True, "adopt"), (2, True, "insert")],
    )


def test_corrections_persist_after_redelivery_and_rebuild(spark, lake):
    events = frame(spark, [make_event("O", "FILL", 0, event_id="F")])
    layers.store_fills(lake, events)
    apply_corrections(
        lake, frame(spark, [make_correction(1, 1, "F", None, True)], TRADE_CORRECTIONS)
    )
    assert IncrementalOrderLoad(lake, events).add_fills().isEmpty()
    assert_rows(
        layers.store_fills(lake, events).select("quantity", "is_busted"), [(None, True)]
    )
