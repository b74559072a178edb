"""Test that jobs keep shuffle volume and storage proportional to their input."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timezone, spark_partition_id

from tests.building import make_large_event_log, date_at, deliver, make_event, frame
from tests.comparing import assert_rows, assert_results_equal
from tests.effort import measure_write_memory, measure_rows_read, measure_shuffle_bytes
from tickwarden.jobs import layers
from tickwarden.jobs.incremental import ORDER_TABLES, IncrementalOrderLoad
from tickwarden.operators.fills import build_fills
from tickwarden.operators.quality import QualityError, orphan_events, without_orphans
from tickwarden.operators.skew import TASK_ROWS_SETTING
from tickwarden.plans.serving import register_serving_tables
from tickwarden.session import with_session_conf
from tickwarden.settings import REPORT_ONLY
from tickwarden.sources.scratch import materialize
from tickwarden.streaming.counts import backfill_counts, count_by_sliding_window


def test_late_batch_shuffles_only_affected_events(spark, lake):
    events = materialize(make_large_event_log(spark, 60_000))
    IncrementalOrderLoad(lake, events).carry_to_gold()
    id_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(events.select("event_id").repartition("event_id"))
    )
    for order_id in ("O1", "O2"):
        late_events = frame(
            spark, [make_event(order_id, "FILL", 1), make_event(order_id, "CANCEL", 2)]
        )
        assert (
            measure_shuffle_bytes(
                spark, IncrementalOrderLoad(lake, late_events).carry_to_gold
            )
            < id_shuffle_bytes / 2
        )
        events = events.unionByName(late_events)
    for name, build in ORDER_TABLES.items():
        assert_results_equal(lake[name].read(), build(events))


def test_tables_and_shuffles_use_zstd_compression(spark, lake):
    layers.store_orders(
        lake, layers.land_orders(lake, frame(spark, [make_event("O", "NEW", 0)]))
    )
    footers = [pq.read_metadata(file) for file in Path(lake.root).rglob("*.parquet")]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 2
    assert spark.sparkContext.getConf().get("spark.io.compression.codec") == "zstd"


def test_orphan_filters_do_not_shuffle_valid_events(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    valid_events = make_large_event_log(session, 60_000).union(
        make_large_event_log(session, 10)
    )
    orphans = frame(
        session, [make_event("orphan", "FILL", 1), make_event(None, "FILL", 2)]
    )
    events = materialize(valid_events.unionByName(orphans))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(events.repartition("order_id"))
    )
    for filter_fn, expected in (
        (orphan_events, orphans),
        (without_orphans, valid_events),
    ):
        assert (
            measure_shuffle_bytes(
                spark, lambda filter_fn=filter_fn: materialize(filter_fn(events))
            )
            < full_shuffle_bytes / 3
        )
        assert_results_equal(filter_fn(events), expected)


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_backfill_partition_size_stays_bounded_as_input_grows(spark, size):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "2000")
    events = make_large_event_log(session, size)
    counts = backfill_counts(events)
    assert (
        counts.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )
    assert_results_equal(counts, count_by_sliding_window(events))


def test_high_volume_day_is_ingested_in_parallel_without_shuffle(spark, lake):
    events = make_large_event_log(spark, 60_000)
    assert (
        measure_shuffle_bytes(spark, lambda: layers.land_orders(lake, events)) < 10_000
    )
    assert len(lake["bronze_orders"].read().inputFiles()) == 2
    assert_results_equal(lake["bronze_orders"].read().select(*events.columns), events)


@pytest.mark.parametrize("failure", [None, "a failed gate"])
def test_ingestion_writes_date_partitions_without_sorting(spark, lake, failure):
    edge_cases = [
        make_event(None, None, None, dt=None),
        make_event("O", "NEW", 0, event_id="B0", dt=date_at(1)),
    ]
    events = (
        make_large_event_log(spark, 90_000, days=3)
        .unionByName(frame(spark, edge_cases * 2))
        .coalesce(1)
    )
    assert (
        measure_write_memory(
            spark, lambda: layers.land_orders(lake, events, failure=failure)
        )
        == 0
    )
    assert len(lake["bronze_orders"].read().inputFiles()) == 4
    assert_results_equal(lake["bronze_orders"].read().select(*events.columns), events)


def test_writes_one_file_per_date_when_dates_exceed_open_file_limit(spark, lake):
    events = make_large_event_log(spark, 1000, days=50).coalesce(1)
    table = lake["bronze_orders"]
    table.replace(events, in_place=True)
    assert len(table.read().inputFiles()) == 50
    assert_results_equal(table.read(), events)


def test_with_session_conf_inherits_settings_without_mutating_original_session(spark):
    session = spark.newSession()
    time_zone_key = "spark.sql.session.timeZone"
    max_records_key = "spark.sql.files.maxRecordsPerFile"
    session.conf.set(time_zone_key, "Asia/Tokyo")
    df = with_session_conf(
        session.range(1).select(current_timezone()), {max_records_key: "7"}
    )
    assert_rows(df, [("Asia/Tokyo",)])
    assert (
        df.sparkSession.conf.get(max_records_key),
        session.conf.get(max_records_key),
    ) == ("7", "0")
    assert not session.catalog.listTables("global_temp")


def test_batch_spanning_many_dates_writes_one_file_per_date(spark, lake):
    assert (
        len(
            layers.land_orders(
                lake, make_large_event_log(spark, 60_000, days=20)
            ).inputFiles()
        )
        == 20
    )


def test_fills_load_from_silver_to_gold_without_shuffle(spark, lake):
    silver = layers.store_orders(lake, make_large_event_log(spark, 60_000, days=2))
    assert (
        measure_shuffle_bytes(
            spark, lambda: layers.store_fills(lake, silver, are_distinct=True)
        )
        < 10_000
    )
    assert len(lake["gold_fills"].read().inputFiles()) == 2
    assert_results_equal(lake["gold_fills"].read(), ORDER_TABLES["gold_fills"](silver))


def test_non_empty_check_counts_rows_without_rereading_bronze(spark, lake, caplog):
    events = materialize(make_large_event_log(spark, 30_000))
    with caplog.at_level("INFO", "tickwarden"):
        assert (
            measure_rows_read(spark, lambda: layers.land_orders(lake, events))
            == 2 * 30_000
        )
    assert "non_empty on bronze_orders passed, observed 30000" in caplog.text


def test_orphan_check_counts_each_orphan_once_without_rereading_silver(spark, lake):
    events = frame(
        spark,
        [
            make_event("O", "NEW", 0),
            make_event("orphan", "FILL", 1),
            make_event(None, "FILL", None),
        ]
        * 2,
    )

    def assert_store_fails():
        with pytest.raises(
            QualityError, match="has_new_parent on silver_orders failed, observed 2"
        ):
            layers.store_orders(lake, events)

    assert measure_rows_read(spark, assert_store_fails) == 0
    assert not lake["silver_orders"].exists()
    assert_rows(layers.store_orders(lake, frame(spark, [])), [])
    assert_rows(
        layers.store_orders(lake, materialize(events).filter("quantity < 0")), []
    )


def test_serving_fills_and_alerts_are_built_from_silver(
    spark, awkward_folder, monkeypatch
):
    reads_from_silver = []
    for name in ("build_fills", "surveillance_alerts"):

        def spy(events, *args, build=getattr(layers, name), **kwargs):
            reads_from_silver.append(
                {"silver/orders" in file for file in events.inputFiles()}
            )
            return build(events, *args, **kwargs)

        monkeypatch.setattr(layers, name, spy)
    register_serving_tables(spark, awkward_folder, "served_from_silver")
    assert reads_from_silver == [{True}, {True}]


@pytest.mark.parametrize(
    "difference", [{}, {"price": None}, {"side": "SELL"}, {"parent_order_id": "P"}]
)
def test_fills_sharing_an_event_id_are_deduplicated_by_trade_fields(
    spark, lake, either_route, difference
):
    fill = make_event("O", "FILL", 0)
    null_fill = make_event(None, "FILL", None, symbol=None, dt=None)
    events = frame(
        spark,
        [
            fill,
            fill | difference,
            fill,
            null_fill,
            null_fill,
            make_event("quiet", "FILL", 60),
        ],
    )
    layers.store_order_tables(lake, events, REPORT_ONLY)
    assert_results_equal(lake["gold_fills"].read(), build_fills(events))
    assert lake["gold_surveillance_alerts"].read().count() == ("side" in difference)


def test_empty_event_log_produces_empty_order_tables(spark, lake):
    for events in (frame(spark, []), materialize(frame(spark, []))):
        layers.store_order_tables(lake, events)
        assert [lake[name].read().count() for name in ORDER_TABLES] == [0, 0, 0]
