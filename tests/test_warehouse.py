"""Tests for loading the warehouse through its staging table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.building import make_bar, date_at, frame
from tests.comparing import assert_rows, collect_tuples
from tickwarden.jobs.warehouse import load_warehouse, publish_bucketed
from tickwarden.operators.quality import QualityError
from tickwarden.sources.schemas import WAREHOUSE_ANALYTICS


def load(lake, rows):
    return load_warehouse(lake, frame(lake.spark, rows, WAREHOUSE_ANALYTICS))


def read_close_prices(lake, table_name="warehouse_market_analytics"):
    return lake[table_name].read().select("dt", "close")


def test_load_updates_existing_dates_and_inserts_new_ones(lake):
    load(lake, [make_bar(0, 1.0), make_bar(1, 2.0)])
    for _ in range(2):
        load(lake, [make_bar(1, None), make_bar(2, 3.0)])
        assert_rows(
            read_close_prices(lake),
            [(date_at(0), 1.0), (date_at(1), None), (date_at(2), 3.0)],
        )
    assert_rows(
        read_close_prices(lake, "warehouse_staging"),
        [(date_at(1), None), (date_at(2), 3.0)],
    )


def test_rows_violating_target_constraints_are_reported_and_rejected(lake, caplog):
    invalid_rows = [
        make_bar(0, 2.0, symbol="X" * 17),
        make_bar(0, 3.0, symbol=None),
        make_bar(0, 4.0, dt=None),
    ]
    assert_rows(
        load(lake, [make_bar(0, 1.0, symbol="Ä" * 16), *invalid_rows]).select("close"),
        [(2.0,), (3.0,), (4.0,)],
    )
    assert "fits_target on warehouse_staging failed, observed 3" in caplog.text
    assert_rows(read_close_prices(lake), [(date_at(0), 1.0)])


def test_duplicate_staging_key_aborts_load(lake):
    with pytest.raises(QualityError, match="unique_key"):
        load(lake, [make_bar(0, 1.0), make_bar(0, 2.0)])
    assert_rows(read_close_prices(lake), [])


def test_stored_rows_are_sorted_by_symbol_and_date(lake):
    load(
        lake,
        [
            make_bar(day_offset, 1.0, symbol=symbol)
            for day_offset in (2, 0, 1)
            for symbol in "BA"
        ],
    )
    (file,) = lake["warehouse_market_analytics"].read().inputFiles()
    arrow_table = pq.ParquetFile(file.removeprefix("file://")).read(["symbol", "dt"])
    assert collect_tuples(arrow_table) == [
        (symbol, date_at(day_offset)) for symbol in "AB" for day_offset in range(3)
    ]


def test_bucketed_table_groups_by_symbol_without_shuffle(spark, lake, capsys):
    for day_offset in range(2):
        load(lake, [make_bar(day_offset, 1.0)])
        publish_bucketed(lake, "published", buckets=4)
    counts_df = spark.sql("SELECT symbol, count(*) FROM published GROUP BY symbol")
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows(counts_df, [("S", 2)])
