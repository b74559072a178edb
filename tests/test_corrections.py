"""Tests for merging corrections into the fills table and purging superseded table versions."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.building import make_correction, date_at, make_event, frame
from tests.comparing import assert_rows
from tickwarden.jobs.corrections import (
    apply_corrections,
    apply_simple_corrections,
    read_affected_fill_partitions,
    version_history,
)
from tickwarden.jobs.layers import store_fills
from tickwarden.jobs.maintenance import PurgeResult, purge
from tickwarden.operators.quality import QualityError
from tickwarden.session import create_local_df
from tickwarden.settings import Settings
from tickwarden.sources.lake import Lake
from tickwarden.sources.schemas import SIMPLE_CORRECTIONS, TRADE_CORRECTIONS, to_ddl
from tickwarden.sources.tables import MissingTable

CORRECTION_FEED = [
    make_correction(9, 1, "lifted", 100, True),
    make_correction(1, 1, "amended", 70),
    make_correction(2, 1, "amended", None),
    make_correction(3, 4, "unknown", 5),
    make_correction(4, 6, "lifted", 40),
]
EXPECTED_FILLS = [
    ("lifted", 40, False),
    ("amended", None, False),
    ("untouched", 100, False),
]


@pytest.fixture
def fills(spark, lake):
    store_fills(
        lake,
        frame(
            spark,
            [
                make_event("O", "FILL", 0, event_id=event_id)
                for event_id, *_ in EXPECTED_FILLS
            ],
        ),
    )
    return lake["gold_fills"]


def apply_duplicated_corrections(lake, corrections):
    return apply_corrections(
        lake, frame(lake.spark, corrections * 2, TRADE_CORRECTIONS)
    )


def values(table, version=None):
    return table.read(version).select("event_id", "quantity", "is_busted")


def test_each_batch_commits_a_readable_version(lake, fills):
    result = apply_duplicated_corrections(lake, CORRECTION_FEED)
    assert (result.version_before, result.version_after) == (0, 3)
    assert_rows(
        result.corrected(),
        [("lifted", 100, False, 40, False), ("amended", 100, False, None, False)],
    )
    assert_rows(values(fills), EXPECTED_FILLS)
    assert_rows(values(fills, 1), [("lifted", 100, True), *EXPECTED_FILLS[1:]])
    assert_rows(
        version_history(fills),
        [
            (0, "WRITE", None, 3, 0, 0),
            (1, "MERGE", 1, 2, 0, 1),
            (2, "MERGE", 4, 0, 1, 1),
            (3, "MERGE", 6, 1, 0, 0),
        ],
    )


def test_replaying_old_batch_does_not_revert_newer_corrections(lake, fills):
    apply_duplicated_corrections(lake, CORRECTION_FEED)
    apply_duplicated_corrections(lake, CORRECTION_FEED[:3])
    assert_rows(values(fills), EXPECTED_FILLS)


def test_replayed_batch_adds_no_version_and_superseded_correction_is_not_unmatched(
    lake, fills
):
    apply_duplicated_corrections(lake, CORRECTION_FEED)
    apply_duplicated_corrections(
        lake,
        [
            *CORRECTION_FEED,
            make_correction(7, 2, "lifted", 1),
            make_correction(8, 2, "unknown", 1),
        ],
    )
    history = (
        version_history(fills)
        .filter("version > 0")
        .select("batch_no", "rows_written", "rows_unmatched")
    )
    assert_rows(history, [(1, 2, 0), (4, 0, 1), (6, 1, 0), (2, 0, 1)])


def test_conflicting_simple_corrections_are_not_applied(spark, lake, fills):
    rows = [("lifted", None, True)] * 2 + [
        ("amended", 1, False),
        ("amended", None, False),
        ("unknown", 1, True),
    ]
    batch = create_local_df(spark, rows, to_ddl(SIMPLE_CORRECTIONS))
    with pytest.raises(QualityError, match="no_conflicts"):
        apply_simple_corrections(lake, batch)
    assert len(fills.versions()) == 1
    expected = [("lifted", "applied", None, True), ("amended", "conflict", 100, False)]
    expected += [("unknown", "unmatched", None, None)]
    assert_rows(
        apply_simple_corrections(lake, batch, Settings(fail_on_conflict=False)),
        expected,
    )
    assert_rows(
        values(fills, 0), [(event_id, 100, False) for event_id, *_ in EXPECTED_FILLS]
    )


def test_simple_corrections_override_earlier_corrections_even_after_replay(
    spark, lake, fills
):
    apply_duplicated_corrections(lake, CORRECTION_FEED)
    apply_simple_corrections(
        lake,
        create_local_df(spark, [("amended", 3, False)], to_ddl(SIMPLE_CORRECTIONS)),
    )
    apply_duplicated_corrections(lake, CORRECTION_FEED[1:3])
    assert_rows(values(fills).filter("event_id = 'amended'"), [("amended", 3, False)])


def test_reads_only_fill_partitions_affected_by_corrections(spark, lake):
    store_fills(
        lake,
        frame(
            spark,
            [
                make_event("O", "FILL", 0, event_id=f"F{i}", dt=date_at(i // 2))
                for i in range(8)
            ],
        ),
    )
    affected_fills = read_affected_fill_partitions(
        lake["gold_fills"],
        frame(spark, [make_correction(1, 1, "F4", 1)], TRADE_CORRECTIONS),
    )
    assert_rows(affected_fills.select("event_id"), [("F4",), ("F5",)])


def test_empty_feed_adds_no_version(lake, fills):
    assert apply_duplicated_corrections(lake, []).corrected().isEmpty()
    assert len(fills.versions()) == 1


def test_missing_fills_table_raises_and_empty_table_is_skipped(spark, lake, caplog):
    with pytest.raises(MissingTable, match="run the batch job first"):
        apply_duplicated_corrections(lake, CORRECTION_FEED)
    store_fills(lake, frame(spark, []))
    assert apply_duplicated_corrections(lake, CORRECTION_FEED) is None
    assert "nothing to correct" in caplog.text


def test_purge_removes_old_versions_and_skips_missing_tables(lake, fills):
    apply_duplicated_corrections(lake, CORRECTION_FEED)
    assert PurgeResult("gold_fills", "purged", 3, 2) in purge(
        lake, keep=1, compact=True
    )
    assert_rows(values(fills, 2), [("lifted", 100, True), *EXPECTED_FILLS[1:]])

    results = purge(lake, compact=True)
    assert [result for result in results if result.status != "skipped"] == [
        PurgeResult("gold_fills", "purged", 3, 1)
    ]
    assert len(results) == 8
    assert len(list(Path(lake.root).rglob("*.parquet"))) == 1
    assert_rows(values(fills), EXPECTED_FILLS)


def test_purge_lists_files_from_other_runs_without_deleting_them(spark, lake, fills):
    assert purge(Lake(spark, lake.root), tables=["gold_fills"]) == [
        PurgeResult("gold_fills", "clean", 3, 1)
    ]
    fills.replace(fills.read())
    apply_duplicated_corrections(lake, CORRECTION_FEED)
    sizes_before = {
        path: path.stat().st_size for path in Path(lake.root).rglob("*.parquet")
    }
    (result,) = purge(Lake(spark, lake.root), tables=["gold_fills"])
    assert (result.status, result.versions_left) == ("listed", 1)
    assert (
        result.bytes_to_reclaim
        >= sum(
            size for path, size in sizes_before.items() if "_version=0" in path.parts
        )
        > 0
    )
    assert {
        path: path.stat().st_size for path in Path(lake.root).rglob("*.parquet")
    } == sizes_before
