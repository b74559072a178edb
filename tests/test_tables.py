"""Tests for stored tables: versioning, on-disk layout and SQL views."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.comparing import assert_rows
from tickwarden.session import create_local_df
from tickwarden.sources.layouts import TableLayout
from tickwarden.sources.manifests import Manifest
from tickwarden.sources.tables import MissingTable, Table
from tickwarden.sources.views import create_view

LAYOUT = TableLayout(key=("id",), partition_by=("part",))
FIRST_ROWS = [
    (1, "a", "one"),
    (2, None, "two"),
    (3, "b", "three"),
    (None, "a", "no key"),
]
SECOND_ROWS = [
    (1, "a", None),
    (2, None, "two again"),
    (3, "b", "three"),
    (None, "a", "no key"),
]
THIRD_ROWS = [
    (1, "a", "one again"),
    (2, None, "two again"),
    (3, "b", "three"),
    (None, "a", "changed"),
    (4, "c", "four"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(
        spark, values, "id int, part string, value string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), LAYOUT)


@pytest.fixture
def merged_twice(table, rows):
    table.replace(rows(*FIRST_ROWS))
    table.merge(rows(*SECOND_ROWS[:2]))
    table.merge(rows(THIRD_ROWS[0], *THIRD_ROWS[3:]))
    return table


def list_data_files(table):
    return set(Path(table.folder.path).rglob("*.parquet"))


def test_table_does_not_exist_until_created(table, rows):
    assert not table.exists()
    with pytest.raises(MissingTable):
        table.read()
    table.create(rows().schema)
    assert_rows(table.read(), [])


def test_every_version_stays_readable(merged_twice):
    for version, expected in enumerate([FIRST_ROWS, SECOND_ROWS, THIRD_ROWS]):
        assert_rows(merged_twice.read(version), expected)
    assert_rows(merged_twice.written_by(1), SECOND_ROWS[:2])


def test_table_can_be_overwritten_from_its_own_rows(merged_twice):
    merged_twice.replace(merged_twice.read().filter("id = 4"))
    assert_rows(merged_twice.read(), THIRD_ROWS[4:])


def test_failed_write_leaves_table_unchanged(table, rows):
    """The write failure is simulated."""
    table.replace(rows(*FIRST_ROWS))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("string"))
        )
    assert_rows(table.read(), FIRST_ROWS)
    assert table.replace(rows(*SECOND_ROWS)) == 1


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, table, rows, monkeypatch
):
    table.replace(rows(*FIRST_ROWS))
    original_publish = table.folder.publish_text

    def publish_after_concurrent_write(name, text):
        Table(spark, table.folder.path, LAYOUT).replace(rows(*SECOND_ROWS))
        original_publish(name, text)

    monkeypatch.setattr(table.folder, "publish_text", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.replace(rows(*THIRD_ROWS))
    assert_rows(table.read(), SECOND_ROWS)


def test_append_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows(FIRST_ROWS[0]))
    table.append(rows(FIRST_ROWS[2]).withColumn("odd.name", lit(7)))
    with pytest.raises(TypeError, match="value"):
        table.append(rows(FIRST_ROWS[0]).withColumn("value", lit(1)))
    assert_rows(table.read(), [(*FIRST_ROWS[0], None), (*FIRST_ROWS[2], 7)])


def test_merge_stores_extra_columns_without_changing_table_schema(table, rows):
    table.replace(rows(*FIRST_ROWS))
    version = table.merge(rows(*SECOND_ROWS[:2]).withColumn("why", lit("restated")))
    assert_rows(
        table.written_by(version), [(*row, "restated") for row in SECOND_ROWS[:2]]
    )
    assert_rows(table.read(), SECOND_ROWS)


def test_compaction_retains_later_versions_and_frees_superseded_files(merged_twice):
    superseded_files = {
        file for file in list_data_files(merged_twice) if "_version=2" not in file.parts
    }
    merged_twice.compact(1)
    assert merged_twice.reclaim() == []
    assert superseded_files and not superseded_files & list_data_files(merged_twice)
    assert [version.number for version in merged_twice.versions()] == [1, 2]
    assert_rows(merged_twice.read(1), SECOND_ROWS)
    assert_rows(merged_twice.read(), THIRD_ROWS)
    with pytest.raises(MissingTable, match="versions 1 to 2"):
        merged_twice.read(0)


def test_reclaim_reports_files_from_other_runs_without_deleting_them(
    spark, merged_twice
):
    original_files = list_data_files(merged_twice)
    reopened_table = Table(spark, merged_twice.folder.path, LAYOUT)
    reopened_table.compact()
    assert {
        file
        for folder in reopened_table.reclaim()
        for file in Path(folder).rglob("*.parquet")
    } == original_files
    assert_rows(reopened_table.read(), THIRD_ROWS)


def test_fold_compacts_only_recent_writes(merged_twice):
    base_files = set(merged_twice.read(0).inputFiles())
    merged_twice.fold()
    merged_twice.reclaim()
    assert len(merged_twice.versions()) == 1
    assert len(set(merged_twice.read().inputFiles()) - base_files) == 1
    assert_rows(merged_twice.read(), THIRD_ROWS)


def test_fold_after_each_append_keeps_manifest_small(table, rows):
    for row_id in range(12):
        table.append(rows((row_id, "a", None)))
        table.fold()
    assert len(Manifest.load(table.folder).writes) == 2
    assert_rows(table.read().select("id"), [(row_id,) for row_id in range(12)])


def test_write_produces_one_file_per_table_partition(spark, table):
    table.replace(
        spark.range(0, 600, numPartitions=12).selectExpr("id", "string(id % 3) AS part")
    )
    assert sorted(file.parent.name for file in list_data_files(table)) == [
        "part=0",
        "part=1",
        "part=2",
    ]


def test_view_reflects_every_write_operation(spark, table, rows):
    table.replace(rows())
    create_view(table, "default", "followed")
    writes = [
        (lambda: None, []),
        (lambda: table.replace(rows(*FIRST_ROWS)), FIRST_ROWS),
        (lambda: table.merge(rows(*SECOND_ROWS[:2])), SECOND_ROWS),
        (lambda: table.merge(rows(THIRD_ROWS[0], *THIRD_ROWS[3:])), THIRD_ROWS),
        (table.compact, THIRD_ROWS),
        (table.reclaim, THIRD_ROWS),
    ]
    for write, expected in writes:
        write()
        assert_rows(spark.sql("SELECT * FROM followed"), expected)


def test_recreated_view_includes_new_columns(spark, table, rows):
    for df in (rows(FIRST_ROWS[0]), rows(FIRST_ROWS[0]).withColumn("added", lit(7))):
        table.replace(df)
        create_view(table, "default", "widened")
    assert_rows(spark.table("widened"), [(*FIRST_ROWS[0], 7)])
