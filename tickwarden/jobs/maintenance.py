"""Maintenance job that expires old versions of the curated tables, making them unavailable for time travel."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwarden.session import run_concurrently, create_local_df
from tickwarden.sources.folders import Folder
from tickwarden.sources.lake import CURATED_TABLES, Lake

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, status string, row_count bigint, versions_left int, bytes_to_reclaim bigint"


@dataclass(frozen=True)
class PurgeResult:
    """Result of purging one table.

    ``status`` is ``purged`` if all superseded storage was freed, ``listed`` if ``unused_paths`` from other runs remain
    for their owner to delete, ``clean`` if there was nothing to purge, or ``skipped`` if the table does not exist.
    """

    table_name: str
    status: str
    row_count: int | None = None
    versions_left: int | None = None
    bytes_to_reclaim: int = 0
    unused_paths: tuple[str, ...] = ()


def purge(
    lake: Lake,
    keep: int = 0,
    tables: Iterable[str] = CURATED_TABLES,
    compact: bool = False,
) -> list[PurgeResult]:
    """Expire all but the current and ``keep`` previous versions of each existing table. Current rows are unchanged.

    Unused files that ``lake`` wrote in this run are deleted immediately. Pre-existing paths under the root are never
    deleted, only reported for the storage owner to handle. Rows superseded by merges share files with current rows,
    so their space can be reclaimed only by rewriting the table with ``compact``.
    """
    if keep < 0:
        raise ValueError(f"cannot keep {keep} versions")
    return run_concurrently(
        lake.spark,
        *[partial(_purge_table, lake, name, keep, compact) for name in tables],
    )


def build_purge_report(
    spark: SparkSession, results: Iterable[PurgeResult]
) -> DataFrame:
    """Build a report of the purge results with one row per table."""
    rows = [
        (
            result.table_name,
            result.status,
            result.row_count,
            result.versions_left,
            result.bytes_to_reclaim,
        )
        for result in results
    ]
    return create_local_df(spark, rows, _REPORT_SCHEMA)


def _purge_table(lake: Lake, name: str, keep: int, compact: bool) -> PurgeResult:
    table = lake[name]
    if not table.exists():
        logger.info("%s: not written yet, skipped", name)
        return PurgeResult(name, "skipped")
    table.compact(table.versions()[-1 - keep :][0].number, rewrite=compact)
    size_before = table.folder.size()
    unused_paths = tuple(table.reclaim())
    status = (
        "listed"
        if unused_paths
        else "purged" if table.folder.size() < size_before else "clean"
    )
    bytes_to_reclaim = sum(Folder(lake.spark, path).size() for path in unused_paths)
    return PurgeResult(
        name,
        status,
        table.read().count(),
        len(table.versions()),
        bytes_to_reclaim,
        unused_paths,
    )
