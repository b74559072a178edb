"""Job that merges trade busts and amendments into the fills table and reports its version history for auditing."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lag,
    lit,
    xxhash64,
)

from tickwarden.operators import quality
from tickwarden.operators.bronze import enforce_schema
from tickwarden.operators.fills import (
    APPLIED,
    CONFLICT,
    UNMATCHED,
    compare_fill_versions,
    compute_fill_updates,
    resolve_unranked_corrections,
    get_latest_corrections,
)
from tickwarden.session import run_concurrently, create_local_df
from tickwarden.settings import DEFAULTS, REPORT_ONLY, Settings
from tickwarden.sources.lake import Lake
from tickwarden.sources.manifests import WRITE
from tickwarden.sources.schemas import SIMPLE_CORRECTIONS
from tickwarden.sources.scratch import materialize
from tickwarden.sources.tables import VERSION_COLUMN, MissingTable, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CorrectionRun:
    """Versions of the fills table before and after a correction run."""

    table: Table
    version_before: int
    version_after: int

    def corrected(self) -> DataFrame:
        """Return the fills corrected by this run, with their before and after values."""
        written = self.table.history().filter(
            col(VERSION_COLUMN).between(self.version_before + 1, self.version_after)
        )
        return compare_fill_versions(
            self.table.read(self.version_before), get_latest_corrections(written)
        )


def get_fills_table(lake: Lake) -> Table:
    """Return the gold fills table, or raise ``MissingTable`` if it does not exist."""
    table = lake["gold_fills"]
    if not table.exists():
        raise MissingTable(
            f"there is no fills table at {table.folder.path}: run the batch job first"
        )
    return table


def read_affected_fill_partitions(table: Table, corrections: DataFrame) -> DataFrame:
    """Read the fills in the date partitions affected by ``corrections``. Other partitions are scanned for IDs only."""
    fill_dates = table.history().select("event_id", "dt")
    return table.read_beside(
        fill_dates.join(
            corrections.select("event_id").distinct(), "event_id", "left_semi"
        )
    )


def apply_corrections(lake: Lake, corrections: DataFrame) -> CorrectionRun | None:
    """Merge ``corrections`` into the lake's fills, or say why there is nothing to correct."""
    table = get_fills_table(lake)
    if table.history().isEmpty():
        logger.warning(
            "the fills table at %s is empty: there is nothing to correct",
            table.folder.path,
        )
        return None
    return merge_corrections(table, corrections)


def apply_simple_corrections(
    lake: Lake, corrections: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge corrections with only ``event_id``, ``quantity`` and ``is_busted`` as a new version of the fills table.

    Returns the ``outcome`` and stored values of each referenced event. Unless disabled in the settings, conflicting
    rows fail the run before the table is modified.
    """
    table = get_fills_table(lake)
    typed = enforce_schema(corrections, SIMPLE_CORRECTIONS)
    resolved = materialize(
        resolve_unranked_corrections(read_affected_fill_partitions(table, typed), typed)
    )
    conflicts, unmatched, applied = (
        resolved.filter(col("outcome") == outcome)
        for outcome in (CONFLICT, UNMATCHED, APPLIED)
    )
    conflict_settings = replace(settings, fail_on_error=settings.fail_on_conflict)
    run_concurrently(
        lake.spark,
        lambda: quality.enforce_checks(
            quality.check_no_violations(conflicts, "no_conflicts", "corrections"),
            conflict_settings,
        ),
        lambda: quality.enforce_checks(
            quality.check_no_violations(unmatched, "names_a_fill", "corrections"),
            REPORT_ONLY,
        ),
    )
    table.merge(applied.drop("outcome"), unmatched=unmatched.count())
    stored = table.read_beside(resolved).select(*SIMPLE_CORRECTIONS)
    return resolved.select("event_id", "outcome").join(stored, "event_id", "left")


def merge_corrections(table: Table, corrections: DataFrame) -> CorrectionRun:
    """Merge each batch of ``corrections`` as its own table version, skipping identical batches already merged.

    A correction holds a fill's full values, so batches are independent of each other and can share a single join
    against the table.
    """
    correction_ids = corrections.groupBy("batch_no", "event_id").agg(
        F.max("correction_id").alias("correction_id")
    )
    fill_partitions = table.history().select(
        "event_id", xxhash64(*table.layout.partition_by).alias("day")
    )
    by_batch = (
        correction_ids.join(fill_partitions, "event_id", "left")
        .distinct()
        .groupBy("batch_no")
    )
    digest = bit_xor(xxhash64("event_id", "correction_id"))
    # Collects only one row per correction batch, each of which becomes an entry in the table's manifest.
    batch_stats = by_batch.agg(
        digest, count_if(col("day").isNull()), collect_set("day")
    ).collect()

    versions = table.versions()
    last_write = max(
        (version.number for version in versions if version.operation == WRITE),
        default=-1,
    )
    merged_metadata = [
        version.notes for version in versions if version.number > last_write
    ]
    batch_metadata = {
        row[0]: dict(zip(("batch_no", "digest", "unmatched"), row))
        for row in batch_stats
    }
    new_batches = {
        batch_no: metadata
        for batch_no, metadata in batch_metadata.items()
        if metadata not in merged_metadata
    }
    version_before = version_after = versions[-1].number
    if new_batches:
        fills = table.read(
            within=table.layout.in_partitions(
                sorted({day_hash for row in batch_stats for day_hash in row[3]})
            )
        )
        updates = compute_fill_updates(
            fills,
            corrections.filter(col("batch_no").isin(list(new_batches))),
            "batch_no",
        )
        version_after = table.merge_batches(updates, col("batch_no"), new_batches)
    logger.info(
        "fills went from version %d to version %d", version_before, version_after
    )
    return CorrectionRun(table, version_before, version_after)


def version_history(table: Table) -> DataFrame:
    """Summarize each version of the fills table since the last full write.

    The busted fill count is a running sum of ``is_busted`` changes, which avoids reading a full snapshot per version.
    """
    versions = table.versions()
    last_write = max(
        (version.number for version in versions if version.operation == WRITE),
        default=-1,
    )
    version_metadata = create_local_df(
        table.spark,
        [
            (
                version.number,
                version.operation,
                version.notes.get("batch_no"),
                version.notes.get("unmatched", 0),
            )
            for version in versions
            if version.number >= last_write
        ],
        "version int, operation string, batch_no int, rows_unmatched bigint",
    )
    history = table.history().select(
        "event_id", col(VERSION_COLUMN).alias("version"), "is_busted"
    )
    row_counts = history.groupBy("version").agg(count("*").alias("rows_written"))
    busted = col("is_busted").cast("int")
    busted_deltas = (
        history.filter(col("is_busted") | (col("version") > last_write))
        .withColumn(
            "flip",
            busted
            - lag(busted, 1, 0).over(Window.partitionBy("event_id").orderBy("version")),
        )
        .groupBy(greatest("version", lit(versions[0].number)).alias("version"))
        .agg(F.sum("flip").alias("flips"))
    )
    return (
        version_metadata.join(row_counts, "version", "left")
        .join(busted_deltas, "version", "left")
        .fillna(0, ["rows_written", "flips"])
        .select(
            "version",
            "operation",
            "batch_no",
            "rows_written",
            "rows_unmatched",
            F.sum("flips").over(Window.orderBy("version")).alias("busted_rows"),
        )
    )
