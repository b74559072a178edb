"""Idempotent streaming sinks. Replaying a micro-batch after a restart has the same effect as running it once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickwarden.sources.scratch import short_lived_workspaces
from tickwarden.sources.tables import Table
from tickwarden.streaming.runs import LiveJob

# Every micro-batch adds a table version and readers list them all, so compact after this many versions.
VERSIONS_BEFORE_FOLDING = 50


def foreach_batch(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
    keep: int = 1,
) -> LiveJob:
    """Pass each batch and its ID to ``write_batch``. Compacting ``table`` retains at least its last ``keep`` versions."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_workspaces():
            write_batch(batch, batch_id)
        compact_versions(table, keep)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return LiveJob(
        table.spark, writer.option("checkpointLocation", table.folder / "progress")
    )


def upsert_into(table: Table, updates: DataFrame) -> LiveJob:
    """Upsert streaming ``updates`` into ``table``, keeping the latest row for each key."""
    table.create(updates.schema)
    return foreach_batch(updates, table, lambda batch, _: table.merge(batch), "update")


def append_idempotently(
    table: Table, batch_id: int, get_rows: Callable[[], DataFrame]
) -> DataFrame:
    """Append ``get_rows()`` unless the table metadata already records ``batch_id``. Return the batch's stored rows."""
    if table.notes().get("batch_id") != batch_id:
        compact_versions(table)
        table.append(get_rows(), batch_id=batch_id)
    return table.written_by(table.versions()[-1].number)


def compact_versions(table: Table, keep: int = 1) -> None:
    """Compact versions once enough accumulate. Old directories remain for active readers until the next compaction."""
    if len(table.versions()) >= VERSIONS_BEFORE_FOLDING + keep:
        table.reclaim()
        table.fold(keep)
