"""Apply streaming trade corrections from the compliance feed to the stored fills."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwarden.jobs.corrections import read_affected_fill_partitions, get_fills_table
from tickwarden.operators.fills import compute_fill_updates
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.lake import Lake
from tickwarden.streaming.runs import LiveJob
from tickwarden.streaming.sinks import foreach_batch


def correct_fills(
    corrections: DataFrame, lake: Lake, settings: Settings = DEFAULTS
) -> LiveJob:
    """Merge each micro-batch of ``corrections`` into the gold fills as a new version, retaining recent ones for audit.

    Each fill records the correction currently applied to it, so batches can be replayed or arrive out of order.
    """
    table = get_fills_table(lake)

    def merge_corrections(batch: DataFrame, _: int) -> None:
        table.merge(
            compute_fill_updates(read_affected_fill_partitions(table, batch), batch)
        )

    return foreach_batch(
        corrections, table, merge_corrections, keep=settings.audit_versions
    )
