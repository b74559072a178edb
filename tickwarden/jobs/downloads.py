"""Job that ingests downloaded price files as raw market bars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickwarden.operators.downloads import parse_downloads, find_empty_downloads
from tickwarden.session import run_concurrently
from tickwarden.sources.raw import RawData

logger = logging.getLogger(__name__)


def land_downloads(downloads: DataFrame, raw: RawData) -> int:
    """Parse ``downloads`` and append them to the raw market bars for the batch job to pick up.

    Empty downloads are skipped and recorded in the raw table ``skipped_downloads``. Returns the number skipped.
    One download holds years of history, so output files are split by size rather than partitioned by date or symbol.
    """
    bars = parse_downloads(downloads)
    skipped = find_empty_downloads(downloads)
    *_, skipped_count = run_concurrently(
        raw.spark,
        lambda: raw.append(
            "market_bars", bars.withColumn("dt", bars["dt"].cast("string"))
        ),
        lambda: raw.append("skipped_downloads", skipped.hint("rebalance")),
        skipped.count,
    )
    if skipped_count:
        logger.warning(
            "skipped %d downloads without data, listed in %s",
            skipped_count,
            raw.path("skipped_downloads"),
        )
    return skipped_count
