"""Build executed trades and apply the busts and amendments that compliance sends later.

A correction overwrites both a fill's quantity and its bust flag. Corrections are ranked by batch and then by id, and
the highest-ranked one applies, so a later correction can reverse a bust. Unmatched corrections never insert a fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tickwarden.functions.events import FILL, has_event_time, is_type

TRADE_COLUMNS = (
    "event_id",
    "order_id",
    "account_id",
    "symbol",
    "side",
    "price",
    "quantity",
    "event_time",
    "dt",
)
FILL_COLUMNS = (*TRADE_COLUMNS, "is_busted")
# These columns identify the correction currently applied to a fill. They are null until it is corrected.
CORRECTION_RANK_COLUMNS = ("batch_no", "correction_id")
_CORRECTION_FIELDS = (*CORRECTION_RANK_COLUMNS, "quantity", "is_busted")
_MAX_CORRECTION_ID = 2**63 - 1

APPLIED = "applied"
CONFLICT = "conflict"
UNMATCHED = "unmatched"


def build_fills(events: DataFrame, *, are_distinct: bool = False) -> DataFrame:
    """Return one uncorrected row per executed trade. Set ``are_distinct`` to skip the deduplication shuffle."""
    trades = events.filter(is_type(FILL)).select(*TRADE_COLUMNS)
    return (trades if are_distinct else trades.distinct()).withColumns(
        {
            "is_busted": lit(False),
            "batch_no": lit(None).cast("int"),
            "correction_id": lit(None).cast("bigint"),
        }
    )


def get_earliest_fills(fills: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` fills by event time, numbered in ``fill_rank``."""
    earliest = (
        fills.filter(has_event_time()).orderBy("event_time", "event_id").limit(count)
    )
    return earliest.withColumn(
        "fill_rank", row_number().over(Window.orderBy("event_time", "event_id"))
    )


def get_latest_corrections(corrections: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the highest-ranked correction for each combination of ``event_id`` and any ``extra_keys``."""
    key_cols = ["event_id", *extra_keys]
    value_cols = [name for name in corrections.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*CORRECTION_RANK_COLUMNS)).alias("last")
    return corrections.groupBy(*key_cols).agg(latest).select(*key_cols, "last.*")


def apply_corrections(fills: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all ``fills`` with their latest correction applied, if any. The input fills must be uncorrected."""
    joined = fills.join(
        _pack_corrections(
            get_latest_corrections(corrections.select("event_id", *_CORRECTION_FIELDS))
        ),
        "event_id",
        "left",
    )
    is_corrected = col("correction").isNotNull()
    return joined.withColumns(
        {
            name: when(is_corrected, col("correction")[name]).otherwise(col(name))
            for name in _CORRECTION_FIELDS
        }
    ).drop("correction")


def compute_fill_updates(
    fills: DataFrame, corrections: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return updated rows for the fills that ``corrections`` match, one per ``event_id`` and any ``extra_keys``.

    Corrections ranked below the one already applied are skipped, so a replayed or stale one cannot revert a fill.
    """
    latest = _pack_corrections(
        get_latest_corrections(
            corrections.select("event_id", *_CORRECTION_FIELDS), *extra_keys
        )
    )
    incoming_rank = struct(
        *[col("correction")[name].alias(name) for name in CORRECTION_RANK_COLUMNS]
    )
    return (
        fills.join(latest, "event_id")
        .filter(incoming_rank >= struct(*CORRECTION_RANK_COLUMNS))
        .withColumns({name: col("correction")[name] for name in _CORRECTION_FIELDS})
        .drop("correction")
    )


def resolve_unranked_corrections(fills: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the ``outcome`` and resulting fill for each event referenced by unranked ``corrections``.

    These corrections have no ordering, so a fill with differing ones is a ``conflict`` and stays unchanged. An
    ``applied`` row outranks the entire batch of the correction it replaces, so only a later batch can override it.
    """
    grouped = (
        corrections.select("event_id", "quantity", "is_busted")
        .distinct()
        .groupBy("event_id")
    )
    candidates = grouped.agg(
        F.count("*").alias("offers"),
        F.max("quantity").alias("size"),
        F.max("is_busted").alias("bust"),
    )
    outcome = (
        when(col("is_fill").isNull(), UNMATCHED)
        .when(col("offers") > 1, CONFLICT)
        .otherwise(APPLIED)
    )
    classified = candidates.join(
        fills.withColumn("is_fill", lit(True)), "event_id", "left"
    ).withColumn("outcome", outcome)
    new_values = {
        "quantity": col("size"),
        "is_busted": col("bust"),
        "batch_no": coalesce("batch_no", lit(0)),
        "correction_id": lit(_MAX_CORRECTION_ID),
    }
    is_applied = col("outcome") == APPLIED
    updates = {
        name: when(is_applied, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return classified.withColumns(updates).select(*fills.columns, "outcome")


def compare_fill_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each fill's quantity and bust flag from ``before`` and ``after`` side by side."""
    old_values = before.selectExpr(
        "event_id", "quantity AS quantity_before", "is_busted AS busted_before"
    )
    return old_values.join(
        after.selectExpr(
            "event_id", "quantity AS quantity_after", "is_busted AS busted_after"
        ),
        "event_id",
    )


def build_audit_trail(fills: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each fill's values before and after every batch that corrects it, plus the unmatched corrections.

    Corrections are deduplicated to one row per fill and batch before the window is applied.
    """
    values = struct("quantity", "is_busted")
    batch_window = Window.partitionBy("event_id").orderBy("batch_no")
    is_matched = col("original").isNotNull()
    return (
        get_latest_corrections(corrections, "batch_no")
        .join(fills.select("event_id", values.alias("original")), "event_id", "left")
        .withColumn("after", when(is_matched, values))
        .withColumn("before", coalesce(lag("after").over(batch_window), "original"))
        .select(
            "event_id",
            *CORRECTION_RANK_COLUMNS,
            "reason",
            is_matched.alias("matched"),
            col("before.quantity").alias("quantity_before"),
            col("before.is_busted").alias("busted_before"),
            col("after.quantity").alias("quantity_after"),
            col("after.is_busted").alias("busted_after"),
        )
    )


def _pack_corrections(corrections: DataFrame) -> DataFrame:
    return corrections.select(
        "event_id", struct(*_CORRECTION_FIELDS).alias("correction")
    )
