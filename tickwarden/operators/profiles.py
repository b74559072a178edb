"""Profile the order log: data skew by symbol and account, and order cancellation latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tickwarden.functions.clock import millis_between
from tickwarden.functions.events import CANCEL, NEW, is_type
from tickwarden.operators.bursts import filter_book_events, bucket_book_events
from tickwarden.operators.timelines import filter_valid_times
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import materialize

LATENCY_PERCENTILES = (10, 50, 90, 99)

# An HLL sketch with 2**13 registers has about 1% error and is almost exact at low cardinality.
_SKETCH_BITS = 13
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def profile_symbol_skew(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each symbol's share of the burst detector's input, its rank by event count and its largest group size.

    Ranks are computed over distinct event counts rather than over symbols. Since n distinct counts require at least
    n * n / 2 events, there are few enough to sort in a single task and broadcast.
    """
    groups = bucket_book_events(events, settings.rapid_window_sec).unique(["event_id"])
    symbol_stats = materialize(
        groups.totals(group_size=count("*"))
        .rows()
        .groupBy("symbol")
        .agg(
            count("*").alias("event_count"),
            count_distinct("account_id").alias("account_count"),
            F.max("group_size").alias("largest_group"),
        )
    )
    rank_window = Window.orderBy(desc("event_count"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_ranks = (
        symbol_stats.groupBy("event_count")
        .count()
        .select(
            "event_count",
            (
                col("event_count")
                / F.sum(col("event_count") * col("count")).over(total_window)
            ).alias("share"),
            (F.sum("count").over(rank_window) - col("count") + 1)
            .cast("int")
            .alias("size_rank"),
        )
    )
    ranked = symbol_stats.join(broadcast(size_ranks), "event_count")
    return ranked.select(
        "symbol", "event_count", "share", "account_count", "largest_group", "size_rank"
    )


def estimate_active_accounts(events: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct accounts and orders per symbol, shuffling only small sketches."""

    def approx_distinct(column: str) -> Column:
        sketch = hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
        # Union the sketch with itself, because the estimate of an unmerged sketch depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return events.groupBy("symbol").agg(
        count("*").alias("raw_rows"),
        approx_distinct("account_id").alias("approx_accounts"),
        approx_distinct("order_id").alias("approx_orders"),
    )


def estimate_cancel_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate per-symbol percentiles of the latency from an order's first placement to its first cancel."""
    latencies = (
        filter_valid_times(filter_book_events(events))
        .groupBy("order_id")
        .agg(
            F.min(when(is_type(NEW), struct("event_time", "symbol"))).alias("placed"),
            F.min(when(is_type(CANCEL), col("event_time"))).alias("cancelled_at"),
        )
        .select(
            "placed.symbol",
            millis_between("placed.event_time", "cancelled_at").alias("latency_ms"),
        )
        .filter(col("latency_ms").isNotNull())
    )
    fractions = [percent / 100 for percent in LATENCY_PERCENTILES]
    quantiles = percentile_approx("latency_ms", fractions, _PERCENTILE_ACCURACY)
    return latencies.groupBy("symbol").agg(
        count("*").alias("cancelled_orders"),
        *[
            quantiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(LATENCY_PERCENTILES)
        ],
    )


def find_hot_account_symbols(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the (account, symbol) pairs that make up at least ``min_share`` of all rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives. A second scan counts
    the candidates and puts all other rows in a single group, so the long tail of pairs is never shuffled.
    """
    pairs = events.select(
        "account_id", "symbol", xxhash64("account_id", "symbol").alias("pair")
    )
    candidates = pairs.freqItems(["pair"], min_share / 2).select(
        explode("pair_freqItems").alias("candidate")
    )
    candidate_key = when(
        col("candidate").isNotNull(), struct("account_id", "symbol")
    ).alias("named")
    pair_counts = (
        pairs.join(broadcast(candidates), col("pair") == col("candidate"), "left")
        .groupBy(candidate_key)
        .agg(count("*").alias("approx_rows"))
        .withColumn("all_rows", F.sum("approx_rows").over(Window.partitionBy()))
    )
    is_hot = col("named").isNotNull() & (
        col("approx_rows") / col("all_rows") >= min_share
    )
    return pair_counts.filter(is_hot).select("named.*", "approx_rows")
