"""Resolve order chains, in which each order replaces or follows its parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from tickwarden.operators.merging import union_by_name
from tickwarden.operators.skew import SkewAwareGroups
from tickwarden.sources.scratch import materialize

# Pointer jumps between materializations. Each pass advances an order by this multiple of its current depth.
_JUMPS_PER_PASS = 3


def find_chain_roots(events: DataFrame) -> DataFrame:
    """Return each order's root order and depth. Both are null for orders in or descended from a cycle.

    Only parent orders take part in the traversal. Leaf orders are joined to their parent's result at the end.
    """
    child_events = events.filter(col("parent_order_id").isNotNull())
    edges = materialize(
        child_events.groupBy("order_id").agg(F.min("parent_order_id").alias("parent"))
    )
    parent_roots = _resolve_roots(edges).select(
        col("order_id").alias("parent"),
        when(col("at_root"), col("ancestor")).alias("root_order_id"),
        when(col("at_root"), col("depth") + 1).alias("depth"),
    )
    child_roots = (
        SkewAwareGroups.of(edges, "parent").lookup(parent_roots, "inner").rows()
    )
    is_root = col("parent").isNull()
    return (
        events.select("order_id")
        .distinct()
        .join(child_roots, "order_id", "left")
        .select(
            "order_id",
            when(is_root, col("order_id"))
            .otherwise(col("root_order_id"))
            .alias("root_order_id"),
            when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        )
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each parent's root by pointer jumping, in a number of passes logarithmic in the longest chain.

    While any unresolved order can reach a root, each pass resolves at least the nearest one. So once a pass resolves
    none, all remaining orders lead into a cycle. Resolved orders are not materialized again.
    """
    is_root = col("parent").isNull()
    initial_state = (
        edges.select(col("parent").alias("order_id"))
        .distinct()
        .join(edges, "order_id", "left")
        .select(
            "order_id",
            coalesce("parent", "order_id").alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("at_root"),
        )
    )
    current, pending_count = _materialize_state(initial_state)
    resolved_dfs, prev_pending_count = [], None
    while pending_count not in (0, prev_pending_count):
        state = union_by_name(*resolved_dfs, current)
        pending = current.filter("NOT at_root")
        prev_pending_count = pending_count
        resolved_dfs.append(current.filter("at_root"))
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump_pointers(pending, state)
        current, pending_count = _materialize_state(pending)
    return union_by_name(*resolved_dfs, current)


def _jump_pointers(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Advance each order's pointer to its ancestor's ancestor in ``state``.

    Resolved orders join on their own id and stay unchanged; otherwise a large tree would skew the join on its root.
    Neither side is pre-partitioned by the join key, so adaptive query execution can split any other skewed ancestor.
    """
    pointer = struct("ancestor", "depth", "at_root")
    ancestor_pointers = state.select(
        col("order_id").alias("via"), pointer.alias("next")
    )
    next_pointer = col("next").withField("depth", col("depth") + col("next.depth"))
    return (
        orders.withColumn(
            "via", when(col("at_root"), col("order_id")).otherwise(col("ancestor"))
        )
        .join(ancestor_pointers, "via", "left")
        .select(
            "order_id",
            when(col("at_root"), pointer).otherwise(next_pointer).alias("place"),
        )
        .select("order_id", "place.*")
    )


def _materialize_state(state: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        state.observe(observation, count_if(~col("at_root")).alias("walking"))
    )
    return materialized, observation.get["walking"]
