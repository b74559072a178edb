"""Skew-aware window functions and lookup joins that stay parallel when one group holds much of the data.

A window sends a whole group to one task, and adaptive query execution (AQE) splits neither windows nor joins against
an aggregate. ``SkewAwareGroups`` first samples the keys to find hot groups, which are too large for one task. Ordinary
groups use the standard plan with a single shuffle, while hot groups are aggregated in two stages or split into slices.
Which groups are classified as hot affects the plan but never the result: every row takes one of the two paths.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from tickwarden.operators.merging import join_on, union_by_name
from tickwarden.operators.scans import Scan, scan_groups, scan_in_slices, cumulative
from tickwarden.session import get_parallelism
from tickwarden.sources.scratch import materialize, get_scratch_dir

HOT_ROWS_SETTING = "spark.tickwarden.hotGroupRows"
DEFAULT_HOT_ROWS = 50_000
TASK_ROWS_SETTING = "spark.tickwarden.smallTaskRows"
DEFAULT_TASK_ROWS = 250_000

# Expected number of sampled rows for a group at the threshold, which gives about 10% error in its estimated size.
_HOT_GROUP_SAMPLE_ROWS = 100
# Use several slices per task to even out imbalance from hash partitioning.
_SLICES_PER_TASK = 4

Transform = Callable[[DataFrame], DataFrame]
# Maps each hot group's key hash to its estimated row count.
HotGroupSizes = Mapping[int, float]


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, with any hot groups held in a separate DataFrame from the ordinary ones."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None
    slices: int = 1
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *keys: str,
        like: DataFrame | Sequence[DataFrame] = (),
        at_most: float = math.inf,
        hot: HotGroupSizes | None = None,
    ) -> SkewAwareGroups:
        """Group ``df`` by ``keys``, scanning the key columns once to find hot groups unless ``hot`` is provided.

        If ``df`` is expensive to compute, pass its cheaper upstream DataFrames as ``like`` to scan those instead.
        ``at_most`` is an upper bound on the row count; the scan is skipped if it is within the hot group threshold.
        Sorting is fastest when the first key is a high-cardinality numeric or timestamp column.
        """
        # Hot groups need the shared scratch directory. Fail fast if it is missing, rather than when a key becomes hot.
        get_scratch_dir(df.sparkSession)
        threshold = _get_hot_row_threshold(df.sparkSession)
        parallelism = get_parallelism(df.sparkSession)
        if hot is None and at_most > threshold:
            (hot,) = find_hot_groups(
                [like] if isinstance(like, DataFrame) else like or [df],
                hash_group_key(*keys),
            )
        if not hot:
            return cls(keys, df)
        is_hot = hash_group_key(*keys).isin(list(hot))
        num_slices = _SLICES_PER_TASK * min(
            parallelism, math.ceil(sum(hot.values()) / threshold)
        )
        return cls(keys, df.filter(~is_hot), df.filter(is_hot), is_hot, num_slices)

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, func: Transform) -> SkewAwareGroups:
        """Apply ``func`` to all groups. It must be safe on skewed data, such as a filter or an aggregation."""
        return self._route(func, func)

    def shortcut(self, func: Transform) -> SkewAwareGroups:
        """Apply ``func`` to ordinary groups only. It must be purely an optimization, since hot groups skip it."""
        return replace(self, ordinary=func(self.ordinary))

    def in_small_tasks(self, row_count: int) -> SkewAwareGroups:
        """Repartition the ordinary groups in proportion to ``row_count`` ahead of a memory-intensive step.

        Later steps reuse this shuffle. If there are too few rows to give every core a task, partitioning is left to AQE.
        """
        spark = self.ordinary.sparkSession
        num_partitions = math.ceil(
            row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        )
        if num_partitions <= min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ):
            return self
        return self.shortcut(lambda df: df.repartition(num_partitions, *self.keys))

    def unique(
        self,
        order_by: Sequence[str],
        prefer: Sequence[str] = (),
        conflicts: Observation | None = None,
    ) -> SkewAwareGroups:
        """Deduplicate each group on ``order_by``, keeping the first row when sorted by ``prefer``.

        Without ``prefer``, rows that tie on ``order_by`` must be exact duplicates.

        For ordinary groups, a later step with the same ordering reuses the shuffle and sort, and the ``found`` metric
        of ``conflicts`` records whether any tied rows differ. Hot groups keep all conflicting rows unless ``prefer``
        is given.
        """

        def deduplicate_ordinary(df: DataFrame) -> DataFrame:
            # Compare columns individually: a struct would be built before the shuffle, shuffling each column twice.
            window = Window.partitionBy(*self.keys).orderBy(*order_by, *prefer)
            is_duplicate = _matches_previous_row(order_by, window)
            if conflicts is None:
                return _filter_by_window(df, ~is_duplicate)
            value_cols = [
                name for name in df.columns if name not in (*self.keys, *order_by)
            ]
            flagged = df.withColumn(
                "_differs",
                when(is_duplicate, ~_matches_previous_row(value_cols, window)),
            )
            observed = flagged.observe(conflicts, F.max("_differs").alias("found"))
            return observed.filter("_differs IS NULL").drop("_differs")

        def deduplicate_hot(df: DataFrame) -> DataFrame:
            # Both branches deduplicate map-side before the shuffle, so a heavily duplicated row cannot overload a task.
            if not prefer:
                return df.distinct()
            window = Window.partitionBy(*order_by, *self.keys).orderBy(*prefer)
            return _filter_by_window(df, row_number().over(window) == 1)

        return self._route(deduplicate_ordinary, deduplicate_hot)

    def totals(self, **aggregates: Column) -> SkewAwareGroups:
        """Add group-level aggregates to each row. Hot rows are materialized first because they are read twice."""
        if self.hot is not None and not self.is_stored:
            return replace(self, hot=materialize(self.hot), is_stored=True).totals(
                **aggregates
            )
        return self._route(
            lambda df: self._windowed(df, aggregates),
            lambda df: self._joined(df, aggregates),
        )

    def having(self, condition: Column, **aggregates: Column) -> SkewAwareGroups:
        """Keep the groups whose ``aggregates`` meet ``condition``."""
        return self.totals(**aggregates).transform(
            lambda df: df.filter(condition).drop(*aggregates)
        )

    def lookup(self, lookup_df: DataFrame, how: str = "left") -> SkewAwareGroups:
        """Join to ``lookup_df``, which must have at most one row per group. ``how`` is any left or inner join type."""
        keys = list(self.keys)

        def broadcast_join(df: DataFrame) -> DataFrame:
            # Cast the join keys because hashes depend on type. The filter limits the broadcast to one row per hot group.
            cast_lookup = lookup_df.withColumns(
                {key: col(key).cast(df.schema[key].dataType) for key in keys}
            )
            return df.join(broadcast(cast_lookup.filter(self.is_hot)), keys, how)

        return self._route(lambda df: df.join(lookup_df, keys, how), broadcast_join)

    def running(
        self,
        order_by: Sequence[str],
        *passes: Mapping[str, Scan],
        within: Sequence[str] = (),
    ) -> SkewAwareGroups:
        """Add running aggregates over each group, sorted by ``order_by``. A pass may use columns from earlier passes.

        Rows must not tie on ``order_by``. ``within`` lists extra partition columns that subdivide the groups.
        """
        keys = [*self.keys, *within]
        return self._route(
            lambda df: scan_groups(df, keys, order_by, passes),
            lambda df: scan_in_slices(df, keys, order_by, passes, self.slices),
        )

    def trailing(
        self,
        order_by: Sequence[str],
        lookback: int,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> SkewAwareGroups:
        """Apply ``func``, whose window functions look back at most ``lookback`` rows, to deduplicated groups.

        Hot groups are split into overlapping blocks, each including the last ``lookback`` rows of the previous block.
        """

        def apply_in_blocks(df: DataFrame) -> DataFrame:
            block_size = max(
                _get_hot_row_threshold(df.sparkSession) // _SLICES_PER_TASK, lookback, 1
            )
            numbered = scan_in_slices(
                df,
                self.keys,
                order_by,
                [{"_place": cumulative(F.sum, lit(1))}],
                self.slices,
            )
            primary_block, overlap_block = (
                expr(f"(_place + {offset}) div {block_size}")
                for offset in (0, lookback)
            )
            overlapping = numbered.withColumn(
                "_block", explode(array_distinct(array(primary_block, overlap_block)))
            )
            blocks = func(
                overlapping, Window.partitionBy(*self.keys, "_block").orderBy("_place")
            )
            return blocks.filter(col("_block") == primary_block).drop(
                "_block", "_place"
            )

        return self._route(
            lambda df: func(df, Window.partitionBy(*self.keys).orderBy(*order_by)),
            apply_in_blocks,
        )

    def _route(self, ordinary: Transform, hot: Transform) -> SkewAwareGroups:
        return replace(
            self,
            ordinary=ordinary(self.ordinary),
            hot=None if self.hot is None else hot(self.hot),
        )

    def _windowed(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def _joined(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        group_totals = df.groupBy(*self.keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        # The broadcast is limited to one row per hot group, as in ``lookup``.
        return join_on(df, broadcast(group_totals), self.keys)


def hash_group_key(*keys: Column | str) -> Column:
    """Return the hash of ``keys`` that identifies a row's group."""
    return xxhash64(*keys)


def find_hot_groups(
    sources: Sequence[DataFrame], *groupings: Column
) -> list[HotGroupSizes]:
    """Find the hot groups of each grouping from a single sample.

    Each grouping is a ``hash_group_key`` expression, or null for rows that belong to no group. A group is hot if it
    exceeds both the row threshold and half the average shuffle partition size, so there are at most twice as many hot
    groups as partitions, regardless of data volume.
    """
    spark = sources[0].sparkSession
    threshold = _get_hot_row_threshold(spark)
    max_hot_groups = 2 * get_parallelism(spark)
    fraction = min(1.0, _HOT_GROUP_SAMPLE_ROWS / threshold)
    # Sample each source separately so that Spark computes keys only for the sampled rows.
    group_hashes = posexplode(array(*groupings)).alias("way", "group")
    sampled = union_by_name(
        *[df.sample(fraction, seed=0).select(group_hashes) for df in sources]
    ).filter("group IS NOT NULL")
    sample_counts = sampled.groupingSets(
        [["way", "group"], ["way"]], "way", "group"
    ).count()
    top_counts = (
        sample_counts.filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(len(groupings) * (max_hot_groups + 1))
    )
    totals = {
        grouping_index: count
        for grouping_index, group_hash, count in top_counts
        if group_hash is None
    }
    hot_groups: list[dict[int, float]] = [{} for _ in groupings]
    for grouping_index, group_hash, count in top_counts:
        if group_hash is not None and count * max_hot_groups >= totals.get(
            grouping_index, 0
        ):
            hot_groups[grouping_index][group_hash] = count / fraction
    return hot_groups


def _matches_previous_row(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether a previous row exists in ``window`` and has the same values in ``columns``."""
    is_match = lag(lit(True), 1, False).over(window)
    for name in columns:
        is_match &= col(name).eqNullSafe(lag(name).over(window))
    return is_match


def _filter_by_window(df: DataFrame, windowed_condition: Column) -> DataFrame:
    return df.withColumn("_keep", windowed_condition).filter("_keep").drop("_keep")


def _get_hot_row_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
