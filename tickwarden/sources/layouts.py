"""Physical layout of Parquet tables: partitioning, clustering and sort order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import avg, lit, spark_partition_id, xxhash64, year

from tickwarden.session import get_parallelism, with_session_conf

# With fewer shuffle partitions, several days would often hash to the same partition and skew the write tasks.
_MIN_WRITE_PARTITIONS = 200
# Below this average row count per file, a shuffle to avoid small files is worth the cost.
_MIN_ROWS_PER_FILE = 10_000
# Maximum open files per task before Spark falls back to a sort-based write, and the bytes each file may buffer.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "parquet.block.size": str(16 * 2**20),
}
_YEAR_COLUMN = "_year"

COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableLayout:
    """A table's merge key and physical layout.

    ``key`` is required for merges. ``partition_by`` creates one directory per value; a merge must not move a row to
    another partition. ``cluster_by`` co-locates rows with the same value in one file of an unpartitioned table.
    ``sort_by`` sorts each file to enable data skipping. ``yearly`` is for tables with low daily volume: it uses one
    directory per year and sorts each file by date, so a long history does not produce many small files.
    With ``as_delivered``, appends are shuffled only if they would otherwise produce small files.
    """

    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    yearly: bool = False
    as_delivered: bool = False

    @property
    def folders(self) -> tuple[str, ...]:
        """The physical partition columns used in directory names."""
        return (_YEAR_COLUMN,) if self.yearly else self.partition_by

    def write(
        self,
        df: DataFrame,
        path: str,
        in_place: bool = False,
        metrics: Sequence[Column] = (),
    ) -> list:
        """Write ``df`` to a new directory and return the observed values of the aggregate ``metrics``.

        With ``in_place``, each task writes its existing partition without a shuffle.
        """
        df = self._with_folders(df)
        sort_columns = (*self.cluster_by, *self.sort_by)
        observation = Observation()
        if not in_place:
            df = self._regrouped(df)
        elif self.folders and not sort_columns:
            # Concurrent writers buffer compressed rows. By default, Spark sorts each task's entire input uncompressed.
            df = with_session_conf(df, _CONCURRENT_WRITER_CONF)
        if metrics:
            # Observe after the last shuffle; any earlier, a retried task would double-count its rows.
            df = df.observe(observation, *metrics)
        if sort_columns:
            df = df.sortWithinPartitions(*self.partition_by, *sort_columns)
        df.write.partitionBy(*self.folders).parquet(path, compression=COMPRESSION)
        return list(observation.get.values()) if metrics else []

    def suits(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle yields large enough files. Scans its partition columns."""
        rows_per_file_df = (
            self._with_folders(df).groupBy(spark_partition_id(), *self.folders).count()
        )
        return bool(rows_per_file_df.agg(avg("count") >= _MIN_ROWS_PER_FILE).first()[0])

    def for_changes(self, *partition_by: str) -> TableLayout:
        """Return a layout for sparse changes that uses the table's partition columns as sort keys to avoid small files."""
        return replace(
            self,
            partition_by=partition_by,
            sort_by=(*self.partition_by, *self.sort_by),
            yearly=False,
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect one hash per table partition in ``df``. The result is no larger than a read's directory listing."""
        if not self.partition_by:
            return []
        return sorted(
            value
            for (value,) in df.select(xxhash64(*self.partition_by)).distinct().collect()
        )

    def in_partitions(self, partition_hashes: list[int]) -> Column:
        """Return a predicate that prunes a scan to the given partitions."""
        return (
            xxhash64(*self.partition_by).isin(partition_hashes)
            if self.partition_by
            else lit(True)
        )

    def beside(self, df: DataFrame) -> Column:
        """Return a predicate matching the table partitions present in ``df``."""
        return self.in_partitions(self.partitions_of(df))

    def _with_folders(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_YEAR_COLUMN, year(*self.partition_by)) if self.yearly else df
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Shuffle for writing. Rebalancing splits skewed partitions across tasks and writes small ones as single files."""
        if self.partition_by:
            return df.hint(
                "rebalance",
                max(get_parallelism(df.sparkSession), _MIN_WRITE_PARTITIONS),
                *self.folders,
            )
        if self.cluster_by:
            return df.repartition(*self.cluster_by)
        return df.hint("rebalance", *self.key)
