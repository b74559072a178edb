"""Versioned Parquet tables with time travel.

Spark cannot overwrite a directory that the same job reads, and a job that fails mid-overwrite loses the table.
Each write therefore goes to a new directory and becomes visible only once it is committed to a manifest::

    <table>/rows/_write=<id>/_version=0/dt=.../     full snapshot or appended rows
    <table>/changes/_write=<id>/_version=1/         only the rows upserted by a merge
    <table>/manifests/0000000002.json               the active data directories

Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, desc, lag, lit
from pyspark.sql.types import StructField, StructType

from tickwarden.operators.merging import upsert
from tickwarden.session import create_local_df
from tickwarden.sources.folders import Folder
from tickwarden.sources.layouts import TableLayout
from tickwarden.sources.manifests import (
    APPEND,
    CREATE,
    MANIFESTS_DIR,
    MERGE,
    WRITE,
    Manifest,
    TableVersion,
    get_merged_partitions,
)
from tickwarden.sources.schemas import quoted

ROWS_DIR = "rows"
CHANGES_DIR = "changes"
VERSION_COLUMN = "_version"

# Validates newly written rows. If it raises, the write is not committed.
Audit = Callable[[DataFrame], object]
# A row filter that must keep or drop all versions of a row together.
RowSelector = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AggregateAudit:
    """An audit on a single row of aggregates. ``totals`` are observed during the write, so no data is read back."""

    totals: Sequence[Column]
    check: Callable[[DataFrame], object]

    def __call__(self, df: DataFrame) -> object:
        return self.check(df.agg(*self.totals))


class MissingTable(LookupError):
    """Raised when the table or the requested version does not exist."""


class Table:
    """A versioned Parquet table. Every write returns the version number it committed."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        self._own_folders: set[str] = set()
        self._own_manifests: dict[str, int] = {}

    def exists(self) -> bool:
        return bool(self.versions())

    def is_written(self) -> bool:
        """Return whether the table has been written to, rather than only created."""
        return any(commit.folder for commit in Manifest.load(self.folder).writes)

    def versions(self) -> list[TableVersion]:
        """Return the readable versions, oldest first."""
        manifest = Manifest.load(self.folder)
        return [
            commit for commit in manifest.writes if commit.number >= manifest.oldest
        ]

    def notes(self) -> dict:
        """Return the latest version's commit metadata, or an empty dict if the table does not exist."""
        versions = self.versions()
        return versions[-1].notes if versions else {}

    def read(
        self,
        version: int | None = None,
        within: Column | None = None,
        only: RowSelector | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table at ``version`` (default: latest). Later writes do not affect the result.

        ``within`` is a partition predicate and ``only`` is a row filter. Both are applied to the base rows and
        the changes before any join.
        """
        commits = self._parts(Manifest.load(self.folder), version)
        within = lit(True) if within is None else within
        only = only or (lambda df: df)
        base_df = only(
            self._scan(ROWS_DIR, commits).drop(VERSION_COLUMN).filter(within)
        )
        if all(commit.operation != MERGE for commit in commits):
            return base_df
        # Only partitions affected by a merge need to be joined.
        in_changed_partition = self.layout.in_partitions(get_merged_partitions(commits))
        changes_df = only(self._scan(CHANGES_DIR, commits).filter(within))
        merged_df = upsert(
            base_df.filter(in_changed_partition),
            self._latest(changes_df, commits),
            self.layout.key,
            like=changes_df,
        )
        return merged_df.unionByName(base_df.filter(~in_changed_partition))

    def read_beside(self, df: DataFrame, only: RowSelector | None = None) -> DataFrame:
        """Read the latest snapshot, pruned to the table partitions present in ``df``."""
        return self.read(within=self.layout.beside(df), only=only)

    def history(self) -> DataFrame:
        """Return the rows written by each version from the last full write onward, tagged with ``_version``."""
        commits = self._parts(Manifest.load(self.folder))
        return self._scan(ROWS_DIR, commits).unionByName(
            self._scan(CHANGES_DIR, commits)
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows written by ``version``. For a merge, this includes source columns not in the table schema."""
        return self._rows_of(self._parts(Manifest.load(self.folder), version)[-1:])

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(
                Manifest().plus(TableVersion(0, CREATE, None, _merge_schemas(schema)))
            )

    def replace(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        *,
        in_place: bool = False,
        **metadata: object,
    ) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        manifest = Manifest.load(self.folder)
        return self._publish(
            manifest.plus(
                self._write(WRITE, df, manifest.latest + 1, metadata, audit, in_place)
            )
        )

    def append(
        self, df: DataFrame, audit: Audit | None = None, **metadata: object
    ) -> int:
        """Append ``df`` with schema evolution. Columns missing from an append are read as null."""
        manifest = Manifest.load(self.folder)
        schema = _merge_schemas(_get_table_schema(manifest.writes), df.schema)
        in_place = self.layout.as_delivered and self.layout.suits(df)
        commit = self._write(APPEND, df, manifest.latest + 1, metadata, audit, in_place)
        return self._publish(manifest.plus(replace(commit, schema=schema)))

    def merge(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        *,
        in_place: bool = False,
        **metadata: object,
    ) -> int:
        """Upsert ``df`` on the table's merge key. Keys must be unique within ``df``.

        Set ``in_place`` to skip the write shuffle if ``df`` is already evenly partitioned.
        """
        manifest = Manifest.load(self.folder)
        if not any(commit.folder for commit in manifest.writes):
            return self.replace(df, audit, **metadata)
        changes_df = self._as_changes(df, manifest)
        return self._publish(
            manifest.plus(
                self._write(
                    MERGE, changes_df, manifest.latest + 1, metadata, audit, in_place
                )
            )
        )

    def merge_batches(
        self, df: DataFrame, batch_column: Column, batch_metadata: Mapping[int, dict]
    ) -> int:
        """Upsert each batch as a separate version, in ascending batch order, using a single Spark write.

        ``batch_metadata`` maps every value of ``batch_column`` to its commit metadata. Empty batches also get a version.
        """
        manifest = Manifest.load(self.folder)
        batch_ids = sorted(batch_metadata)
        write_path = _generate_write_path(MERGE)
        changes_df = self._as_changes(df, manifest)
        version_expr = (
            array_position(lit(batch_ids), batch_column).cast("int") + manifest.latest
        )
        self.layout.for_changes(VERSION_COLUMN).write(
            changes_df.withColumn(VERSION_COLUMN, version_expr),
            self.folder / write_path,
        )
        changed_partitions = self.layout.partitions_of(
            self.spark.read.schema(changes_df.schema).parquet(self.folder / write_path)
        )
        new_commits = [
            TableVersion(
                version,
                MERGE,
                f"{write_path}/{VERSION_COLUMN}={version}",
                _merge_schemas(changes_df.schema),
                batch_metadata[batch_id],
                changed_partitions,
            )
            for version, batch_id in enumerate(batch_ids, manifest.latest + 1)
        ]
        for commit in new_commits:
            self.folder.make(commit.folder)
            self._own_folders.add(commit.folder)
        return self._publish(manifest.plus(*new_commits))

    def compact(self, version: int | None = None, rewrite: bool = True) -> None:
        """Expire all versions before ``version`` (default: latest). Reads of retained versions are unaffected.

        With ``rewrite``, merges up to ``version`` are compacted into a new base. Append-only data is not rewritten.
        """
        manifest = Manifest.load(self.folder)
        commits = self._parts(manifest, version)
        last_commit = commits[-1]
        if rewrite and any(commit.operation == MERGE for commit in commits):
            commits = [
                self._write(
                    WRITE,
                    self.read(last_commit.number),
                    last_commit.number,
                    last_commit.notes,
                )
            ]
        elif last_commit.number == manifest.oldest:
            return
        self._publish(manifest.starting_from(commits))

    def fold(self, retain_last: int = 0) -> None:
        """Compact appends or merges, except the latest ``retain_last``, into one commit that becomes the oldest version.

        Compaction is size-tiered: a previously compacted commit is included only if it spans no more versions than
        the new one. After n versions, a table has O(log n) commits and each row has been rewritten O(log n) times.
        """
        manifest = Manifest.load(self.folder)
        commits = self._parts(
            manifest, max(manifest.oldest, manifest.latest - retain_last)
        )
        last_commit = commits[-1]
        version_bounds = [-1, *(commit.number for commit in commits)]
        start = len(commits) - 1
        while start and commits[start - 1].operation == last_commit.operation:
            if (
                version_bounds[start] - version_bounds[start - 1]
                > last_commit.number - version_bounds[start]
            ):
                break
            start -= 1
        if start < len(commits) - 1:
            commits[start:] = [
                self._write(
                    last_commit.operation,
                    self._rows_of(commits[start:]),
                    last_commit.number,
                    last_commit.notes,
                )
            ]
        self._publish(manifest.starting_from(commits))

    def reclaim(self) -> list[str]:
        """Vacuum files written by this instance that no readable version references.

        Unreferenced files from other runs are never deleted. Their paths are returned for the storage owner to handle.
        """
        manifest = Manifest.load(self.folder)
        active_dirs = {commit.folder for commit in manifest.writes}
        for version_dir in self._own_folders - active_dirs:
            self.folder.remove(version_dir)
            self._own_folders.remove(version_dir)
        for name in [
            name
            for name, oldest in self._own_manifests.items()
            if oldest < manifest.oldest
        ]:
            self.folder.remove(name)
            del self._own_manifests[name]
        stale_manifests = {
            f"{MANIFESTS_DIR}/{name}" for name in self.folder.names(MANIFESTS_DIR)[:-1]
        } - set(self._own_manifests)
        # Directories newer than the latest version may belong to an in-progress write.
        return [
            self.folder / name
            for name in sorted(
                stale_manifests | (self._folders_up_to(manifest.latest) - active_dirs)
            )
        ]

    def _folders_up_to(self, max_version: int) -> set[str]:
        return {
            f"{data_dir}/{write_dir}/{name}"
            for data_dir in (ROWS_DIR, CHANGES_DIR)
            for write_dir in self.folder.names(data_dir)
            for name in self.folder.names(f"{data_dir}/{write_dir}")
            if (version := name.removeprefix(f"{VERSION_COLUMN}=")).isdigit()
            and int(version) <= max_version
        }

    def _parts(
        self, manifest: Manifest, version: int | None = None
    ) -> list[TableVersion]:
        if not manifest.writes:
            raise MissingTable(f"no table is stored at {self.folder.path}")
        if version is not None and not manifest.oldest <= version <= manifest.latest:
            raise MissingTable(
                f"{self.folder.path} has versions {manifest.oldest} to {manifest.latest}, not {version}"
            )
        return manifest.parts_of(manifest.latest if version is None else version)

    def _scan(self, data_dir: str, commits: Sequence[TableVersion]) -> DataFrame:
        schema = _get_table_schema(commits).add(VERSION_COLUMN, "integer")
        paths = [
            self.folder / c.folder
            for c in commits
            if c.folder and _get_data_dir(c.operation) == data_dir
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder / data_dir
        )
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def _latest(
        self, changes_df: DataFrame, commits: Sequence[TableVersion]
    ) -> DataFrame:
        if sum(commit.operation == MERGE for commit in commits) > 1:
            # Rows never change partition. Including the partition columns lets partition filters push down past the window.
            dedup_keys = dict.fromkeys([*self.layout.key, *self.layout.partition_by])
            window = Window.partitionBy(*dedup_keys).orderBy(desc(VERSION_COLUMN))
            # Use lag() because filtering on row_number() would add a second sort before the shuffle.
            changes_df = changes_df.withColumn(
                "_newer", lag(VERSION_COLUMN).over(window)
            ).filter("_newer IS NULL")
        return changes_df.drop(VERSION_COLUMN, "_newer")

    def _rows_of(self, same_op_commits: Sequence[TableVersion]) -> DataFrame:
        if same_op_commits[0].operation == MERGE:
            return self._latest(
                self._scan(CHANGES_DIR, same_op_commits), same_op_commits
            )
        return self._scan(ROWS_DIR, same_op_commits).drop(VERSION_COLUMN)

    def _as_changes(self, df: DataFrame, manifest: Manifest) -> DataFrame:
        if not self.layout.key:
            raise ValueError(f"{self.folder.path} has no key to merge on")
        schema = _get_table_schema(self._parts(manifest))
        cast_columns = [
            col(quoted(column.name)).cast(column.dataType) for column in schema
        ]
        return df.select(
            *cast_columns,
            *[quoted(name) for name in df.columns if name not in schema.names],
        )

    def _write(
        self,
        operation: str,
        df: DataFrame,
        version: int,
        metadata: dict,
        audit: Audit | None = None,
        in_place: bool = False,
    ) -> TableVersion:
        version_dir = f"{_generate_write_path(operation)}/{VERSION_COLUMN}={version}"
        layout = self.layout.for_changes() if operation == MERGE else self.layout
        metrics = audit.totals if isinstance(audit, AggregateAudit) else ()
        metric_values = layout.write(df, self.folder / version_dir, in_place, metrics)
        self._own_folders.add(version_dir)
        commit = TableVersion(
            version, operation, version_dir, _merge_schemas(df.schema), metadata
        )
        if metrics:
            audit.check(
                create_local_df(self.spark, [metric_values], df.agg(*metrics).schema)
            )
        elif audit:
            audit(self._rows_of([commit]))
        if operation == MERGE and self.layout.partition_by:
            return replace(
                commit, touched=self.layout.partitions_of(self._rows_of([commit]))
            )
        return commit

    def _publish(self, manifest: Manifest) -> int:
        self._own_manifests[manifest.save(self.folder)] = manifest.oldest
        return manifest.latest


def _get_data_dir(operation: str) -> str:
    return CHANGES_DIR if operation == MERGE else ROWS_DIR


def _generate_write_path(operation: str) -> str:
    return f"{_get_data_dir(operation)}/_write=w{uuid.uuid4().hex[:12]}"


def _get_table_schema(commits: Sequence[TableVersion]) -> StructType:
    """Return the schema of the latest non-merge commit, since merges never add columns to a table."""
    schema_commits = [
        commit for commit in commits if commit.operation != MERGE
    ] or commits
    return (
        StructType.fromJson(schema_commits[-1].schema)
        if schema_commits
        else StructType()
    )


def _merge_schemas(*schemas: StructType) -> dict:
    """Return the union of ``schemas`` in the manifest's JSON format. Raises ``TypeError`` on conflicting types."""
    dtypes = {}
    for schema in schemas:
        for column in schema:
            if (
                dtypes.setdefault(column.name, column.dataType).simpleString()
                != column.dataType.simpleString()
            ):
                raise TypeError(
                    f"column {column.name} is stored as {dtypes[column.name].simpleString()}"
                )
    return StructType(
        [StructField(name, dtype) for name, dtype in dtypes.items()]
    ).jsonValue()
