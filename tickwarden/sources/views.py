"""SQL views that always expose the latest version of a table.

A view reads the table's manifest at query time and scans only the directories listed there. No data is copied,
and writers do not need to know about or refresh the view.
"""

from tickwarden.sources.manifests import MANIFESTS_DIR
from tickwarden.sources.schemas import quoted
from tickwarden.sources.tables import CHANGES_DIR, ROWS_DIR, VERSION_COLUMN, Table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_VERSION = 2**31 - 1


def create_view(table: Table, database: str, name: str) -> None:
    """Create or replace the view ``database.name``."""
    for data_dir in (ROWS_DIR, CHANGES_DIR) if table.layout.key else (ROWS_DIR,):
        _write_schema_file(table, data_dir)
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {_build_snapshot_sql(table)}"
    )


def _build_snapshot_sql(table: Table) -> str:
    """Build the snapshot query. As in ``Table.read``, only partitions affected by a merge are joined with the changes."""
    dtypes = dict(table.read().dtypes)
    columns = ", ".join(
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in dtypes.items()
    )
    if not table.layout.key:
        return f"SELECT {columns} FROM ({_build_active_files_sql(table, ROWS_DIR)})"
    join_keys = [quoted(name) for name in table.layout.key]
    join_condition = " AND ".join(
        f"base.{name} <=> changes.{name}" for name in join_keys
    )
    partition_exprs = ", ".join(
        f"CAST({quoted(name)} AS {dtypes[name]})" for name in table.layout.partition_by
    )
    changed_partitions = _build_manifest_list_sql(table, "touched", "bigint")
    in_changed_partition = (
        f"coalesce(array_contains({changed_partitions}, xxhash64({partition_exprs})), true)"
        if partition_exprs
        else "true"
    )
    return f"""
        WITH base AS ({_build_active_files_sql(table, ROWS_DIR)}), changes AS ({_build_active_files_sql(table, CHANGES_DIR)})
        SELECT {columns} FROM base WHERE NOT {in_changed_partition}
        UNION ALL
        SELECT {columns} FROM (SELECT * FROM base WHERE {in_changed_partition}) AS base LEFT ANTI JOIN changes ON {join_condition}
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(join_keys)} ORDER BY {VERSION_COLUMN} DESC) AS _age FROM changes)
        WHERE _age = 1
    """


def _build_active_files_sql(table: Table, data_dir: str) -> str:
    """Build a query over the active files. It filters only on partition columns, so superseded versions are pruned."""
    return f"""
        SELECT * FROM parquet.{quoted(f"{table.folder.uri()}/{data_dir}")}
        WHERE array_contains(
            {_build_manifest_list_sql(table, "current_folders", "string")}, concat('{data_dir}/_write=', _write, '/{VERSION_COLUMN}=', {VERSION_COLUMN}))
    """


def _build_manifest_list_sql(table: Table, name: str, element_type: str) -> str:
    """Build a scalar subquery for the array field ``name`` of the latest manifest. No other manifest is parsed."""
    return f"""(
        SELECT from_json(max_by(value, _metadata.file_name), '{name} array<{element_type}>').{name}
        FROM text.{quoted(f"{table.folder.uri()}/{MANIFESTS_DIR}")}
    )"""


def _write_schema_file(table: Table, data_dir: str) -> None:
    """Write an empty Parquet file so Spark can infer the schema even when the directory has no data.

    Spark infers the schema from the file whose path sorts first, so newer versions get lower numbers.
    """
    partitions = (
        [f"{name}={_NULL_PARTITION}" for name in table.layout.folders]
        if data_dir == ROWS_DIR
        else []
    )
    inverted_version = _MAX_VERSION - table.versions()[-1].number
    schema_dir = "/".join(
        [
            data_dir,
            f"_write=columns{inverted_version:010d}",
            f"{VERSION_COLUMN}=-1",
            *partitions,
        ]
    )
    if not table.folder.exists(f"{schema_dir}/_SUCCESS"):
        schema_df = (
            table.read().drop(*table.layout.folders) if partitions else table.read()
        )
        schema_df.limit(0).write.mode("append").parquet(table.folder / schema_dir)
