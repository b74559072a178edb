"""Helpers for reading a corpus, materializing intermediate results, and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tickwarden.sources.folders import Folder
from tickwarden.sources.scratch import materialize

# Join key that identifies a document even if ids are null or duplicated. Rows share a key only if id and text match.
KEY_COLUMNS = ["id_hash", "text_hash"]

_SMALL_FILE_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(_table_path(folder, name))


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Like ``read_table``, but repartition a single small file so that expensive per-row work uses all cores."""
    df = read_table(spark, folder, name)
    source = Folder(spark, _table_path(folder, name))
    if source.is_file() and source.size() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def aliased_key_exprs(documents: DataFrame) -> list[Column]:
    """Return the key expressions, aliased to the names in ``KEY_COLUMNS``."""
    return [expr.alias(name) for name, expr in zip(KEY_COLUMNS, key_exprs(documents))]


def key_exprs(documents: DataFrame) -> list[Column]:
    return [xxhash64(documents["doc_id"]), xxhash64(documents["text"])]


def select_with_key(documents: DataFrame) -> DataFrame:
    """Select only ``KEY_COLUMNS``, ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return documents.select(
        *aliased_key_exprs(documents), "doc_id", col("text").cast("string")
    )


def join_by_key(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` to ``results`` on the latter's ``KEY_COLUMNS``, without first adding them to ``documents``."""
    return documents.join(
        results,
        [
            expr == results[name]
            for name, expr in zip(KEY_COLUMNS, key_exprs(documents))
        ],
        how,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not already exist in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and delete its shuffle files immediately.

    Spark would otherwise keep them until a later garbage collection, so disk usage would accumulate across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
