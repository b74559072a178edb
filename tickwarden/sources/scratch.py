"""Scratch directories on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickwarden.session import is_local
from tickwarden.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_paths: ContextVar[list[tuple[Folder, str]]] = ContextVar("short_lived")


class NoSharedFolder(RuntimeError):
    """Raised when a cluster has no scratch directory configured."""


def ensure_scratch_dir(spark: SparkSession, fallback_dir: str | None = None) -> None:
    """Ensure a shared scratch directory is configured before a job starts, using ``fallback_dir`` if needed."""
    try:
        get_scratch_dir(spark)
    except NoSharedFolder:
        if not fallback_dir:
            raise
        spark.sparkContext.setCheckpointDir(fallback_dir)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory, which is accessible to all executors and survives executor loss.

    Clusters must set ``spark.checkpoint.dir``. Only local mode falls back to the system temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise NoSharedFolder(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch subdirectory that is private to this application and deleted on exit."""
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    name = f"tickwarden-{purpose}-{uuid.uuid4().hex}"
    scratch_dir.make(name)
    scratch_dir.remove_at_exit(name)
    _temp_paths.get([]).append((scratch_dir, name))
    return scratch_dir / name


@contextmanager
def short_lived_workspaces() -> Iterator[None]:
    """Delete temporary directories created in this block on exit, so long-running jobs do not accumulate them."""
    created_dirs: list[tuple[Folder, str]] = []
    token = _temp_paths.set(created_dirs)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for scratch_dir, name in created_dirs:
            scratch_dir.remove(name)


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, the result has accurate size statistics, which Spark uses to plan broadcast joins.
    It can also be read by a different ``reader_session``, since stateful streaming sessions disable adaptive execution.
    """
    spark = reader_session or df.sparkSession
    path = f"{create_temp_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
