"""Intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss. Each application uses its own subdirectory of
``spark.checkpoint.dir``, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.filesystem import ManagedFolder
from ledgerflow.sources.formats import parquet_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    # Local mode runs in a single process, so the local temp directory works as shared storage.
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        folder = ManagedFolder(spark, f"{scratch_root}/ledgerflow-{uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running jobs."""
    folder = ManagedFolder(spark, scratch_path(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Let scratch tables created in the block outlive any enclosing ``scratch_scope``."""
    token = _scope_folder.set(None)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate lineage and get size stats."""
    path = scratch_path(df.sparkSession)
    df.write.options(**parquet_options(compression)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
