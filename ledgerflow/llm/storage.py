"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.scratch import lasting_scratch, materialize, scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table with shuffle file cleanup enabled.

    A multi-step job then only needs executor disk space for one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``store`` to a table that outlives the enclosing ``scratch_scope``."""
    with lasting_scratch():
        return store(df)


def store_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a uniquely named file that lasts for the application's lifetime and return its path."""
    with lasting_scratch():
        path = f"{scratch_path(spark)}/{uuid4().hex}{suffix}"
    Location(spark, path).write_bytes(content)
    return path
