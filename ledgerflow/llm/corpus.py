"""Helpers for reading the corpus tables and keying, joining and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.frames import require_columns
from ledgerflow.operators.sizing import estimate_source_bytes

# Target on-disk bytes per task, and the size at which a table has enough row groups to be read in
# parallel without repartitioning.
_TASK_BYTES = 2**19
_SPLITTABLE_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from ``data_dir``.

    A small single-file table is repartitioned, since it would otherwise run as one task no matter
    how expensive the text processing is.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = estimate_source_bytes(df)
    num_partitions = min(
        size_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    is_single_task = size_bytes < _SPLITTABLE_BYTES and len(df.inputFiles()) == 1
    return (
        df.repartition(num_partitions) if is_single_task and num_partitions > 1 else df
    )


def document_key() -> Column:
    """Return a hash of id and text that identifies a document even with duplicate or null ids.

    Rows with the same id and text are treated as one document and all get the same result.
    """
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, the computed ``doc_key`` and ``text`` for every row."""
    require_columns(documents, ["doc_id", "text"], "documents")
    return documents.select(
        F.col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        F.col("text").cast("string"),
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a partition count."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_on_document_key(
    left_df: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``doc_id`` (null-safe) and ``doc_key``, shuffling on ``doc_key`` only."""
    renamed_df = right_df.withColumnsRenamed(
        {"doc_id": "_doc_id", "doc_key": "_doc_key"}
    )
    condition = F.expr(
        "doc_key = _doc_key AND coalesce(doc_id = _doc_id, doc_id <=> _doc_id)"
    )
    return left_df.join(renamed_df, condition, how).drop("_doc_id", "_doc_key")


def _to_keyed_structs(documents: DataFrame) -> DataFrame:
    """Pack each row into a struct next to its join keys to avoid column name collisions."""
    key = document_key().alias("doc_key")
    return documents.select(
        F.col("doc_id").cast("long"), key, F.struct("*").alias("row")
    )


def only(documents: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return one full document row per ``doc_id`` and ``doc_key`` found in ``included_df``."""
    matched_df = join_on_document_key(
        _to_keyed_structs(documents),
        included_df.select("doc_id", "doc_key"),
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_key", "doc_id").orderBy(F.lit(0))
    )
    return matched_df.withColumn("copy", row_number).where("copy = 1").select("row.*")


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the full rows whose ``doc_id`` and ``doc_key`` have no match in ``excluded_df``."""
    keys = excluded_df.select("doc_id", "doc_key")
    return join_on_document_key(_to_keyed_structs(documents), keys, "left_anti").select(
        "row.*"
    )
