"""List, identify and read input files in batch or streaming mode."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.names import source_name
from ledgerflow.operators.folds import SUM
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.operators.ordered import order_within_keys


def _normalize_file_uri(uri: str) -> str:
    """Convert a listed ``file:///a`` URI to the ``file:/a`` form of ``_metadata.file_path``."""
    return re.sub("^([^:/]+):///", r"\1:/", uri)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs of files matching a path or glob, recursing into directories."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        return sorted(map(_normalize_file_uri, reader.load(pattern).inputFiles()))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def require_files(spark: SparkSession, pattern: str) -> list[str]:
    """Like ``list_files``, but raise ``FileNotFoundError`` if no files match."""
    if files := list_files(spark, pattern):
        return files
    raise FileNotFoundError(f"no files match {pattern}")


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


def create_files_df(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Create a DataFrame with each file's URI (``file``) and name (``source_file``)."""
    files_df = create_literal_df(spark, ((file,) for file in files), "file string")
    return files_df.withColumn("source_file", source_name("file"))


def file_versions(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return each ``file`` with a ``version`` derived from its size and modification time.

    Only file metadata is read. Empty files are omitted.
    """
    if not files:
        return create_literal_df(spark, [], "file string, version string")
    files_df = spark.read.format("binaryFile").load(list(map(literal_path, files)))
    return files_df.selectExpr(
        "_metadata.file_path AS file",
        "length || '@' || unix_micros(modificationTime) AS version",
    )


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read text files as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in splits. An empty file yields one null line so it stays in the output.
    """
    lines = spark.read.text(pattern, recursiveFileLookup=True).select(
        source_name("_metadata.file_path").alias("file_name"),
        F.expr("_metadata.file_block_start AS split_start"),
        F.expr("monotonically_increasing_id() AS place_in_split"),
        F.expr("value AS line_text"),
    )
    eof_markers = create_files_df(spark, list_files(spark, pattern)).selectExpr(
        "source_file AS file_name", f"{2**63 - 1} AS split_start"
    )
    lines_with_eof = lines.unionByName(eof_markers, allowMissingColumns=True)
    return (
        order_within_keys(
            lines_with_eof, ["file_name"], ["split_start", "place_in_split"]
        )
        .running(SUM, line_no="1")
        .rows.where("line_text IS NOT NULL OR line_no = 1")
        .select("file_name", "line_no", "line_text")
    )


def stream_files(
    spark: SparkSession, pattern: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read Parquet files as a stream, without skipping files with old modification times."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(pattern, recursiveFileLookup=True)
