"""Track transfer files to prevent duplicate loads and detect corrections.

A file's canonical name is the one its rows were first stored under. A file at a new path is a
duplicate if both its base name and content match a known file. A file at a known path is a
correction if it has been modified since it was last seen.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.names import source_name
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources import tables
from ledgerflow.sources.files import file_versions
from ledgerflow.sources.transfer_files import scan_transfer_files
from ledgerflow.sources.warehouse import Warehouse

_FILE_IDENTITY_SQL = (
    "struct(substring_index(file, '/', -1) AS name, content_hash) AS identity"
)


def build_seen_file_records(
    spark: SparkSession,
    hashes: Mapping[str, str],
    versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build ``SEEN_FILES`` rows, deriving each ``source_file`` from the file's own path."""
    rows = (
        (file, (versions or {}).get(file), content_hash)
        for file, content_hash in hashes.items()
    )
    files_df = create_literal_df(
        spark, rows, "file string, version string, content_hash string"
    )
    return files_df.withColumn("source_file", source_name("file"))


def get_file_versions(spark: SparkSession, files: Sequence[str]) -> dict[str, str]:
    """Return the current version of each non-empty file."""
    return dict(file_versions(spark, files).collect())


def find_unchanged_files(
    warehouse: Warehouse, versions: Mapping[str, str], status: str
) -> set[str]:
    """Return the files whose current version is recorded in the manifest with ``status``."""
    files_df = create_literal_df(
        warehouse.spark, versions.items(), "file string, version string"
    )
    manifest = warehouse.read_or_empty(tables.RUN_MANIFEST).where(
        F.col("status") == status
    )
    matches = files_df.join(
        warehouse.read_or_empty(tables.SEEN_FILES), files_df.columns
    ).join(manifest, ["source_file", "content_hash"], "left_semi")
    return {row.file for row in matches.select("file").collect()}


def register_files(
    warehouse: Warehouse, hashes: Mapping[str, str], versions: Mapping[str, str]
) -> DataFrame:
    """Upsert valid files into ``SEEN_FILES`` and return their rows.

    Files are deduplicated by canonical name, which becomes their ``source_file``.
    """
    seen_files = warehouse.read_or_empty(tables.SEEN_FILES)
    names_by_path = seen_files.selectExpr("file", "source_file AS name_by_path")
    names_by_content = seen_files.groupBy(F.expr(_FILE_IDENTITY_SQL)).agg(
        F.min("source_file").alias("name_by_content")
    )
    min_name_in_batch = F.min("source_file").over(Window.partitionBy("identity"))
    resolved_files = (
        build_seen_file_records(warehouse.spark, hashes, versions)
        .selectExpr("*", _FILE_IDENTITY_SQL)
        .join(names_by_path, "file", "left")
        .join(names_by_content, "identity", "left")
        .withColumn(
            "lasting", F.coalesce("name_by_path", "name_by_content", min_name_in_batch)
        )
        .select("file", "version", "lasting", "content_hash", "source_file")
        .collect()
    )
    updates = create_literal_df(
        warehouse.spark, (row[:4] for row in resolved_files), tables.SEEN_FILES.schema
    )
    warehouse.upsert(tables.SEEN_FILES, updates, ["file"])

    unique_files = {row.lasting: row for row in resolved_files}.values()
    raw = scan_transfer_files(warehouse.spark, [row.file for row in unique_files])
    canonical_names = create_literal_df(
        warehouse.spark,
        ((row.source_file, row.lasting) for row in unique_files),
        "source_file string, lasting string",
    )
    return (
        lookup_join(raw, canonical_names, ["source_file"])
        .drop("source_file")
        .withColumnRenamed("lasting", "source_file")
    )
