"""Ingest CSV deliveries, sanctions downloads and the manually maintained pool whitelist."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.compliance.sanctions import sanctioned_addresses
from ledgerflow.operators.frames import create_literal_df, union_all
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources import tables
from ledgerflow.sources.files import list_files
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.csv_files import standardize_csv_files, validate_csv_files

logger = logging.getLogger(__name__)


def validate_csv_delivery(
    warehouse: Warehouse, lines: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Validate CSV lines, record failed files with reasons, and return the result for each file.

    Failed files from earlier deliveries remain recorded until they pass validation.
    """
    validation_results = materialize(validate_csv_files(lines, tokens))
    reason_expr = """IF(status = 'missing_columns',
                   'missing columns: ' || array_join(missing_columns, ', '),
                   'rows with unknown decimals: ' || unresolved_rows) AS reason"""
    failed_files = validation_results.where("status != 'ok'").selectExpr(
        "file_name AS file", reason_expr
    )
    checked_files = validation_results.selectExpr("file_name AS file")
    warehouse.rewrite(
        tables.CSV_FAILED_FILES,
        lambda existing: existing.join(checked_files, "file", "left_anti").union(
            failed_files
        ),
    )
    return validation_results


def ingest_csv_files(warehouse: Warehouse, lines: DataFrame, tokens: DataFrame) -> None:
    """Write the standardized rows of valid CSV files and the raw lines of rejected files.

    A redelivered file replaces only its own rows. Rejected lines have the same columns as
    ``lines``, so they can be reprocessed once their tokens are configured.
    """
    validation_results = validate_csv_delivery(warehouse, lines, tokens)
    rejected_files = validation_results.where("status != 'ok'").select("file_name")
    standardized = standardize_csv_files(lines, validation_results, tokens)
    warehouse.replace_partitions(tables.CSV_TRANSFERS, standardized)

    def merge_rejected_lines(existing: DataFrame) -> DataFrame:
        unaffected_lines = lookup_join(
            existing, validation_results.select("file_name"), ["file_name"], "left_anti"
        )
        return unaffected_lines.unionByName(
            lookup_join(lines, rejected_files, ["file_name"], "left_semi")
        )

    warehouse.rewrite(tables.CSV_REJECTED_LINES, merge_rejected_lines)


def read_sanction_downloads(
    spark: SparkSession, list_paths: Mapping[str, str], collected_at: datetime
) -> DataFrame:
    """Read the lines of each sanctions list in a name-to-path mapping.

    Missing lists are skipped with a warning.
    """
    downloads = [create_literal_df(spark, [], "list_name string, line_text string")]
    for name, path in list_paths.items():
        if list_files(spark, path):
            lines = spark.read.text(path).toDF("line_text")
            downloads.append(lines.withColumn("list_name", F.lit(name)))
        else:
            logger.warning(
                "the sanctions list %s is missing at %s; going on", name, path
            )
    return union_all(downloads).withColumn("collected_at", F.lit(collected_at))


def ingest_sanctions(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge downloaded lines into the sanctions dimension and export it as sorted CSV."""
    warehouse.rewrite(tables.SANCTIONS, partial(sanctioned_addresses, lines))
    csv_warehouse = replace(warehouse, file_format="csv")
    csv_warehouse.replace(tables.SANCTIONS_LISTING, warehouse.read(tables.SANCTIONS))


def publish_whitelist(warehouse: Warehouse, whitelist: DataFrame) -> None:
    """Overwrite the stored pool whitelist, or raise ``ValueError`` if the new one is empty."""
    if whitelist.isEmpty():
        raise ValueError("no valid pool is configured; the stored whitelist is kept")
    warehouse.replace(tables.POOL_WHITELIST, whitelist)
