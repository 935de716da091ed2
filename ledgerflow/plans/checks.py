"""Data quality checks for the outputs of the flow jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.operators.frames import create_literal_df, missing_columns
from ledgerflow.quality.flows import (
    reconcile,
    select_first_files,
    summarize_reconciliation,
)
from ledgerflow.quality.transfers import (
    check_validity,
    compare_stages,
    compute_label_coverage,
    get_most_frequent_classes,
    profile_columns,
)
from ledgerflow.sources import tables
from ledgerflow.sources.files import require_files
from ledgerflow.sources.transfer_files import read_transfer_files
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.flows import sum_daily_flows

logger = logging.getLogger(__name__)

DEFAULT_SAMPLE_FILES = 20

_STAGES = {
    "std": tables.STANDARDIZED_STAGE,
    "labeled": tables.LABELED_STAGE,
    "classified": tables.CLASSIFIED_STAGE,
}


def describe_stages(warehouse: Warehouse) -> DataFrame:
    """Log and return each stage's stored columns and size. Warn about missing stages or columns."""
    summaries = []
    for stage, table in {**_STAGES, "daily_flows": tables.FLOWS_STAGE}.items():
        if warehouse.exists(table):
            stage_df = warehouse.read_as_stored(table)
            size_bytes = warehouse.stored_bytes(table)
            missing_cols = missing_columns(
                stage_df, StructType.fromDDL(table.schema).names
            )
            summaries.append((stage, stage_df.columns, missing_cols, size_bytes))
            logger.info(
                "stage %s has the columns %s and takes %d bytes",
                stage,
                stage_df.columns,
                size_bytes,
            )
            if missing_cols:
                logger.warning("stage %s lacks the columns %s", stage, missing_cols)
        else:
            logger.warning("stage %s is missing in %s", stage, warehouse.root)
    schema = "stage string, columns array<string>, missing_columns array<string>, stored_bytes bigint"
    return create_literal_df(warehouse.spark, summaries, schema)


def log_profiles(validity: DataFrame) -> DataFrame:
    """Log missing columns and null rates for each ``input``, and return the remaining metrics."""
    arrow_table = validity.toArrow()
    for name, profiles in zip(
        arrow_table["input"].to_pylist(), arrow_table["profiles"].to_pylist()
    ):
        null_rates = {
            profile["column_name"]: profile["null_share"] for profile in profiles
        }
        logger.info("the shares of nulls in the %s transfers are %s", name, null_rates)
        if missing_cols := [
            profile["column_name"] for profile in profiles if profile["is_missing"]
        ]:
            logger.warning("the %s transfers lack the columns %s", name, missing_cols)
    metrics = validity.drop("profiles")
    return validity.sparkSession.createDataFrame(
        arrow_table.select(metrics.columns), metrics.schema
    )


def compare_stage_counts(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Compare row counts between the raw input and each stored stage."""
    stage_dfs = {
        stage: warehouse.read_or_empty(table) for stage, table in _STAGES.items()
    }
    return compare_stages({"raw": raw, **stage_dfs})


def check_outputs(
    warehouse: Warehouse, pattern: str, sample_files: int = DEFAULT_SAMPLE_FILES
) -> dict[str, DataFrame]:
    """Return all quality reports, keyed by title, for the data loaded from ``pattern``."""
    raw = read_transfer_files(
        warehouse.spark, require_files(warehouse.spark, pattern)
    ).rows
    standardized = warehouse.read_as_stored(tables.STANDARDIZED_STAGE)
    classified = warehouse.read_or_empty(tables.CLASSIFIED_STAGE)
    sample_flows = sum_daily_flows(select_first_files(classified, sample_files))
    reconciled = reconcile(sample_flows, warehouse.read_or_empty(tables.FLOWS_STAGE))
    return {
        "stored outputs": describe_stages(warehouse),
        "stage counts": compare_stage_counts(warehouse, raw),
        "validity": check_validity(standardized).drop("profiles"),
        "columns": profile_columns(standardized),
        "label coverage": compute_label_coverage(classified),
        "classes": get_most_frequent_classes(classified),
        "reconciliation": summarize_reconciliation(reconciled),
    }
