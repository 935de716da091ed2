"""Rebuild one token's date window from the inputs and reconcile it with the full build."""

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import Period
from ledgerflow.ledger import Ledger
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.plans.run_log import RunLog
from ledgerflow.risk.features import select_training_rows
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.transfers.classify import classify
from ledgerflow.transfers.flows import sum_daily_flows
from ledgerflow.transfers.labels import label_transfers

WINDOW = "window"

# Daily report metrics, keyed by source table.
_METRICS_BY_TABLE = {
    tables.STANDARDIZED_TRANSFERS: ["count(*) AS std_rows"],
    tables.CLASSIFIED_TRANSFERS: ["count(*) AS classified_rows"],
    tables.DAILY_FLOWS: ["sum(total_amount) AS flow_amount"],
    tables.RISK_FEATURES: [
        "count(*) AS feature_rows",
        "count_if(direct_sanctions_risk) AS sanctions_rows",
        "count_if(freeze_event_risk) AS freeze_rows",
        "count(oracle_deviation_bps) AS priced_rows",
        "max(oracle_deviation_bps) AS max_deviation_bps",
    ],
    tables.FEATURE_DIFFERENCES: [
        "count(DISTINCT tx_hash, log_index) AS differing_rows"
    ],
}


@dataclass(frozen=True)
class WindowCheckResult:
    """Daily metrics, mismatched feature rows tagged by ``build``, and whether the check passed."""

    report: DataFrame
    differences: DataFrame
    passed: bool


def _diff_builds(window_df: DataFrame, full_df: DataFrame) -> DataFrame:
    columns = window_df.drop("date").columns
    combined = window_df.selectExpr(*columns, "1 AS sign").union(
        full_df.selectExpr(*columns, "-1")
    )
    return (
        combined.groupBy(*columns)
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus != 0")
        .withColumn("build", F.expr("IF(surplus > 0, 'window', 'full')"))
    )


def check_window(
    ledger: Ledger,
    warehouse: Warehouse,
    token: str,
    period: Period,
    full_features: DataFrame,
) -> WindowCheckResult:
    """Build features from raw transfers for one token and period, and diff with ``full_features``.

    The window's tables are stored separately, so the full build's tables are never modified.
    """
    window_ledger, warehouse = replace(ledger, period=period), warehouse.apart(WINDOW)
    with RunLog(warehouse, "window check") as log:
        with warehouse.replacing() as load:
            transfers = select_training_rows(
                window_ledger.standardized, token, period, ts="ts"
            )
            load.write(tables.STANDARDIZED_TRANSFERS, transfers)
            labeled = label_transfers(
                load.read(tables.STANDARDIZED_TRANSFERS), ledger.address_types
            )
            load.write(tables.CLASSIFIED_TRANSFERS, classify(labeled))
            classified = load.read(tables.CLASSIFIED_TRANSFERS)
            load.write_all(
                {
                    tables.DAILY_FLOWS: sum_daily_flows(classified),
                    tables.RISK_FEATURES: window_ledger.features_of(classified),
                }
            )
            expected = select_training_rows(full_features, token, period)
            load.write(
                tables.FEATURE_DIFFERENCES,
                _diff_builds(load.read(tables.RISK_FEATURES), expected),
            )

        differences = warehouse.read(tables.FEATURE_DIFFERENCES)
        if diff_count := differences.count():
            log.note(
                f"failed: {diff_count} feature rows of {token} are in one build only",
                logging.ERROR,
            )
        else:
            log.note(f"passed for {token} from {period.start} through {period.end}")

    date_spine = create_literal_df(
        ledger.spark, ((day,) for day in period.days()), "date date"
    )
    daily_metrics = (
        warehouse.read(table).groupBy("date").agg(*map(F.expr, metrics))
        for table, metrics in _METRICS_BY_TABLE.items()
    )
    report = reduce(
        lambda acc, df: acc.join(df, "date", "left"), daily_metrics, date_spine
    )
    zero_fill_cols = report.drop("date", "max_deviation_bps").columns
    return WindowCheckResult(
        report.fillna(0, zero_fill_cols), differences, passed=not diff_count
    )
