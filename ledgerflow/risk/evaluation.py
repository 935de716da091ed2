"""Binary classification metrics for evaluating risk scores and warning signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.folds import SUM
from ledgerflow.operators.ordered import order_within_keys
from ledgerflow.risk.signals import SIGNALS


def compute_ranking_metrics(
    scored: DataFrame, keys: Sequence[str], score_column: str, label_column: str
) -> DataFrame:
    """Compute exact ROC-AUC, PR-AUC, and recall and threshold at a 1% false positive rate, per key.

    Each distinct score is used as a threshold. Rows at or above it are predicted positive, so tied
    rows get the same prediction. The metrics are null unless a key has both classes.
    """
    threshold_counts = (
        scored.where(f"{label_column} IS NOT NULL")
        .groupBy(*keys, F.col(score_column).alias("threshold"))
        .agg(
            F.expr(f"count_if({label_column}) AS trues"),
            F.expr(f"count_if(NOT {label_column}) AS falses"),
        )
    )
    curve = (
        order_within_keys(threshold_counts, keys, ["threshold"])
        .running(SUM, reverse=True, hits="trues", false_alarms="falses")
        .total(all_trues="trues", all_falses="falses")
    )
    fpr_filter = "FILTER (WHERE 100 * false_alarms <= all_falses)"
    metrics = {
        "roc_auc": "sum(falses * (hits - trues / 2)) / sum(trues) / sum(falses)",
        "pr_auc": "sum(hits / (hits + false_alarms) * trues) / sum(trues)",
        "recall_at_1pct_fpr": f"coalesce(max(hits) {fpr_filter}, 0) / sum(trues)",
        "alert_threshold": f"min(threshold) {fpr_filter}",
    }
    return curve.rows.groupBy(*keys).agg(
        F.expr("sum(trues + falses) AS cases"),
        F.expr("sum(trues) AS positives"),
        *(
            F.expr(f"IF(sum(trues) > 0 AND sum(falses) > 0, {sql}, NULL) AS {name}")
            for name, sql in metrics.items()
        ),
    )


def evaluate_signals(signals: DataFrame) -> DataFrame:
    """Backtest how well each signal from ``compute_hourly_signals`` predicts depegs, per token."""
    signal_values = signals.unpivot(
        ["token", "depeg_ahead"], list(SIGNALS), "signal", "value"
    )
    metrics = compute_ranking_metrics(
        signal_values, ["token", "signal"], "value", "depeg_ahead"
    )
    return metrics.withColumnRenamed("cases", "hours").drop("roc_auc")
