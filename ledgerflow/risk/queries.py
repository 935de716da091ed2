"""Predefined risk queries over the input tables in ``data_dir``."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import DEPEG_MONTH, Period
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.frames import union_all, with_optional_columns
from ledgerflow.oracles.series import find_depeg_episodes
from ledgerflow.plans import models
from ledgerflow.plans.risk_build import publish_feature_view
from ledgerflow.pools.liquidity import build_token_pool_states
from ledgerflow.risk import evaluation, features, policies, signals
from ledgerflow.risk.features import DEFAULT_WEIGHTS, RiskWeights
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanctions, freeze and peg features per transfer, and publish them as a view."""
    return publish_feature_view(Ledger(spark, data_dir).features)


def _score_features(
    ledger: Ledger, features_df: DataFrame, weights: RiskWeights
) -> DataFrame:
    pool_states = build_token_pool_states(ledger.swaps, ledger.whitelist, ledger.tokens)
    return features.score_risks(
        features_df, pool_states, weights, like=ledger.standardized
    )


def risk_scores(
    spark: SparkSession, data_dir: str, weights: RiskWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute weighted peg risk and censorship risk scores from each transfer's features."""
    ledger = Ledger(spark, data_dir)
    return _score_features(ledger, ledger.features, weights).selectExpr(
        "tx_hash",
        "log_index",
        "token",
        "oracle_deviation_bps",
        "liquidity_risk_score",
        "direct_sanctions_risk",
        "freeze_event_risk",
        "prs_score",
        "crs_score",
    )


def risk_score_replay(
    spark: SparkSession, data_dir: str, period: Period = DEPEG_MONTH
) -> DataFrame:
    """Compute daily mean and peak risk scores per token to check how they respond to a depeg."""
    ledger = Ledger(spark, data_dir)
    transfers = ledger.standardized.where(period.contains("ts"))
    return features.aggregate_daily_scores(
        _score_features(ledger, ledger.features_of(transfers), DEFAULT_WEIGHTS)
    )


def training_extract(
    spark: SparkSession,
    data_dir: str,
    token: str = "alder",
    category: str | None = "DEX_SWAP",
    months_back: int = 12,
    run_time: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Extract a training set for one token, by default from its last year of pool transfers."""
    ledger = Ledger(spark, data_dir)
    since = features.subtract_months(run_time, months_back)
    # A transfer's features don't depend on other transfers, so the filter can be pushed down.
    recent_df = features.select_training_rows(
        ledger.standardized, token, since, ts="ts"
    )
    training_df = features.select_training_rows(
        ledger.features_of(recent_df), token, since, category
    )
    return Warehouse.temporary(spark).store(tables.TRAINING_SET, training_df)


def peg_hourly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly peg signals per stablecoin, labeled with whether it depegs within 24 hours."""
    return Ledger(spark, data_dir).peg_signals


def replay_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peg signal's PR-AUC, and its recall and threshold at 1% false positive rate."""
    return evaluation.evaluate_signals(Ledger(spark, data_dir).peg_signals)


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time of the first outflow alert before each depeg episode."""
    ledger = Ledger(spark, data_dir)
    return signals.compute_lead_times(
        find_depeg_episodes(ledger.prices, ledger.tokens), ledger.peg_signals
    )


def alert_policy_tuning(
    spark: SparkSession,
    data_dir: str,
    grid: policies.PolicyGrid = policies.DEFAULT_GRID,
) -> DataFrame:
    """Rank alert policies (threshold, hold time, cooldown) by depegs detected and false alerts."""
    ledger = Ledger(spark, data_dir)
    episodes = find_depeg_episodes(ledger.prices, ledger.tokens)
    return policies.rank_policies(ledger.peg_signals, episodes, grid)


def _score_test_set(spark: SparkSession, experiment: models.Experiment) -> DataFrame:
    model = models.train_and_evaluate(Warehouse.temporary(spark), experiment)
    return model.score(experiment.decided_test).select(
        *experiment.key, experiment.outcome, "score"
    )


def peg_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier hours and predict each later hour's probability of a depeg within a day."""
    return _score_test_set(spark, models.peg_experiment(Ledger(spark, data_dir)))


def freeze_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier data and predict each active address's four-week blacklist probability."""
    return _score_test_set(spark, models.freeze_experiment(Ledger(spark, data_dir)))


def risk_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shapley value and rank of every feature for each peg and freeze score."""
    ledger = Ledger(spark, data_dir)

    def explain(name: str) -> DataFrame:
        experiment = models.EXPERIMENTS[name](ledger)
        model = models.train_and_evaluate(Warehouse.temporary(spark), experiment)
        key_types = {
            "model": "string",
            "token": "string",
            "hour_ts": "timestamp",
            "address": "string",
        }
        test_df = experiment.decided_test.withColumn("model", F.lit(name))
        return model.explain(
            with_optional_columns(test_df, **key_types), list(key_types)
        )

    return union_all(
        run_concurrently(spark, (partial(explain, name) for name in models.EXPERIMENTS))
    )


def risk_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set ROC-AUC, PR-AUC and recall at 1% false positive rate for both models."""
    ledger = Ledger(spark, data_dir)

    def evaluate(name: str) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        models.train_and_evaluate(warehouse, models.EXPERIMENTS[name](ledger))
        return warehouse.read_or_empty(tables.MODEL_QUALITY)

    return union_all(
        run_concurrently(
            spark, (partial(evaluate, name) for name in models.EXPERIMENTS)
        )
    )
