"""Train, save and evaluate the baseline models using a chronological train/test split."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import HOUR, midnight
from ledgerflow.ledger import Ledger
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.risk.evaluation import compute_ranking_metrics
from ledgerflow.risk.freeze_cases import (
    FREEZE_FEATURES,
    FREEZE_HORIZON,
    get_first_flag_times,
    build_freeze_samples,
)
from ledgerflow.risk.model import RiskModel
from ledgerflow.risk.peg_cases import (
    PEG_FEATURES,
    aggregate_hourly_liquidity,
    build_peg_samples,
)
from ledgerflow.risk.signals import (
    HORIZON_HOURS,
    aggregate_hourly_activity,
    compute_hourly_signals,
)
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_TEST_START = date(2023, 3, 1)


@dataclass(frozen=True)
class Experiment:
    """A model's training and test sets, plus all samples available for scoring (``cases``)."""

    name: str
    key: tuple[str, ...]
    features: tuple[str, ...]
    outcome: str
    training: DataFrame
    test: DataFrame
    cases: DataFrame

    @property
    def decided_test(self) -> DataFrame:
        """The test samples with a known outcome."""
        return self.test.where(f"{self.outcome} IS NOT NULL")


def peg_experiment(ledger: Ledger, test_start: date = DEFAULT_TEST_START) -> Experiment:
    """Build the experiment that predicts whether a token will be depegged within a day.

    The training period ends one day before ``test_start``.
    """
    activity = materialize(aggregate_hourly_activity(ledger.classified, ledger.tokens))
    signals = compute_hourly_signals(activity, ledger.prices, ledger.tokens)
    liquidity = aggregate_hourly_liquidity(
        ledger.swaps, ledger.whitelist, ledger.tokens
    )
    samples = materialize(build_peg_samples(signals, activity, liquidity))
    cutoff = midnight(test_start)
    train_df = samples.where(F.col("hour_ts") < cutoff - HORIZON_HOURS * HOUR)
    test_df = samples.where(F.col("hour_ts") >= cutoff)
    key = ("token", "hour_ts")
    return Experiment(
        "peg", key, PEG_FEATURES, "depeg_ahead", train_df, test_df, samples
    )


def freeze_experiment(
    ledger: Ledger, test_start: date = DEFAULT_TEST_START
) -> Experiment:
    """Build the experiment that predicts whether an address will be blacklisted within four weeks.

    Training outcomes come from the four weeks before ``test_start``.
    """
    flag_times = materialize(
        get_first_flag_times(ledger.sanctions, ledger.freeze_events, ledger.labels)
    )
    cutoff = midnight(test_start)
    train_df = build_freeze_samples(
        ledger.standardized, flag_times, cutoff - FREEZE_HORIZON
    )
    test_df = materialize(build_freeze_samples(ledger.standardized, flag_times, cutoff))
    return Experiment(
        "freeze", ("address",), FREEZE_FEATURES, "frozen", train_df, test_df, test_df
    )


EXPERIMENTS: dict[str, Callable[..., Experiment]] = {
    "peg": peg_experiment,
    "freeze": freeze_experiment,
}


def prepare_experiments(
    ledger: Ledger, test_start: date = DEFAULT_TEST_START
) -> dict[str, Experiment]:
    """Build all ``EXPERIMENTS`` concurrently and return them keyed by name."""
    tasks = (partial(builder, ledger, test_start) for builder in EXPERIMENTS.values())
    return dict(zip(EXPERIMENTS, run_concurrently(ledger.spark, tasks), strict=True))


def save_model(warehouse: Warehouse, name: str, model: RiskModel) -> None:
    """Save a model as one row per feature, overwriting any existing model with the same name."""
    rows = [
        (f, w, model.means[f], model.base_log_odds, name)
        for f, w in model.weights.items()
    ]
    warehouse.replace_partitions(
        tables.MODELS, create_literal_df(warehouse.spark, rows, tables.MODELS.schema)
    )


def load_model(warehouse: Warehouse, name: str) -> RiskModel:
    """Load a saved model to score new samples without retraining."""
    rows = sorted(warehouse.read(tables.MODELS).where(F.col("model") == name).collect())
    if not rows:
        raise FileNotFoundError(f"there is no model {name} in {warehouse.root}")
    weights, means = (
        {row.feature: row[column] for row in rows} for column in ("weight", "mean")
    )
    return RiskModel(rows[0].base_log_odds, weights, means)


def train(experiment: Experiment) -> RiskModel:
    """Fit a model on the training samples with a known outcome."""
    labeled_samples = materialize(
        experiment.training.where(f"{experiment.outcome} IS NOT NULL")
    )
    return RiskModel.train(labeled_samples, experiment.features, experiment.outcome)


def train_and_evaluate(warehouse: Warehouse, experiment: Experiment) -> RiskModel:
    """Train and save a model, then store and log its ranking metrics on the test set."""
    model = train(experiment)
    save_model(warehouse, experiment.name, model)

    scored = model.score(experiment.test).withColumn("model", F.lit(experiment.name))
    metrics = compute_ranking_metrics(scored, ["model"], "score", experiment.outcome)
    warehouse.replace_partitions(tables.MODEL_QUALITY, metrics)
    report = warehouse.read_partitions(tables.MODEL_QUALITY, [experiment.name]).first()
    logger.info(
        "test of the %s model: %s", experiment.name, report or "no decided cases"
    )
    return model
