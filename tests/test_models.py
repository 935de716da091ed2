"""Tests for the baseline models: holdout performance, data leakage and exact Shapley values."""

import math
from dataclasses import replace
from itertools import permutations
from statistics import fmean

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ledgerflow import Ledger
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.plans import models
from ledgerflow.risk import queries
from ledgerflow.risk.model import RiskModel
from ledgerflow.sources import tables
from tests.support.comparison import SqlDefinitions, assert_same_rows
from tests.support.rows import collect_tuples, utc, write_file, write_ledger

TIME_COLUMNS = {
    "raw_transfers": "ts",
    "event_logs": "block_timestamp",
    "chain_blocks": "block_timestamp",
    "sanction_lines": "collected_at",
}


def roc_auc(scored_df, label_col: str) -> float:
    pdf = scored_df.select(label_col, "score").toPandas()
    positives = pdf[label_col].sum()
    u_statistic = (
        pdf.score.rank()[pdf[label_col]].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(pdf) - positives)


def snapshot_ledger_before(
    ledger: Ledger, cutoff: str, time_columns: dict[str, str], output_dir
) -> Ledger:
    inputs = SqlDefinitions(ledger.data_dir)
    for name, column in time_columns.items():
        snapshot = inputs.table(name).filter(pc.field(column) < utc(cutoff))
        write_file(output_dir / f"{name}.parquet", snapshot)
    return replace(
        ledger, paths={name: f"{output_dir}/{name}.parquet" for name in time_columns}
    )


@pytest.mark.parametrize(
    ("name", "sample", "least_auc"),
    [
        ("peg", "sf0.01", 0.7),
        ("peg", "sf0.1", 0.85),
        ("freeze", "sf0.01", 0.65),
        ("freeze", "sf0.1", 0.8),
    ],
)
def test_saved_model_meets_min_holdout_auc(
    spark, warehouse, sample_root, name, sample, least_auc
):
    experiment = models.EXPERIMENTS[name](Ledger(spark, str(sample_root / sample)))
    trained_model = models.train_and_evaluate(warehouse, experiment)
    loaded_model = models.load_model(warehouse, name)
    assert loaded_model == trained_model

    auc = roc_auc(loaded_model.score(experiment.decided_test), experiment.outcome)
    assert auc >= least_auc
    (report,) = warehouse.read(tables.MODEL_QUALITY).collect()
    assert report.roc_auc == pytest.approx(auc)
    assert report.pr_auc > report.positives / report.cases


def test_freeze_model_scores_exactly_the_march_cohort(
    either_spark, awkward_dir, expected
):
    scored_df = queries.freeze_risk_model(either_spark, awkward_dir)
    cohort = expected.table("freeze_cohort")
    assert_same_rows(scored_df.where("score BETWEEN 0 AND 1").drop("score"), cohort)


def test_peg_model_scores_exactly_the_labeled_hours_since_march(
    spark, awkward_dir, expected
):
    hourly_labels = expected.table("peg_hourly_signals").select(
        ["token", "hour_ts", "depeg_ahead"]
    )
    expected_rows = hourly_labels.drop_null().filter(
        pc.field("hour_ts") >= utc("2023-03-01")
    )
    scored_df = queries.peg_risk_model(spark, awkward_dir)
    assert_same_rows(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), expected_rows
    )


def test_peg_training_features_do_not_leak_future_data(spark, sample_dir, tmp_path):
    ledger = Ledger(spark, sample_dir)
    snapshot_ledger = snapshot_ledger_before(
        ledger, "2023-02-15", TIME_COLUMNS, tmp_path
    )
    snapshot_df = models.peg_experiment(snapshot_ledger).training.drop("depeg_ahead")
    full_df = models.peg_experiment(ledger).training.drop("depeg_ahead")
    assert snapshot_df.count() > 1000
    assert_same_rows(
        snapshot_df, full_df.join(snapshot_df, ["token", "hour_ts"], "left_semi")
    )
    assert collect_tuples(full_df.agg(F.max("hour_ts"))) == [(utc("2023-02-27 23:00"),)]


def test_freeze_datasets_do_not_leak_future_data(spark, sample_dir, tmp_path):
    ledger = Ledger(spark, sample_dir)
    time_columns = TIME_COLUMNS | {"address_labels": "updated_at"}
    snapshot_experiment = models.freeze_experiment(
        snapshot_ledger_before(ledger, "2023-03-01", time_columns, tmp_path)
    )
    full_experiment = models.freeze_experiment(ledger)
    assert_same_rows(snapshot_experiment.training, full_experiment.training)
    assert_same_rows(
        snapshot_experiment.test.drop("frozen"), full_experiment.test.drop("frozen")
    )


@pytest.mark.parametrize("records", [[], [(1.0, True), (2.0, True)]])
def test_score_defaults_to_half_for_empty_or_single_class_training_data(spark, records):
    model = RiskModel.train(
        create_literal_df(spark, records, "x double, y boolean"), ["x"], "y"
    )
    assert collect_tuples(
        model.score(create_literal_df(spark, [(7.0,)], "x double"))
    ) == [(7.0, 0.5)]


def test_empty_ledger_returns_no_explanations(spark, tmp_path):
    assert queries.risk_model_explanations(spark, write_ledger(tmp_path)).isEmpty()


def test_contributions_match_brute_force_shapley_values(spark):
    features = ("a", "b", "c")
    records = [
        (n, float(n % 5), float(n % 3), n / 7, n % 5 + n % 3 > 3) for n in range(30)
    ]
    df = create_literal_df(
        spark, records, "id int, a double, b double, c double, y boolean"
    )
    model = RiskModel.train(df, features, "y")
    background = [dict(zip(features, record[1:4], strict=True)) for record in records]

    def coalition_value(coalition):
        samples = (
            baseline | {name: background[4][name] for name in coalition}
            for baseline in background
        )
        return fmean(
            sum(model.weights[name] * row[name] for name in features) for row in samples
        )

    def marginal_contribution(name, order):
        preceding = order[: order.index(name)]
        return coalition_value([*preceding, name]) - coalition_value(preceding)

    shapley = {
        f: fmean(marginal_contribution(f, order) for order in permutations(features))
        for f in features
    }
    contributions = (
        model.explain(df, ["id"]).where("id = 4").select("feature", "contribution")
    )
    assert dict(collect_tuples(contributions)) == pytest.approx(shapley)


def test_explanations_sum_to_log_odds_and_rank_features_by_importance(
    spark, sample_dir
):
    explanations = (
        queries.risk_model_explanations(spark, sample_dir).toArrow().to_pandas()
    )
    by_prediction = explanations.groupby(
        ["model", "token", "hour_ts", "address"], dropna=False
    )
    log_odds = by_prediction.contribution.sum() + by_prediction.base_log_odds.first()
    assert list(log_odds) == pytest.approx(
        [math.log(p / (1 - p)) for p in by_prediction.score.first()]
    )

    assert set(explanations.model) == {"peg", "freeze"}
    for _, model_rows in explanations.groupby("model"):
        importance = (
            model_rows.contribution.abs().groupby(model_rows.feature_rank).mean()
        )
        assert list(importance.index) == list(
            range(1, model_rows.feature.nunique() + 1)
        )
        assert importance.is_monotonic_decreasing
