"""A baseline logistic regression model with exact feature attributions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import lookup_join

# L2 penalty on standardized features. It stabilizes the weights when positive samples are rare.
REGULARIZATION = 0.01


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on mean-centered features.

    The intercept, ``base_log_odds``, is the log-odds of the average training sample.
    """

    base_log_odds: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    @classmethod
    def train(
        cls, samples: DataFrame, features: Sequence[str], label_column: str
    ) -> Self:
        """Fit the model to samples with non-null features.

        With fewer than two classes, return a model that always predicts 0.5.
        """
        num_classes, *averages = samples.agg(
            F.count_distinct(label_column), *map(F.avg, features)
        ).first()
        if num_classes < 2:
            return cls(0.0, dict.fromkeys(features, 0.0), dict.fromkeys(features, 0.0))
        means = dict(zip(features, averages, strict=True))
        centered = array_to_vector(
            F.array(*(F.col(name) - means[name] for name in features))
        )
        lr_model = LogisticRegression(regParam=REGULARIZATION).fit(
            samples.select(
                centered.alias("features"), F.expr(f"double({label_column}) AS label")
            )
        )
        weights = dict(
            zip(features, lr_model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(lr_model.intercept, weights, means)

    def _contribution(self, feature: str) -> Column:
        return (F.col(feature) - self.means[feature]) * self.weights[feature]

    def score(self, samples: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the positive class."""
        log_odds = sum(map(self._contribution, self.weights), F.lit(self.base_log_odds))
        return samples.withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def explain(self, samples: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per sample and feature, with the Shapley value in ``contribution``.

        The model is linear in log-odds, so with the training set as background data this value is
        exactly ``weight * (value - mean)``. A sample's contributions and ``base_log_odds`` sum to
        the log-odds of its score. ``feature_rank`` orders the features by ``importance``, their
        mean absolute contribution over all samples.
        """
        feature_structs = (
            F.struct(
                F.lit(name).alias("feature"),
                F.col(name).cast("double").alias("value"),
                self._contribution(name).alias("contribution"),
            )
            for name in self.weights
        )
        intercept = F.lit(self.base_log_odds).alias("base_log_odds")
        contributions = self.score(samples).select(
            *keys, "score", intercept, F.inline(F.array(*feature_structs))
        )
        rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
        feature_ranks = (
            contributions.groupBy("feature")
            .agg(F.expr("avg(abs(contribution)) AS importance"))
            .withColumn("feature_rank", rank.cast("bigint"))
        )
        ranked = lookup_join(contributions, feature_ranks, ["feature"])
        return ranked.select(*contributions.columns, "importance", "feature_rank")
