"""Decide whether to warn before a transfer is signed, using point-in-time risk data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.compliance.risk_sources import RiskSource
from ledgerflow.functions.times import HOUR, ceil_time, shift_time
from ledgerflow.operators.asof import find_interval_matches
from ledgerflow.operators.lookup import (
    lookup_join,
    lookup_join_roles,
    explode_role_keys,
)
from ledgerflow.sources.scratch import materialize
from ledgerflow.transfers.identity import ADDRESS_COLUMNS_BY_SIDE

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SigningAdvisor:
    """Flag risky signing requests using ``peg_score`` per ``token`` and ``signal_hour``,
    ``freeze_score`` per ``address``, and the intervals from ``resolve_risk_sources``.
    """

    peg_scores: DataFrame
    freeze_scores: DataFrame
    risk_timeline: DataFrame
    threshold: float = DEFAULT_THRESHOLD

    def _with_peg_score(self, requests: DataFrame) -> DataFrame:
        """Join the latest peg score strictly before each request.

        A token's hourly series has no gaps, so the join key can be derived from its bounds.
        """
        hour_bounds = self.peg_scores.groupBy("token").agg(
            F.min("signal_hour").alias("first_hour"),
            F.max("signal_hour").alias("last_hour"),
        )
        latest_hour = F.least(shift_time("next_hour", -HOUR), "last_hour")
        keyed_requests = (
            lookup_join(requests, hour_bounds, ["token"])
            .withColumn("next_hour", ceil_time("ts", HOUR))
            .withColumn("signal_hour", F.when(F.expr("first_hour < ts"), latest_hour))
        )
        return lookup_join(keyed_requests, self.peg_scores, ["token", "signal_hour"])

    def _risk_sources(self, requests: DataFrame) -> DataFrame:
        """Look up each party's ``risk_source``, if any, as of ``just_before`` (epoch micros)."""
        intervals = self.risk_timeline.selectExpr(
            "address",
            "risk_source",
            "unix_micros(effective_from) AS from_block",
            "unix_micros(effective_to) AS to_block_excl",
        )
        parties = explode_role_keys(
            requests, "address", ADDRESS_COLUMNS_BY_SIDE, ["just_before"]
        )
        candidates = lookup_join(
            parties, intervals.select("address").distinct(), ["address"], "left_semi"
        )
        return materialize(
            find_interval_matches(
                candidates, intervals, ["address"], "just_before", ["risk_source"]
            )
        )

    def decide(self, requests: DataFrame) -> DataFrame:
        """Add scores, the parties' ``risk_source`` and ``warn`` to each standardized transfer."""
        as_of_df = requests.selectExpr("*", "unix_micros(ts) - 1 AS just_before")
        scored_df = self._with_peg_score(as_of_df)
        scored_df = lookup_join_roles(
            scored_df,
            self.freeze_scores,
            "address",
            ADDRESS_COLUMNS_BY_SIDE,
            like=as_of_df,
            wide=True,
        )
        risk_sources = self._risk_sources(as_of_df)
        source_priority_sql = " ".join(
            f"WHEN '{source}' IN (from_risk_source, to_risk_source) THEN '{source}'"
            for source in RiskSource
        )
        is_high_risk = F.greatest("peg_score", "freeze_score") >= self.threshold
        as_of_keys = ["just_before"]
        return (
            lookup_join_roles(
                scored_df,
                risk_sources,
                "address",
                ADDRESS_COLUMNS_BY_SIDE,
                as_of_keys,
                like=as_of_df,
                wide=True,
            )
            .selectExpr(
                *requests.columns,
                "signal_hour",
                "peg_score",
                "greatest(from_freeze_score, to_freeze_score) AS freeze_score",
                f"CASE {source_priority_sql} END AS risk_source",
            )
            .withColumn(
                "warn", F.isnotnull("risk_source") | is_high_risk.eqNullSafe(True)
            )
        )
