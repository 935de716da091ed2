"""Streaming job that uses the saved models to record one decision per signing request."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.times import midnight
from ledgerflow.ledger import Ledger
from ledgerflow.plans import models
from ledgerflow.risk.signing import DEFAULT_THRESHOLD, SigningAdvisor
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.settings import Arrivals
from ledgerflow.streaming.transfers import start_transfer_stream
from ledgerflow.transfers.identity import (
    ADDRESS_COLUMNS_BY_SIDE,
    TRANSFER_KEY,
    deduplicate_transfers,
    filter_stable_transfers,
)

logger = logging.getLogger(__name__)


def start_signing_decisions(
    ledger: Ledger,
    warehouse: Warehouse,
    arrivals: Arrivals,
    threshold: float = DEFAULT_THRESHOLD,
    since: date = models.DEFAULT_TEST_START,
    experiments: dict[str, models.Experiment] | None = None,
) -> StreamingQuery:
    """Append a decision for each stablecoin transfer on or after ``since``. No models are trained.

    At startup, the warehouse's saved models score the ledger's cases, or those of ``experiments``
    if given. A request gets a warning if a party is on a risk list or a score reaches ``threshold``.
    """
    peg_model, freeze_model = (
        models.load_model(warehouse, name) for name in ("peg", "freeze")
    )
    experiments = experiments or models.prepare_experiments(ledger, since)
    peg_scores = peg_model.score(experiments["peg"].cases)
    freeze_scores = freeze_model.score(experiments["freeze"].cases)
    advisor = SigningAdvisor(
        materialize(
            peg_scores.selectExpr(
                "token", "hour_ts AS signal_hour", "score AS peg_score"
            )
        ),
        materialize(freeze_scores.selectExpr("address", "score AS freeze_score")),
        materialize(ledger.risk_timeline),
        threshold,
    )

    def write_batch(raw: DataFrame, _batch_id: int) -> None:
        transfers = ledger.standardize_raw(raw).where(F.col("ts") >= midnight(since))
        request_columns = (
            "ts",
            "token",
            *ADDRESS_COLUMNS_BY_SIDE.values(),
            "arrived_at",
        )
        requests = materialize(
            deduplicate_transfers(
                filter_stable_transfers(transfers, ledger.tokens), *request_columns
            )
        )
        decisions = materialize(advisor.decide(requests))
        latency_seconds = F.expr(
            "(unix_micros(current_timestamp()) - unix_micros(arrived_at)) / 1e6"
        )
        decisions_with_latency = decisions.withColumn(
            "seconds_to_decision", latency_seconds
        )
        warehouse.append_missing(
            tables.SIGNING_DECISIONS, decisions_with_latency, TRANSFER_KEY
        )
        logger.info(
            "95%% of this batch's requests were decided in %s s",
            compute_p95_decision_latency(decisions_with_latency),
        )

    return start_transfer_stream("signing_decisions", warehouse, arrivals, write_batch)


def compute_p95_decision_latency(decisions: DataFrame) -> float | None:
    """Return the approximate p95 latency, in seconds, from request file arrival to decision."""
    return decisions.agg(F.percentile_approx("seconds_to_decision", 0.95)).first()[0]
