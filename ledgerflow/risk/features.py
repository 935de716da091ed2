"""Per-transfer risk features, and the scores and training sets derived from them."""

from calendar import monthrange
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import MONEY, peg_deviation_bps
from ledgerflow.functions.times import STUDY_PERIOD, Period, midnight, utc_date
from ledgerflow.operators.lookup import lookup_join, lookup_join_roles
from ledgerflow.operators.sizing import broadcast_config
from ledgerflow.operators.skew import sample_keys
from ledgerflow.oracles.prices import get_prices_as_of
from ledgerflow.pools.liquidity import with_pool_state
from ledgerflow.transfers.classify import classify
from ledgerflow.transfers.identity import (
    ADDRESS_COLUMNS_BY_SIDE,
    TRANSFER_KEY,
    get_stable_tokens,
)

_TRANSFER_DETAIL_COLUMNS = (
    "block_number",
    "block_timestamp_utc",
    "token",
    "amount_norm",
    "from_addr",
    "to_addr",
    "category",
    "direction",
)


def filter_to_feature_period(transfers: DataFrame, period: Period) -> DataFrame:
    """Filter transfers to the period, including each of its days in full.

    The exception is the default ``STUDY_PERIOD``, which ends at 00:00 (inclusive) on its last day
    to match the study's feature view.
    """
    if period is STUDY_PERIOD:
        return transfers.where(
            F.col("ts").between(midnight(period.start), midnight(period.end))
        )
    return transfers.where(period.contains("ts"))


def _build_address_features(
    sanctions: DataFrame, freeze_events: DataFrame, address_types: DataFrame | None
) -> DataFrame:
    """Build one row per address, so each transfer side needs a single join with no fan-out."""
    attributes = sanctions.selectExpr("address", "true AS sanctioned").unionByName(
        freeze_events.selectExpr("subject AS address", "block_number AS first_freeze"),
        allowMissingColumns=True,
    )
    if address_types is not None:
        attributes = attributes.unionByName(address_types, allowMissingColumns=True)
    return attributes.groupBy("address").agg(
        *(F.min(name).alias(name) for name in attributes.columns[1:])
    )


def build_features(
    transfers: DataFrame,
    sanctions: DataFrame,
    freeze_events: DataFrame,
    prices: DataFrame,
    tokens: DataFrame,
    period: Period,
    address_types: DataFrame | None = None,
) -> DataFrame:
    """Build exactly one row per transfer, with its sanctions, freeze and peg features.

    - ``direct_sanctions_risk``: the sender or receiver was ever on a sanctions list.
    - ``freeze_event_risk``: the sender or receiver had any freeze event at or before this block.
    - ``oracle_deviation_bps``: the deviation of a stablecoin's as-of price from its peg.
    - ``liquidity_risk_score``: left null here and populated by ``score_risks``.

    ``transfers`` must be classified, or standardized if ``address_types`` is provided.
    ``freeze_events`` and ``prices`` must include history from before the period.
    """
    transfers = (
        filter_to_feature_period(transfers, period)
        .join(broadcast_config(get_stable_tokens(tokens)), "token", "left")
        .withColumnsRenamed({"ts": "block_timestamp_utc", "feed_symbol": "symbol"})
    )
    price_keys = ["symbol", "block_timestamp_utc"]
    deviations = get_prices_as_of(transfers, prices).select(
        *price_keys, peg_deviation_bps("price_scaled").alias("oracle_deviation_bps")
    )
    key_sample = sample_keys(
        transfers, [*price_keys, *ADDRESS_COLUMNS_BY_SIDE.values()]
    )
    # Duplicates match in every column. Deduplicating on all columns allows predicate pushdown
    # on any of them.
    detail_columns = [
        name for name in _TRANSFER_DETAIL_COLUMNS if name in transfers.columns
    ]
    projected = transfers.select(*TRANSFER_KEY, *detail_columns, "symbol")
    # A shuffle for the price join co-locates duplicates, so distinct() needs no second shuffle.
    priced = lookup_join(projected, deviations, price_keys, like=key_sample).distinct()
    address_features = _build_address_features(sanctions, freeze_events, address_types)
    enriched = lookup_join_roles(
        priced,
        address_features,
        "address",
        ADDRESS_COLUMNS_BY_SIDE,
        like=key_sample,
        wide=True,
    )
    return (enriched if address_types is None else classify(enriched)).selectExpr(
        *TRANSFER_KEY,
        *_TRANSFER_DETAIL_COLUMNS,
        "(from_sanctioned OR to_sanctioned) IS TRUE AS direct_sanctions_risk",
        "(least(from_first_freeze, to_first_freeze) <= block_number) IS TRUE AS freeze_event_risk",
        "oracle_deviation_bps",
        f"CAST(NULL AS {MONEY}) AS liquidity_risk_score",
    )


@dataclass(frozen=True)
class RiskWeights:
    """Feature weights for the risk scores.

    By default, a peg deviation of 100 basis points contributes as much as a sanctioned party.
    The least liquid pool or a past freeze event contributes half as much.
    """

    deviation_bps: float = 0.01
    liquidity: float = 0.5
    sanctions: float = 1.0
    freeze: float = 0.5

    def __post_init__(self) -> None:
        if not all(weight > 0 for weight in astuple(self)):
            raise ValueError(f"all weights must be above 0: {self}")


DEFAULT_WEIGHTS = RiskWeights()


def score_risks(
    features: DataFrame,
    pool_states: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a peg risk score (``prs_score``) and a censorship risk score (``crs_score``).

    The liquidity score comes from ``build_token_pool_states``, and ``like`` is passed through to
    ``with_pool_state``. Null features are treated as 0.
    """

    def apply_weight(feature: str, weight: float) -> Column:
        return F.expr(f"coalesce(double({feature}), 0)") * weight

    return with_pool_state(
        features.drop("liquidity_risk_score"), pool_states, like
    ).withColumns(
        {
            "prs_score": apply_weight("oracle_deviation_bps", weights.deviation_bps)
            + apply_weight("liquidity_risk_score", weights.liquidity),
            "crs_score": apply_weight("direct_sanctions_risk", weights.sanctions)
            + apply_weight("freeze_event_risk", weights.freeze),
        }
    )


def aggregate_daily_scores(scored: DataFrame) -> DataFrame:
    """Compute the mean and max of each score from ``score_risks``, per token and UTC day."""
    return scored.groupBy("token", utc_date("block_timestamp_utc").alias("date")).agg(
        F.count("*").alias("transfers"),
        *(
            F.expr(f"{agg_name}({score_column}) AS {agg_name}_{score_column}")
            for score_column in ("prs_score", "crs_score")
            for agg_name in ("mean", "max")
        ),
    )


def subtract_months(run_time: datetime, months: int) -> datetime:
    """Subtract calendar months in UTC, clamping the day to the end of the target month."""
    run_time = (
        run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)
    )
    year, month_index = divmod(run_time.year * 12 + run_time.month - 1 - months, 12)
    day = min(run_time.day, monthrange(year, month_index + 1)[1])
    return run_time.replace(year=year, month=month_index + 1, day=day)


def select_training_rows(
    df: DataFrame,
    token: str,
    start_or_period: datetime | Period,
    category: str | None = None,
    ts: str = "block_timestamp_utc",
) -> DataFrame:
    """Select a token's rows in a period or since a start time (e.g. from ``subtract_months``)."""
    time_filter = (
        start_or_period.contains(ts)
        if isinstance(start_or_period, Period)
        else F.col(ts) >= start_or_period
    )
    if "date" in df.columns:
        # Partition pruning on a stored table requires a filter on the partition column itself.
        date_range = (
            start_or_period
            if isinstance(start_or_period, Period)
            else Period.since(start_or_period.astimezone(UTC).date())
        )
        time_filter &= F.col("date").between(date_range.start, date_range.end)
    df = df.where((F.col("token") == token) & time_filter)
    return df if category is None else df.where(F.col("category") == category)
