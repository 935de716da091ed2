"""Samples for the freeze model: point-in-time features for each active address at a cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.compliance.freezes import IS_LISTING
from ledgerflow.compliance.risk_sources import MALICIOUS_TYPE
from ledgerflow.functions.times import DAY
from ledgerflow.network.addresses import links
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import sized

FREEZE_HORIZON = 28 * DAY

_RISK_FLAGS = ("sanctioned", "blacklisted", "malicious")
FREEZE_FEATURES = (
    "is_sanctioned",
    "is_malicious",
    "log_partners",
    "has_risky_partner",
    *(f"{flag}_partner_share" for flag in _RISK_FLAGS),
)


def get_first_flag_times(
    sanctions: DataFrame, freeze_events: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each address's earliest ``sanctioned``, ``blacklisted`` and ``malicious`` times."""
    events_by_flag = {
        "sanctioned": sanctions.select("address", "first_seen_ts"),
        "blacklisted": freeze_events.where(IS_LISTING).select(
            "subject", "block_timestamp_utc"
        ),
        "malicious": labels.where(
            f"upper(coalesce(type, label)) = '{MALICIOUS_TYPE}'"
        ).selectExpr("lower(address)", "updated_at"),
    }
    flag_events = union_all(
        df.toDF("address", "since").withColumn("mark", F.lit(flag))
        for flag, df in events_by_flag.items()
    )
    first_seen_exprs = (
        F.expr(f"min(IF(mark = '{flag}', since, NULL)) AS {flag}")
        for flag in _RISK_FLAGS
    )
    return flag_events.groupBy("address").agg(*first_seen_exprs)


def build_freeze_samples(
    transfers: DataFrame, flag_times: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build ``FREEZE_FEATURES`` for addresses with a counterparty and no blacklisting pre-cutoff.

    Only the ``frozen`` label uses data past the cutoff, looking ahead by ``FREEZE_HORIZON``.
    """
    address_flags = sized(
        flag_times.select(
            "address",
            *((F.col(flag) < cutoff).alias(flag) for flag in _RISK_FLAGS),
            (F.col("blacklisted") < cutoff + FREEZE_HORIZON).alias("frozen"),
        )
    )
    bidirectional_edges_sql = (
        "stack(2, from_addr, to_addr, to_addr, from_addr) AS (address, partner)"
    )
    counterparties = sized(
        links(transfers)
        .where(F.col("ts") < cutoff)
        .selectExpr(bidirectional_edges_sql)
        .distinct()
    )
    counterparty_features = (
        lookup_join(
            counterparties,
            address_flags.drop("frozen").withColumnRenamed("address", "partner"),
            ["partner"],
        )
        .groupBy("address")
        .agg(
            F.expr("ln(count(*)) AS log_partners"),
            F.expr(
                f"max(double(({' OR '.join(_RISK_FLAGS)}) IS TRUE)) AS has_risky_partner"
            ),
            *(
                F.expr(f"avg(double({flag} IS TRUE)) AS {flag}_partner_share")
                for flag in _RISK_FLAGS
            ),
        )
    )
    return (
        counterparty_features.join(address_flags, "address", "left")
        .where("blacklisted IS NOT TRUE")
        .withColumns(
            {f"is_{flag}": F.expr(f"double({flag} IS TRUE)") for flag in _RISK_FLAGS}
        )
        .selectExpr("address", "frozen IS TRUE AS frozen", *FREEZE_FEATURES)
    )
