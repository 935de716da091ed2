"""Transfer classification and amount anomaly detection."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import ZERO_ADDRESS, is_zero_address
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ranking import exact_quantile
from ledgerflow.operators.sizing import sized
from ledgerflow.transfers.identity import deduplicate_transfers


class Category(StrEnum):
    """Transfer categories. No rule assigns ``DEFI_OTHER`` yet."""

    DIRECT_TRANSFER = "DIRECT_TRANSFER"
    DEX_SWAP = "DEX_SWAP"
    DEFI_OTHER = "DEFI_OTHER"
    MINT = "MINT"
    BURN = "BURN"


class Direction(StrEnum):
    """Transfer directions, relative to the pool, exchange or issuer."""

    P2P = "P2P"
    DEX_IN = "DEX_IN"
    DEX_OUT = "DEX_OUT"
    CEX_IN = "CEX_IN"
    CEX_OUT = "CEX_OUT"
    ISSUER_IN = "ISSUER_IN"
    ISSUER_OUT = "ISSUER_OUT"


_FROM_ZERO = f"(from_addr <=> '{ZERO_ADDRESS}')"
_TO_ZERO = f"(to_addr <=> '{ZERO_ADDRESS}')"
_DEX_TYPES = "('DEX_POOL', 'DEX_ROUTER')"

# Maps a SQL condition on a labeled transfer to a category and direction. The first match wins.
Rule = tuple[str, Category, Direction]
DEFAULT_RULES: tuple[Rule, ...] = (
    (f"{_FROM_ZERO} AND NOT {_TO_ZERO}", Category.MINT, Direction.ISSUER_OUT),
    (f"{_TO_ZERO} AND NOT {_FROM_ZERO}", Category.BURN, Direction.ISSUER_IN),
    (f"to_type IN {_DEX_TYPES}", Category.DEX_SWAP, Direction.DEX_IN),
    (f"from_type IN {_DEX_TYPES}", Category.DEX_SWAP, Direction.DEX_OUT),
    ("to_type = 'CEX'", Category.DIRECT_TRANSFER, Direction.CEX_IN),
    ("from_type = 'CEX'", Category.DIRECT_TRANSFER, Direction.CEX_OUT),
)


def classify(labeled: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Add ``category`` and ``direction``, defaulting to a direct P2P transfer if no rule matches.

    Raises ``ValueError`` if a rule has an invalid ``Category`` or ``Direction``.
    """
    category_cases = " ".join(
        f"WHEN {cond} THEN '{Category(c)}'" for cond, c, _ in rules
    )
    direction_cases = " ".join(
        f"WHEN {cond} THEN '{Direction(d)}'" for cond, _, d in rules
    )
    return labeled.selectExpr(
        "*",
        f"CASE {category_cases} ELSE '{Category.DIRECT_TRANSFER}' END AS category",
        f"CASE {direction_cases} ELSE '{Direction.P2P}' END AS direction",
    )


def tag_anomalies(
    classified: DataFrame, dust_threshold: float = 0.01, outlier_quantile: float = 0.99
) -> DataFrame:
    """Flag transfers with missing, negative, dust or outlier amounts without filtering them out.

    An outlier exceeds its token's exact ``outlier_quantile``. ``category2`` is ``category`` with
    every transfer from or to the zero address reclassified as a mint or burn.
    """
    category2 = (
        F.when(is_zero_address("from_addr"), Category.MINT.value)
        .when(is_zero_address("to_addr"), Category.BURN.value)
        .otherwise(F.col("category"))
    )
    reclassified = classified.withColumn("category2", category2)
    transfers = sized(
        deduplicate_transfers(reclassified, "token", "amount_norm", "category2")
    )
    thresholds = exact_quantile(transfers, ["token"], "amount_norm", outlier_quantile)
    reason = f"""CASE WHEN amount_norm IS NULL THEN 'no_amount'
                      WHEN amount_norm < 0 THEN 'negative'
                      WHEN amount_norm < {float(dust_threshold)}D THEN 'dust'
                      WHEN amount_norm > quantile THEN 'outlier' END"""
    return lookup_join(transfers, thresholds, ["token"]).selectExpr(
        *transfers.columns,
        f"{reason} IS NOT NULL AS is_anomalous",
        f"{reason} AS anomaly_reason",
    )
