"""Address types, such as exchange or pool, derived from collected labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import is_account
from ledgerflow.operators.frames import require_columns, with_optional_columns
from ledgerflow.operators.lookup import lookup_join_roles
from ledgerflow.operators.ordered import order_within_keys
from ledgerflow.operators.ranking import top_n
from ledgerflow.transfers.identity import ADDRESS_COLUMNS_BY_SIDE, deduplicate_transfers


def _normalize_labels(labels: DataFrame) -> DataFrame:
    """Lowercase addresses, default ``type`` to ``label``, and drop rows with no address or type."""
    require_columns(labels, ("address", "label"), "the label list")
    return (
        with_optional_columns(labels, type="string", updated_at="timestamp")
        .selectExpr(
            "lower(address) AS address", "coalesce(type, label) AS type", "updated_at"
        )
        .where("address IS NOT NULL AND type IS NOT NULL")
    )


def address_types(labels: DataFrame) -> DataFrame:
    """Return the latest ``type`` for each ``address``.

    Labels without a timestamp are treated as oldest. Ties resolve to the type that sorts first.
    """
    newest_first = "updated_at IS NULL, -unix_micros(updated_at)"
    latest_type = F.expr(f"min(struct({newest_first}, type)).type AS type")
    return _normalize_labels(labels).groupBy("address").agg(latest_type)


def label_transfers(transfers: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``from_type`` and ``to_type`` from ``address_types`` without adding or dropping rows."""
    labeled = lookup_join_roles(
        transfers, types, "address", ADDRESS_COLUMNS_BY_SIDE, wide=True
    )
    return labeled.selectExpr(*transfers.columns, "from_type", "to_type")


def build_type_history(labels: DataFrame) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each address's type from timestamped labels."""
    type_updates = (
        _normalize_labels(labels)
        .where("updated_at IS NOT NULL")
        .groupBy("address", "updated_at")
        .agg(F.min("type").alias("address_type"))
    )
    return order_within_keys(type_updates, ["address"], ["updated_at"]).runs(
        "address_type"
    )


def get_top_unlabeled_addresses(
    standardized: DataFrame, types: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top unlabeled addresses by transfer count; labeling them adds most coverage."""
    activity = (
        deduplicate_transfers(standardized, *ADDRESS_COLUMNS_BY_SIDE.values())
        .selectExpr("posexplode(array(from_addr, to_addr)) AS (receives, address)")
        .where(is_account("address"))
        .groupBy("address")
        .agg(F.expr("sum(1 - receives) AS sent"), F.expr("sum(receives) AS received"))
    )
    unlabeled = activity.join(types, "address", "left_anti")
    return top_n(unlabeled, limit, F.expr("sent + received").desc(), "address")
