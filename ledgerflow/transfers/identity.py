"""Transfer key and address columns, with deduplication and stablecoin filtering helpers."""

from pyspark.sql import DataFrame

from ledgerflow.operators.sizing import broadcast_config

TRANSFER_KEY = ("tx_hash", "log_index")
ADDRESS_COLUMNS_BY_SIDE = {"from": "from_addr", "to": "to_addr"}


def deduplicate_transfers(transfers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``TRANSFER_KEY``, returning the key and the given columns.

    Duplicates are combined map-side, and columns unused downstream are pruned before the shuffle.
    """
    return transfers.selectExpr(*TRANSFER_KEY, *columns).dropDuplicates(
        list(TRANSFER_KEY)
    )


def get_stable_tokens(tokens: DataFrame) -> DataFrame:
    """Return the ``token`` symbol and ``feed_symbol`` of each configured token pegged to 1."""
    return tokens.where("is_stable").selectExpr("symbol AS token", "feed_symbol")


def filter_stable_transfers(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the rows whose ``token`` is a stablecoin."""
    return transfers.join(
        broadcast_config(get_stable_tokens(tokens)), "token", "left_semi"
    )
