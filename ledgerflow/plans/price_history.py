"""Rebuild price history from each proxy's active aggregator over time, and revalue the swaps."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import money_sum
from ledgerflow.ledger import Ledger
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.oracles.prices import decode_answers
from ledgerflow.oracles.proxies import build_price_history
from ledgerflow.plans.run_log import RunLog
from ledgerflow.pools.swaps import value_swaps
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse


def _select_aggregator_logs(logs: DataFrame, timeline: DataFrame) -> DataFrame:
    aggregators = timeline.select("aggregator").distinct()
    keyed_logs = logs.withColumn("aggregator", F.lower("address"))
    aggregator_logs = lookup_join(keyed_logs, aggregators, ["aggregator"], "left_semi")
    return aggregator_logs.dropDuplicates(["transaction_hash", "log_index"])


def rebuild_price_history(ledger: Ledger, warehouse: Warehouse) -> dict[str, int]:
    """Atomically replace the proxy timeline, aggregator logs, price history and valued swaps.

    Each layer reads the stored output of the previous one. Returns the number of prices per feed
    and logs a warning for any feed with no prices.
    """
    with RunLog(warehouse, "price history") as log:
        with warehouse.replacing() as load:
            load.write(tables.PROXY_TIMELINE, ledger.proxy_timeline())
            timeline = load.read(tables.PROXY_TIMELINE)
            load.write(
                tables.AGGREGATOR_LOGS, _select_aggregator_logs(ledger.logs, timeline)
            )
            answers = decode_answers(
                load.read(tables.AGGREGATOR_LOGS), ledger.event_topics
            )
            load.write(
                tables.PRICE_HISTORY,
                build_price_history(answers, timeline, ledger.feeds),
            )
            prices = load.read(tables.PRICE_HISTORY)
            valued_swaps = value_swaps(
                ledger.swaps, ledger.whitelist, ledger.tokens, prices
            )
            load.write(tables.VALUED_SWAPS, valued_swaps)

        per_feed = ledger.feeds.join(prices.groupBy("symbol").count(), "symbol", "left")
        counts = dict(
            sorted(per_feed.selectExpr("symbol", "coalesce(count, 0)").collect())
        )
        for symbol, count in counts.items():
            log.note(
                f"the feed {symbol} has {count} prices",
                logging.INFO if count else logging.WARNING,
            )
    return counts


def compare_valuations(rebuilt: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return daily USD volume per pool for ``rebuilt`` and count changes from ``baseline``."""
    baseline_values = baseline.selectExpr(
        "tx_hash", "log_index", "notional_usd AS before"
    )
    return (
        rebuilt.join(baseline_values, ["tx_hash", "log_index"], "left")
        .groupBy("pool", "date")
        .agg(
            F.expr("count(*) AS swaps"),
            F.expr("count(notional_usd) AS valued_swaps"),
            money_sum("notional_usd").alias("volume_usd"),
            F.expr(
                "count_if(before IS NULL AND notional_usd IS NOT NULL) AS recovered_swaps"
            ),
            F.expr(
                "count_if(before IS NOT NULL AND notional_usd IS NULL) AS lost_swaps"
            ),
            F.expr("count_if(before != notional_usd) AS changed_swaps"),
        )
    )
