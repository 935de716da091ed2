"""Built-in block and log queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.chain import blocks, logs
from ledgerflow.functions.words import register_decoders
from ledgerflow.ledger import Ledger
from ledgerflow.sources import tables
from ledgerflow.sources.warehouse import Warehouse


def block_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every block since the start of the study with its UTC timestamp, date and hour."""
    return Warehouse.temporary(spark).store(
        tables.BLOCKS, Ledger(spark, data_dir).blocks
    )


def block_at_or_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each off-chain pool reading to the latest block at or before it."""
    ledger = Ledger(spark, data_dir)
    readings = ledger.pool_readings.select("reading_id", "observed_at")
    return blocks.with_block_at_or_before(readings, "observed_at", ledger.blocks)


def nearest_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each off-chain pool reading to its nearest block and flag matches within 30 seconds."""
    ledger = Ledger(spark, data_dir)
    readings = ledger.pool_readings.select("reading_id", "observed_at")
    return blocks.with_nearest_block(readings, "observed_at", ledger.blocks)


def log_words_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every 256-bit log word losslessly and register the decoders as SQL functions."""
    register_decoders(spark)
    return logs.decode_all_words(Ledger(spark, data_dir).logs)
