"""Extract ledger addresses from the free text of downloaded sanctions lists.

The input has one row per CSV line: ``list_name``, ``collected_at`` and ``line_text``. Addresses
contain no commas or quotes, so scanning whole lines is equivalent to scanning individual fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import find_addresses
from ledgerflow.operators.folds import SUM
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ordered import order_within_keys

SANCTIONS_SOURCE = "OFAC"


def _extract_listed_addresses(lines: DataFrame) -> DataFrame:
    matches = lines.select(
        "list_name", "collected_at", F.explode(find_addresses("line_text"))
    )
    return matches.selectExpr("list_name", "collected_at", "lower(col) AS address")


def sanctioned_addresses(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return one row per address ever listed, with its first-seen and last-seen timestamps.

    ``known`` is a previous result to merge the lines into. Merge order does not affect the result.
    """
    observations = _extract_listed_addresses(lines).selectExpr(
        "address", "collected_at AS first_seen_ts", "collected_at AS last_seen_ts"
    )
    downloads = lines.select("collected_at")
    if known is not None:
        observations = observations.unionByName(known.select(observations.columns))
        downloads = downloads.unionByName(known.select(downloads.columns))
    return (
        observations.groupBy("address")
        .agg(
            F.lit(SANCTIONS_SOURCE).alias("source"),
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("last_seen_ts").alias("last_seen_ts"),
            F.lit(None).cast("string").alias("program"),
        )
        .withColumn("collected_at", downloads.agg(F.max("collected_at")).scalar())
    )


def build_listing_intervals(lines: DataFrame) -> DataFrame:
    """Build effective intervals per list and address from runs of consecutive downloads."""
    download_key = ["list_name", "collected_at"]
    downloads = (
        order_within_keys(
            lines.select(*download_key).distinct(), ["list_name"], ["collected_at"]
        )
        .running(SUM, download_no="1")
        .following(next_download="collected_at")
    )
    observations = lookup_join(
        _extract_listed_addresses(lines).distinct(),
        downloads.rows,
        download_key,
        "inner",
    )
    return (
        order_within_keys(observations, ["list_name", "address"], ["download_no"])
        .running(SUM, sighting_no="1")
        .rows.groupBy(
            "list_name", "address", F.expr("download_no - sighting_no AS missed_so_far")
        )
        .agg(
            F.min("collected_at").alias("effective_from"),
            F.max_by("next_download", "download_no").alias("effective_to"),
            F.count("*").alias("downloads"),
        )
        .drop("missed_so_far")
    )
