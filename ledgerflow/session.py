"""Build a Spark session tuned for these jobs.

Results never depend on these settings; the library runs in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this type has min/max statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Beyond 2,000 partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with ``local_cores``."""
    config = dict(DEFAULT_SETTINGS)
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
        config["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            local_cores
        )
        config["spark.ui.enabled"] = "false"
        config["spark.ui.showConsoleProgress"] = "false"
    config.update(settings or {})
    return SparkSession.builder.appName("ledgerflow").config(map=config).getOrCreate()
