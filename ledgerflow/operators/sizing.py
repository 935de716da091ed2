"""Size checks for choosing between a small-data plan and one that scales to any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.scratch import materialize

CONFIG_TABLE_BYTES = 8 * 2**20
LOOKUP_MEMORY_SETTING = "spark.ledgerflow.lookupMemoryBytes"

# Building and broadcasting a hash table keeps about two copies of its rows in memory.
_HEAP_FRACTION = 1 / 6
# Hash table overhead beyond string data: headers and slots per row, offset and padding per field.
_ROW_BYTES, _FIELD_BYTES = 80, 16


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df`` without running a Spark job.

    A source of unknown size is treated as very large.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(df: DataFrame) -> bool:
    """Whether all that ``df`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    Such data can be copied to every executor, and even its largest group fits in one task.
    """
    return estimate_source_bytes(df) <= _broadcast_threshold(df)


def _lookup_memory_bytes(spark: SparkSession) -> int:
    """Return the memory budget in bytes for one hash table in each JVM of the application."""
    if configured_bytes := spark.conf.get(LOOKUP_MEMORY_SETTING, None):
        return int(configured_bytes)
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not context.isLocal():
        heap_bytes = min(
            heap_bytes, conf.getSizeAsMb("spark.executor.memory", "1g") * 2**20
        )
    max_result_bytes = (
        conf.getSizeAsBytes("spark.driver.maxResultSize", "1g") or heap_bytes
    )
    return min(int(heap_bytes * _HEAP_FRACTION), max_result_bytes)


def fits_in_memory(dimension: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether every executor can hold a ``sized`` dimension as a hash table on ``keys``.

    If the stored size is inconclusive, the rows are measured, since files may have any compression
    ratio. Returns False when broadcast joins are disabled for the session.
    """
    if is_small(dimension):
        return True
    budget_bytes = _lookup_memory_bytes(dimension.sparkSession)
    if (
        _broadcast_threshold(dimension) <= 0
        or estimate_source_bytes(dimension) > budget_bytes
    ):
        return False
    dtypes = dict(dimension.dtypes)
    fields = [*keys, *dimension.columns]
    variable_length_fields = (
        name
        for name in fields
        if dtypes[name] in ("string", "binary") or "<" in dtypes[name]
    )
    lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_length_fields
    )
    row_bytes = sum(
        lengths, F.lit(_ROW_BYTES + _FIELD_BYTES * len(fields)).cast("bigint")
    )
    return dimension.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= budget_bytes


def _is_simple_projection(df: DataFrame) -> bool:
    """Check whether ``df`` only selects and renames columns of one stored table."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        columns = plan.projectList()
        for column in map(columns.apply, range(columns.size())):
            source = column.child() if column.nodeName() == "Alias" else column
            if source.nodeName() != "AttributeReference":
                return False
        plan = plan.child()
    return plan.children().isEmpty()


def sized(df: DataFrame) -> DataFrame:
    """Return ``df`` in a form that is cheap to reread and whose size ``is_small`` can estimate.

    Small DataFrames and simple projections are returned unchanged; anything else is materialized.
    """
    return df if is_small(df) or _is_simple_projection(df) else materialize(df)


def broadcast_config(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a configuration table unless it exceeds ``CONFIG_TABLE_BYTES``.

    The alias hides the table's file metadata, so the fact table's metadata stays unambiguous.
    """
    if estimate_source_bytes(df) > CONFIG_TABLE_BYTES:
        return df
    return F.broadcast(df.select("*").alias("config"))
