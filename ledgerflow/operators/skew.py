"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.sizing import sized
from ledgerflow.sources.scratch import materialize

HOT_KEY_SETTING = "spark.ledgerflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
SAMPLE_FLAG_COLUMN = "_sampled"
ROW_HASH = "_row_hash"

# Caps the broadcast list of hot keys. Any key left off the list has less than 1 / MAX_HOT_KEYS
# of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
_MAX_SALT_BUCKETS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_ROW_KEY = ("tx_hash", "log_index")


def _get_sampling_params(df: DataFrame) -> tuple[int, float]:
    """Return the hot key threshold in sampled rows, and the corresponding sampling fraction."""
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    return sample_threshold, sample_threshold / hot_key_threshold


def sample_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a reusable sample so ``find_hot_keys`` can check several keys in one scan of ``df``."""
    sample = df.select(*columns).sample(fraction=_get_sampling_params(df)[1], seed=0)
    return sized(sample.withColumn(SAMPLE_FLAG_COLUMN, F.lit(True)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with more than ``spark.ledgerflow.hotKeyRows`` rows, or None if there are none.

    The ``_ways`` column holds each key's number of salt buckets. Counts are estimated from a
    sample (``df`` may already be one); they affect only the plan, never the result.
    """
    sample_threshold, fraction = _get_sampling_params(df)
    sample = (
        df
        if SAMPLE_FLAG_COLUMN in df.columns
        else df.select(*keys).sample(fraction=fraction, seed=0)
    )
    hot_keys = materialize(
        sample.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(f"_rows > {sample_threshold}")
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"int(least(ceil(_rows / {sample_threshold}), {_MAX_SALT_BUCKETS})) AS _ways",
        )
    )
    return None if hot_keys.isEmpty() else hot_keys


def with_row_hash(facts: DataFrame) -> DataFrame:
    """Add ``ROW_HASH``, a value for salting that varies across rows and is stable on task retries.

    The partition ID blocks predicate pushdown, so transfers and logs hash their key instead. When
    file metadata is still available, the position in the file also distinguishes duplicates.
    """
    if ROW_HASH in facts.columns:
        return facts
    if not set(_ROW_KEY) <= set(facts.columns):
        return facts.withColumn(ROW_HASH, F.spark_partition_id())
    try:
        metadata = facts.metadataColumn("_metadata")
        metadata_fields = facts.select(metadata).schema[0].dataType.names
    except AnalysisException:
        metadata_fields = []
    position_columns = (
        metadata[field]
        for field in ("file_size", "row_index")
        if field in metadata_fields
    )
    return facts.withColumn(ROW_HASH, F.xxhash64(*_ROW_KEY, *position_columns))


def _with_salt(
    df: DataFrame, on: Sequence[str], hot: DataFrame, salt: Column
) -> DataFrame:
    hot_keys = hot.toDF(*(f"_hot_{key}" for key in on), "_ways").alias(
        "at_most_max_hot_keys"
    )
    is_hot = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in on))
    return df.join(F.broadcast(hot_keys), is_hot, "left").select(
        *df.columns, salt.alias("_salt")
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    hot: DataFrame | None,
    unique: bool = False,
) -> DataFrame:
    """Shuffle-join with salting to spread the fact rows of the ``hot`` keys over several tasks.

    Only the dimension rows of those keys are replicated.

    ``unique`` tells the optimizer that the dimension has one row per key. This needs no extra
    shuffle and lets Spark eliminate a left join from any plan that doesn't use the joined columns.
    """
    join_keys = list(on)
    if hot is not None:
        num_buckets = F.expr("coalesce(_ways, 1)")
        salted = _with_salt(
            with_row_hash(facts), on, hot, F.pmod(ROW_HASH, num_buckets).cast("int")
        )
        facts = salted.select(*facts.columns, "_salt")
        dimension = _with_salt(
            dimension, on, hot, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        join_keys.append("_salt")
    if unique:
        dimension = dimension.dropDuplicates(join_keys)
    joined = facts.join(dimension.alias("dimension"), join_keys, how)
    return joined if hot is None else joined.drop("_salt")
