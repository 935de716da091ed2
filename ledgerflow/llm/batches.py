"""Apply NumPy functions to a DataFrame in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.arrays import bounded_slices, lengths_to_offsets
from ledgerflow.llm.storage import store_file

# Keep text batches small enough that the derived arrays fit in the CPU cache.
BATCH_BYTES = 2**19
# Lower than Spark's 64 MB default because each task holds several times this much off-heap.
ARROW_BATCH_BYTES = 2**23
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(store_file(spark, buffer.getvalue(), ".zip"))
    _shipped_app_ids.add(sc.applicationId)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Convert a string column to UTF-8 bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(column: pa.Array) -> list[str]:
    """Convert a column to Python strings, replacing invalid UTF-8 and treating nulls as empty."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(column)]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its values and row offsets, treating null lists as empty."""
    lengths = to_numpy(pc.list_value_length(column).fill_null(0))
    return pc.list_flatten(column), lengths_to_offsets(lengths)


def slices(
    batch: pa.RecordBatch, sized_by: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``sized_by``; an oversized row gets its own."""
    sizes = to_numpy(pc.binary_length(batch[sized_by]).fill_null(0))
    return (batch[row_slice] for row_slice in bounded_slices(sizes, max_bytes))


def _prepare_arrow_execution(df: DataFrame, schema: str) -> pa.Schema:
    """Ship the library, set the Arrow batch size limit if unset, and return the Arrow schema."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to each size-limited batch of ``df``, as split by ``slices``."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch, sized_by, max_bytes):
                yield pa.RecordBatch.from_pydict(function(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller is responsible for limiting group size."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing existing columns with the same names.

    ``function`` receives batches of ``input_columns`` and must return one row per input row.
    Batches are limited by the byte size of the first column. Only the input columns leave the JVM.
    """
    arrow_schema = _prepare_arrow_execution(df, schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute(*columns: pa.Array) -> pa.Array:
        chunks = slices(
            pa.record_batch(list(columns), list(input_columns)),
            input_columns[0],
            BATCH_BYTES,
        )
        results = [
            pa.RecordBatch.from_pydict(function(chunk), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    computed = compute(*input_columns)
    return df.withColumns({name: computed[name] for name in arrow_schema.names})
