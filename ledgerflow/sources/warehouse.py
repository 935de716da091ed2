"""File-based tables, written so that retried or interrupted jobs never duplicate or lose rows.

Each table alternates between two folders. A full overwrite goes to the inactive folder, and all
tables in a load are committed atomically when the load's empty marker file is created. The old rows
stay readable until the commit, and a failed load needs no cleanup.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from threading import Lock
from typing import Literal, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.times import Period
from ledgerflow.operators.actions import run_concurrently
from ledgerflow.operators.compact import packed_sort_keys, while_packed
from ledgerflow.operators.frames import create_literal_df, require_columns
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.sizing import is_small
from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.formats import READ_OPTIONS, WRITE_OPTIONS, parquet_options
from ledgerflow.sources.scratch import materialize, scratch_path
from ledgerflow.sources.transfer_files import content_hash

PartitionMode = Literal["large", "small", "as_read"]

_MARKER_FILE = "_ledgerflow_warehouse"
_FOLDER_SUFFIXES = ("", ".alt")
# A single-table load needs no commit marker, as writing the table's _load file is its last step.
_SINGLE_TABLE = "alone"
_claim_lock = Lock()


@dataclass(frozen=True)
class Table:
    """The name, schema and physical layout of a stored table.

    ``derived`` computes partition columns from the input columns.
    ``partitions`` describes what a partition holds: any number of rows (``large``), a bounded
    summary written as one file (``small``), or the rows of one input file, which are already
    co-located (``as_read``). ``spread`` overrides how rows are repartitioned across write tasks.
    ``max_file_rows`` limits the rows per file; 0 means no limit.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partitions: PartitionMode = "large"
    derived: Mapping[str, Callable[[], Column]] = field(
        default_factory=dict, compare=False
    )
    spread: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    max_file_rows: int = 0

    @property
    def is_by_day(self) -> bool:
        """Whether the table is partitioned by UTC date."""
        return self.partition_by == ("date",)

    def already_arranged(self) -> Self:
        """Return a copy that skips the shuffle on write, for rows already in the table's layout."""
        return replace(self, spread=lambda df: df)

    def with_derived(self, rows: DataFrame) -> DataFrame:
        """Add this table's derived columns to ``rows``."""
        return rows.withColumns(
            {name: derive() for name, derive in self.derived.items()}
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Add derived columns, then select and cast columns to match this table's schema."""
        schema = StructType.fromDDL(self.schema)
        rows = self.with_derived(rows)
        require_columns(rows, schema.names, f"the rows for {self.name}")
        return rows.to(schema)


def get_affected_partitions(table: Table, rows: DataFrame) -> list:
    """Return the sorted, distinct partition values (e.g. dates) that ``rows`` would be stored in."""
    return sorted(
        value for (value,) in rows.select(*table.partition_by).distinct().collect()
    )


@dataclass(frozen=True)
class Warehouse:
    """Tables stored in subfolders of ``root``, as Parquet or as CSV with a header.

    The first write marks a new or empty ``root`` as a warehouse. Any other folder is rejected, so
    replacing a table can never overwrite files that this library did not write.
    """

    spark: SparkSession
    root: str
    file_format: Literal["parquet", "csv"] = "parquet"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, scratch_path(spark))

    def apart(self, name: str) -> Self:
        """Return a nested warehouse that isolates partial outputs from the full ones."""
        self._claim_root()
        return replace(self, root=f"{self.root}/apart/{name}")

    def path(self, table: Table) -> str:
        """Return the path of the table's active folder."""
        return self._folder(table, self._generation(table))

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        self._claim_root()
        return f"{self.root}/checkpoints/{stream_name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return Location(self.spark, self.path(table)).exists()

    def is_complete(self, table: Table) -> bool:
        """Return whether the table was fully replaced or its last ``changing`` block completed."""
        return self._state(self.path(table)).read_text() == "complete"

    @contextmanager
    def changing(self, *tables: Table) -> Iterator[None]:
        """Mark tables as incomplete while a multi-step job updates them in place."""
        self._claim_root()
        for table in tables:
            self._state(self.path(table)).write_text("changing")
        yield
        for table in tables:
            self._state(self.path(table)).write_text("complete")

    def stored_bytes(self, table: Table) -> int:
        """Return the total size of the table's files in bytes."""
        return (
            Location(self.spark, self.path(table)).size() if self.exists(table) else 0
        )

    def read(self, table: Table) -> DataFrame:
        """Read the full table, raising ``FileNotFoundError`` if it does not exist."""
        folder = self._existing_folder(table)
        return self._load(table, folder, [folder])

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the full table with the columns found in its files instead of the declared ones."""
        declared_df = self.read_or_empty(table)
        if not declared_df.inputFiles():
            return declared_df
        options = {**READ_OPTIONS[self.file_format], "mergeSchema": True}
        inferred_df = self.spark.read.load(
            self.path(table), self.file_format, **options
        )
        types = {
            name: dtype
            for name, dtype in declared_df.dtypes
            if name in inferred_df.columns
        }
        return inferred_df.withColumns(
            {name: inferred_df[name].try_cast(dtype) for name, dtype in types.items()}
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist."""
        if not self.exists(table):
            return create_literal_df(self.spark, [], table.schema)
        return self.read(table)

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read a date range from a date-partitioned table. The range is required."""
        if period is None:
            raise ValueError(f"reading {table.name} requires a date range")
        self._existing_folder(table)
        return self.read_partitions(table, self.stored_days(table, period))

    def partitions(self, table: Table) -> list[str]:
        """List the values of the existing partition folders as strings."""
        (column,) = table.partition_by
        names = Location(self.spark, self.path(table)).children()
        return sorted(
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        )

    def stored_days(self, table: Table, period: Period) -> list[date]:
        """List the table's existing date partitions within ``period``."""
        start = period.start.isoformat()
        end = period.end.isoformat()
        return [
            date.fromisoformat(day)
            for day in self.partitions(table)
            if start <= day <= end
        ]

    def read_partitions(self, table: Table, values: Iterable[object]) -> DataFrame:
        """Read the given partitions (e.g. dates) without listing the files in other partitions."""
        if folders := self._partition_folders(table, values):
            return self._load(table, self.path(table), folders)
        return create_literal_df(self.spark, [], table.schema)

    @contextmanager
    def replacing(self) -> Iterator["Load"]:
        """Atomically replace all tables written to the yielded load, or none if the block fails."""
        self._claim_root()
        load = Load(self, uuid4().hex)
        yield load
        self._load_marker(load.name).write_text("")

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be read from the table itself."""
        Load(self, _SINGLE_TABLE).write(table, rows)

    def replace_all(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Replace multiple tables atomically."""
        with self.replacing() as load:
            load.write_all(outputs)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table and read it back with the same columns as ``rows``."""
        self.replace(table, rows)
        return self.read(table).select(rows.columns)

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.recover(table)
        self._overwrite_partitions(table, rows)

    def empty_partitions(self, table: Table, values: Iterable[object]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        self.recover(table)
        if folders := self._partition_folders(table, values):
            self._claim_root()
            empty_df = create_literal_df(self.spark, [], table.schema).drop(
                *table.partition_by
            )
            for folder in folders:
                options = WRITE_OPTIONS[self.file_format]
                empty_df.write.save(folder, self.file_format, "overwrite", **options)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        self.recover(table)
        self._writer(table, rows).save(self.path(table), mode="append")

    def append_missing(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        scan_filter: Column | None = None,
    ) -> list:
        """Append the rows with new keys, and return the partition values of all input ``rows``.

        Keys must be unique and always map to the same partition, as only the affected partitions
        are checked. ``scan_filter`` further restricts which existing rows are checked.
        """
        self.recover(table)
        rows = materialize(table.conform(rows))
        affected_partitions = get_affected_partitions(table, rows)
        existing = self.read_partitions(table, affected_partitions)
        if existing.inputFiles():
            existing_keys = (
                existing if scan_filter is None else existing.where(scan_filter)
            ).select(*key)
            matched_keys = lookup_join(existing_keys, rows, key, "left_semi")
            rows = lookup_join(rows, matched_keys, key, "left_anti")
        self.append(table, rows)
        return affected_partitions

    def upsert(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows, replacing existing rows with the same key (null-safe comparison).

        Only the affected partitions are rewritten.
        """
        rows = materialize(table.conform(rows))

        def merge_rows(existing: DataFrame) -> DataFrame:
            join_condition = [existing[name].eqNullSafe(rows[name]) for name in key]
            return existing.join(rows, join_condition, "left_anti").unionByName(rows)

        self.rewrite(
            table,
            merge_rows,
            get_affected_partitions(table, rows) if table.partition_by else None,
        )

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[object] | None = None,
    ) -> None:
        """Apply ``transform`` to the table, or to the given partitions, and write the result back.

        New partitions are staged outside the table first, so an interruption never loses data.
        """
        self.recover(table)
        if partitions is None:
            self.replace(table, transform(self.read_or_empty(table)))
            return
        self._claim_root()
        updated = table.conform(transform(self.read_partitions(table, partitions)))
        updated.write.options(**parquet_options()).parquet(
            self._staging(table), mode="overwrite"
        )
        self._state(self._staging(table)).write_text(
            f"ready for {self._generation(table)}"
        )
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Copy rows staged by ``rewrite`` into the table, unless already copied or stale."""
        state_file = self._state(self._staging(table))
        state = state_file.read_text()
        if state and state == f"ready for {self._generation(table)}":
            staged = self.spark.read.schema(table.schema).parquet(self._staging(table))
            self._overwrite_partitions(table, staged)
            state_file.write_text("copied")

    def _claim_root(self) -> None:
        with _claim_lock:
            entries = Location(self.spark, self.root).children()
            if not entries:
                Location(self.spark, f"{self.root}/{_MARKER_FILE}").write_text("")
            elif _MARKER_FILE not in entries:
                raise FileExistsError(f"{self.root} is neither empty nor a warehouse")

    def _staging(self, table: Table) -> str:
        return f"{self.root}/staged/{table.name}"

    def _state(self, folder: str) -> Location:
        return Location(self.spark, f"{folder}/_state")

    def _load_marker(self, load_id: str) -> Location:
        return Location(self.spark, f"{self.root}/loads/{load_id}")

    def _folder(self, table: Table, generation: int) -> str:
        return f"{self.root}/{table.name}{_FOLDER_SUFFIXES[generation % 2]}"

    def _generation(self, table: Table) -> int:
        """Return the latest committed generation: the number of times the table was replaced."""
        generations = [0]
        for folder in (self._folder(table, 0), self._folder(table, 1)):
            if load_metadata := Location(self.spark, f"{folder}/_load").read_text():
                generation, load_id = load_metadata.split()
                if load_id == _SINGLE_TABLE or self._load_marker(load_id).exists():
                    generations.append(int(generation))
        return max(generations)

    def _existing_folder(self, table: Table) -> str:
        folder = self.path(table)
        if not Location(self.spark, folder).exists():
            raise FileNotFoundError(f"there is no table {table.name} in {self.root}")
        return folder

    def _partition_folders(self, table: Table, values: Iterable[object]) -> list[str]:
        existing_values = sorted(
            set(map(str, values)).intersection(self.partitions(table))
        )
        prefix = f"{self.path(table)}/{table.partition_by[0]}="
        return [prefix + value for value in existing_values]

    def _load(self, table: Table, base_path: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromDDL(table.schema)
        options = {**READ_OPTIONS[self.file_format], "basePath": base_path}
        rows = self.spark.read.load(folders, self.file_format, schema, **options)
        # Restore the declared column order, as Spark moves partition columns to the end.
        return rows if rows.columns == schema.names else rows.selectExpr(*schema.names)

    def _overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        writer = self._writer(table, rows).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(table), mode="overwrite")

    def _writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        self._claim_root()
        options = {
            **WRITE_OPTIONS[self.file_format],
            "maxRecordsPerFile": table.max_file_rows,
        }
        writer = self._arrange(table, table.conform(rows)).write.format(
            self.file_format
        )
        return writer.options(**options).partitionBy(*table.partition_by)

    def _arrange(self, table: Table, rows: DataFrame) -> DataFrame:
        sort_columns = [*table.partition_by, *table.cluster_by]
        if not sort_columns or table.partitions == "as_read":
            return rows
        if table.spread:
            repartitioned = table.spread(rows)
        elif table.partition_by and (table.partitions == "small" or is_small(rows)):
            num_partitions = self.spark.sparkContext.defaultParallelism
            repartitioned = rows.repartition(num_partitions, *table.partition_by)
        else:
            # Salt with the partition ID so Spark can split skewed groups with identical sort keys.
            range_keys = [*packed_sort_keys(rows, sort_columns), F.spark_partition_id()]
            repartitioned = while_packed(
                rows, lambda packed: packed.repartitionByRange(*range_keys)
            )
        return repartitioned.sortWithinPartitions(*sort_columns)


@dataclass(frozen=True)
class Load:
    """A set of table overwrites committed atomically. Create one with ``Warehouse.replacing``."""

    warehouse: Warehouse
    name: str

    def write(self, table: Table, rows: DataFrame) -> None:
        """Write the table's next generation, visible only to this load until it is committed."""
        warehouse = self.warehouse
        generation = warehouse._generation(table) + 1
        folder = warehouse._folder(table, generation)
        writer = warehouse._writer(table, rows).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(folder, mode="overwrite")
        warehouse._state(folder).write_text("complete")
        Location(warehouse.spark, f"{folder}/_load").write_text(
            f"{generation} {self.name}"
        )

    def write_all(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.warehouse.spark,
            (partial(self.write, *output) for output in outputs.items()),
        )

    def write_like(
        self, table: Table, rows: DataFrame, wide_table: Table, source_df: DataFrame
    ) -> None:
        """Write ``table`` by copying columns from ``wide_table``, which avoids a shuffle.

        ``wide_table`` must have the same layout and already be written from ``source_df``. Unless
        ``rows`` is a projection of ``source_df``, the copy is checksummed during the write. If it
        does not match ``rows``, it is overwritten with ``rows`` before the load is committed.
        """
        common_columns = [name for name in rows.columns if name in source_df.columns]
        is_projection = rows.sameSemantics(source_df.select(common_columns))
        rows, projected = table.conform(rows), table.conform(self.read(wide_table))
        if is_projection:
            self.write(table.already_arranged(), projected)
            return
        checksum = content_hash(rows.columns).alias("digest")
        observation = Observation()
        (expected_checksum,) = rows.agg(checksum).first()
        self.write(table.already_arranged(), projected.observe(observation, checksum))
        if observation.get["digest"] != expected_checksum:
            self.write(table, rows)

    def read(self, table: Table) -> DataFrame:
        """Read the uncommitted rows that this load has written for the table."""
        folder = self.warehouse._folder(table, self.warehouse._generation(table) + 1)
        return self.warehouse._load(table, folder, [folder])
