"""Compact date partitions fragmented by appends into fewer, clustered files."""

import math
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import Period
from ledgerflow.operators.compact import packed_sort_keys, while_packed
from ledgerflow.sources.warehouse import Table, Warehouse

MAX_FILE_ROWS = 1_000_000
# Range boundaries for large partitions are sampled, so target a size well below the row limit.
_FILL_FACTOR = 0.7


def count_files(table_df: DataFrame) -> DataFrame:
    """Return ``files``, ``rows`` and the ``largest`` file's row count per date of a table scan."""
    return (
        table_df.groupBy("date", "_metadata.file_path")
        .count()
        .groupBy("date")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(count) AS rows"),
            F.expr("max(count) AS largest"),
        )
    )


def recluster(
    warehouse: Warehouse,
    table: Table,
    period: Period | None = None,
    max_rows: int = MAX_FILE_ROWS,
) -> list[date]:
    """Rewrite partitions with too many or oversized files and return their dates.

    If ``period`` is given, only its partitions are considered. The data is unchanged. Each new file
    is sorted by the clustering columns and has at most ``max_rows`` rows. A partition within that
    limit becomes one file; larger ones are range-partitioned on those columns, one task per range.
    """
    if not (table.is_by_day and table.cluster_by):
        raise ValueError(f"{table.name} is not stored by day in a cluster order")
    warehouse.recover(table)
    table_df = warehouse.read_period(table, period) if period else warehouse.read(table)
    max_files_expr = f"IF(rows <= {max_rows}, 1, 2 * ceil(rows / {max_rows}) + 2)"
    to_rewrite = count_files(table_df).where(
        f"files > {max_files_expr} OR largest > {max_rows}"
    )
    row_counts = dict(to_rewrite.select("date", "rows").collect())
    large_partitions = {
        day: count for day, count in row_counts.items() if count > max_rows
    }

    def repartition_for_write(df: DataFrame) -> DataFrame:
        is_large = F.col("date").isin(list(large_partitions))
        single_file_df = df.where(~is_large).repartition("date")
        if not large_partitions:
            return single_file_df
        num_ranges = math.ceil(
            sum(large_partitions.values()) / (_FILL_FACTOR * max_rows)
        )
        sort_keys = [
            "date",
            *packed_sort_keys(table_df, table.cluster_by),
            F.xxhash64(*df.columns),
        ]
        return single_file_df.union(
            df.where(is_large).repartitionByRange(num_ranges, *sort_keys)
        )

    if row_counts:
        repartition_packed = partial(while_packed, shuffle=repartition_for_write)
        layout = replace(table, spread=repartition_packed, max_file_rows=max_rows)
        warehouse.rewrite(layout, lambda df: df, row_counts)
    return sorted(row_counts)
