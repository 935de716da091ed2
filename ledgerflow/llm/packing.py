"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Each bounded-size group is packed with best-fit decreasing, and its nearly full bins are final.
Underfilled bins become single items at the next level and are repacked with those of other groups.
Packing shuffles only the lengths; the full rows are joined to their placements once.
"""

import math
from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import Columns, map_groups, to_numpy
from ledgerflow.llm.storage import store

_MIN_FAN_IN = 8
_NEARLY_FULL_RATIO = 0.995
_PLACEMENT_SCHEMA = "item long, bin long, offset long, group long, residual long"


def pack_best_fit(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin and offset, and each bin's load. Bins are numbered in creation order.
    """
    bins, offsets, bin_loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    for length in lengths.tolist():
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            bin_id = len(bin_loads)
            bin_loads.append(0)
        else:
            candidate_bins = bins_by_free_space[free_spaces[best_fit_index]]
            bin_id = candidate_bins.pop()
            if not candidate_bins:
                del bins_by_free_space[free_spaces.pop(best_fit_index)]
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if (free_space := capacity - bin_loads[bin_id]) not in bins_by_free_space:
            insort(free_spaces, free_space)
        bins_by_free_space.setdefault(free_space, []).append(bin_id)
    return np.array(bins), np.array(offsets), np.array(bin_loads)


def _pack_group(capacity: int, group: pa.Table) -> Columns:
    """Pack one group. A bin's first item supplies its id and, if underfilled, holds ``residual``."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = to_numpy(group["item"])
    lengths = to_numpy(group["length"])
    if lengths[0] > capacity:
        raise ValueError(f"a piece of length {lengths[0]} does not fit into {capacity}")
    bins, offsets, bin_loads = pack_best_fit(lengths, capacity)
    first_item_indices = np.unique(bins, return_index=True)[1]
    is_underfilled = bin_loads < _NEARLY_FULL_RATIO * capacity
    residuals = np.zeros(len(items), np.int64)
    residuals[first_item_indices[is_underfilled]] = bin_loads[is_underfilled]
    return {
        "item": items,
        "bin": items[first_item_indices[bins]],
        "offset": offsets,
        "group": group["group"],
        "residual": residuals,
    }


def _group_by_length(items_df: DataFrame, group_size: int, seed: int) -> DataFrame:
    """Assign items to groups by ascending length to co-locate those that can share a bin.

    Ranks are derived from a length histogram, whose size is bounded by the bin capacity.
    """
    shorter_count = F.sum("count").over(Window.orderBy("length")) - F.col("count")
    histogram_df = (
        items_df.groupBy("length").count().withColumn("shorter", shorter_count)
    )
    rank_expr = f"shorter + pmod(xxhash64(item, {seed}), count)"
    return items_df.join(F.broadcast(histogram_df), "length").selectExpr(
        "item", "length", f"({rank_expr}) DIV {group_size} AS group"
    )


def _places(
    items_df: DataFrame, num_groups: int, capacity: int, group_size: int, level: int = 0
) -> DataFrame:
    """Pack recursively from this level and return each item's final ``bin`` and ``offset``."""
    placements_df = map_groups(
        items_df, ["group"], partial(_pack_group, capacity), _PLACEMENT_SCHEMA
    )
    if num_groups == 1:
        return placements_df.select("item", "bin", "offset")
    placements_df = store(placements_df)
    residuals_df = placements_df.where("residual > 0").selectExpr(
        "bin AS item", "residual AS length"
    )
    smallest_loads = [row.length for row in residuals_df.orderBy("length").take(2)]
    if len(smallest_loads) < 2 or sum(smallest_loads) > capacity:
        return placements_df.select("item", "bin", "offset")
    fan_in = max(group_size, _MIN_FAN_IN)
    regrouped_df = _group_by_length(residuals_df, fan_in, seed=level)
    parent_df = _places(
        regrouped_df,
        math.ceil(residuals_df.count() / fan_in),
        capacity,
        fan_in,
        level + 1,
    )
    return placements_df.join(
        parent_df.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, group_size: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` based on its ``length`` in tokens.

    Sequences are filled contiguously from offset 0 up to ``capacity``. Pieces are never split or
    dropped; an oversized piece raises an error. A null length is treated as 0, and duplicate rows
    are separate pieces. Equal-length pieces are placed in row order, and sequence ids are
    arbitrary. Other columns pass through; existing output columns are overwritten.

    Each task holds about ``group_size`` items. Underfilled bins are repacked at the next level,
    using as many groups as needed, until no two of them fit into one sequence.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = store(
        pieces_df.select(
            F.monotonically_increasing_id().alias("item"),
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.struct("*").alias("piece"),
        )
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_size))
    items_df = indexed_df.selectExpr(
        "item", "length", f"pmod(xxhash64(item), {num_groups}) AS group"
    )
    placements_df = _places(items_df, num_groups, capacity, group_size)
    return indexed_df.join(placements_df.hint("shuffle_hash"), "item").selectExpr(
        "piece.*", "bin AS sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's ``length`` and ``ids``, with its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark the document boundaries needed to build an attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (all, ids) -> concat(all, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
