"""Partition sets into Voronoi regions across the cluster and run an exact join in each region."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import Columns, flatten_lists, map_groups, to_numpy
from ledgerflow.llm.jaccard.metric import TOLERANCE, SetSpace, find_component_roots
from ledgerflow.llm.storage import store
from ledgerflow.operators.lookup import lookup_join

_SLICE_SHINGLES = 500_000


def _with_distance(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the Jaccard ``distance`` and the node's size and copy count to each node-pivot pair."""
    pivots = sets.selectExpr("node AS pivot", "shingles AS pivot_shingles")
    nodes = sets.select("node", "n_shingles", "copies", "shingles")
    return (
        lookup_join(pairs.join(nodes, "node"), pivots, ["pivot"], "inner", like=pairs)
        .withColumn("common", F.size(F.array_intersect("shingles", "pivot_shingles")))
        .withColumn(
            "distance",
            F.expr("1 - common / (n_shingles + size(pivot_shingles) - common)"),
        )
        .select(*pairs.columns, "n_shingles", "copies", "distance")
    )


def _find_candidate_pivots(postings: DataFrame) -> DataFrame:
    """Select pivots in dense areas and pair each node with its candidate pivots.

    Each rare shingle's candidate is the lowest-novelty set containing it, which tends to be central
    among its near duplicates. Each node votes for the most frequent candidate among its shingles.
    Any candidate with a vote becomes a pivot, and ``followers`` holds its vote count.
    """
    candidates = postings.groupBy("shingle").agg(
        F.expr("min_by(node, struct(novelty, node)) AS pivot"), F.count("*").alias("n")
    )
    candidate_counts = store(
        lookup_join(postings, candidates.where("n > 1"), ["shingle"], "inner")
        .groupBy("node", "pivot")
        .count()
    )
    pivots = (
        candidate_counts.groupBy("node")
        .agg(F.expr("max_by(pivot, struct(count, -pivot)) AS pivot"))
        .groupBy("pivot")
        .agg(F.count("*").alias("followers"))
    )
    return lookup_join(candidate_counts.drop("count"), pivots, ["pivot"], "inner")


def assign_voronoi_regions(
    sets: DataFrame, postings: DataFrame, similarity: Fraction
) -> DataFrame:
    """Assign each ``node`` to its nearest ``pivot`` and replicate it to neighbouring regions.

    Similar sets share a rare shingle. If their primary regions differ, that shingle leads the set
    whose pivot has fewer votes to the other region. By the triangle inequality, it is at most the
    join radius farther from that region's pivot than the primary members containing the shingle,
    so it is replicated only within this bound. Every link therefore appears in exactly one region
    where at least one endpoint is a primary member (``at_home``).
    """
    pivot_distances = _with_distance(_find_candidate_pivots(postings), sets)
    primaries = store(
        pivot_distances.groupBy("node", "n_shingles", "copies")
        .agg(F.expr("min(struct(distance, pivot, followers)) AS home"))
        .select("node", "n_shingles", "copies", "home.*")
    )
    region_postings = postings.join(primaries, "node").selectExpr(
        "shingle", "node", "distance", "struct(followers, pivot) AS home"
    )
    extents = region_postings.groupBy("shingle", F.expr("home AS region")).agg(
        F.max("distance").alias("extent")
    )
    boundary_pairs = store(
        lookup_join(region_postings, extents, ["shingle"], "inner", like=postings)
        .where("region > home")
        .groupBy("node", "region.pivot")
        .agg(F.max("extent").alias("extent"))
    )
    distance_bound = F.col("extent") + (float(1 - similarity) + TOLERANCE)
    replicas = _with_distance(boundary_pairs, sets).where(
        F.col("distance") <= distance_bound
    )
    columns = ["pivot", "node", "distance", "n_shingles", "copies"]
    return store(
        primaries.selectExpr(*columns, "true AS at_home").union(
            replicas.selectExpr(*columns, "false")
        )
    )


def _join_tile(similarity: Fraction, tile: pa.Table) -> Columns:
    """Join a tile's two slices, returning each node's local root and copy-weighted link count."""
    shingles, offsets = flatten_lists(tile["shingles"])
    nodes, is_primary, slice_ids = (
        to_numpy(tile[name]) for name in ("node", "at_home", "slice")
    )
    adjacency = SetSpace(to_numpy(shingles), offsets, similarity).links()
    count_mask = adjacency & np.logical_or.outer(is_primary, is_primary)
    if tile["low"][0] != tile["high"][0]:
        count_mask &= np.not_equal.outer(slice_ids, slice_ids)
    link_counts = count_mask @ to_numpy(tile["copies"])
    return {
        "node": nodes,
        "reaches": nodes[find_component_roots(adjacency)],
        "links": link_counts,
    }


def join_regions(
    regions: DataFrame,
    sets: DataFrame,
    similarity: Fraction,
    count_links: bool,
    slice_sets: int,
) -> DataFrame:
    """Return ``node`` to ``reaches`` edges, with partial ``links`` counts to be summed per node.

    The triangle inequality resolves a region's core without comparisons. Sets within the join
    radius of the pivot are connected through it and form the core. When counting links, the core
    shrinks to half the radius, where all sets are linked pairwise. A large cluster of near
    duplicates therefore takes linear work. The core and the remaining sets (the rim) are each split
    into slices, and each tile, a rim slice paired with a second slice, is joined in its own task.
    """
    core_radius = float(1 - similarity) / (2 if count_links else 1) - TOLERANCE
    regions = regions.withColumn("in_core", F.col("distance") <= core_radius)
    load_sql = f"greatest(1 / {slice_sets}, n_shingles / {_SLICE_SHINGLES})"
    region_stats = regions.groupBy("pivot").agg(
        F.expr(f"ceil(sum(if(in_core, 0, {load_sql}))) AS rim_slices"),
        F.expr(f"ceil(sum(if(in_core, {load_sql}, 0))) AS core_slices"),
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
        F.expr("sum(if(in_core AND at_home, copies, 0)) AS resident_core_copies"),
    )
    regions = lookup_join(regions, region_stats, ["pivot"], "inner")
    core_edges = regions.where("in_core").selectExpr(
        "node",
        "pivot AS reaches",
        "if(at_home, core_copies - copies, resident_core_copies) AS links",
    )
    slice_id_sql = "if(in_core, rim_slices, 0) + pmod(xxhash64(node), if(in_core, core_slices, rim_slices))"
    tiles = (
        regions.where("rim_slices > 0")
        .withColumn("slice", F.expr(slice_id_sql))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, rim_slices + if(in_core, 0, core_slices) - 1))"
            ),
        )
        .selectExpr(
            "pivot",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
            "slice",
            "node",
            "at_home",
            "copies",
        )
        .join(sets.select("node", "shingles"), "node")
    )
    schema = "node long, reaches long, links long"
    rim_edges = map_groups(
        tiles, ["pivot", "low", "high"], partial(_join_tile, similarity), schema
    )
    return store(core_edges.unionByName(rim_edges))
