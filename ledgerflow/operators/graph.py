"""Iterative graph algorithms over an edge list with the columns ``src`` and ``dst``.

Nodes with high out-degree are salted, and messages to nodes with high in-degree are combined
map-side before the shuffle. Lineage is truncated by materializing to shared storage.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.lookup import lookup_join, lookup_join_roles
from ledgerflow.operators.sizing import is_small
from ledgerflow.operators.skew import find_hot_keys, salted_join
from ledgerflow.sources.scratch import materialize

# Iterations that run as one job, sharing one shuffle of the edges, before materializing results.
ITERATIONS_PER_JOB = 5


class Edges:
    """A materialized edge list whose size and hot keys are computed once for repeated joins."""

    def __init__(self, edges: DataFrame) -> None:
        # Filter explicitly so Spark does not infer this filter for only some uses of the edges,
        # which would make their shuffles differ and prevent exchange reuse.
        self.rows = materialize(edges).where("src IS NOT NULL AND dst IS NOT NULL")
        self._small = is_small(self.rows)
        self._hubs = None if self._small else find_hot_keys(self.rows, ["src"])

    def leaving(self, states: DataFrame) -> DataFrame:
        """Join each ``node`` in ``states`` to its outgoing edges."""
        senders = states.withColumnRenamed("node", "src")
        if self._small:
            return senders.join(F.broadcast(self.rows), "src")
        return salted_join(self.rows, senders, ["src"], "inner", self._hubs)

    def spread(self, values: DataFrame) -> DataFrame:
        """For each ``node``, sum its in-neighbors' ``value`` multiplied by the edge ``weight``."""
        return (
            self.leaving(values)
            .groupBy(F.expr("dst AS node"))
            .agg(F.expr("sum(value * weight) AS value"))
        )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the ``in_degree`` and ``out_degree`` of each ``node``."""
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (is_target, node)")
    return endpoints.groupBy("node").agg(
        F.expr("sum(is_target) AS in_degree"),
        F.expr("sum(1 - is_target) AS out_degree"),
    )


def _walk_weights(masses: list[float]) -> list[float]:
    """Compute each walk length's weight in the final iteration from the total mass per length.

    Each iteration extends every walk by one edge. Rank lost to damping or dangling nodes restarts
    as walks of length 0, so the ranks still sum to 1.
    """
    weights: list[float] = []
    for _ in masses:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, masses[1:])
        )
        weights.insert(0, (1 - propagated_mass) / masses[0] if masses[0] else 0.0)
    return weights


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute each node's degrees and ``rank`` after exactly ``iterations`` PageRank iterations.

    Edges must be distinct. Ranks start uniform, and dangling nodes redistribute their rank to all
    nodes. That takes a global sum, which would block the job in every iteration. However, ranks
    are linear in that sum: each is a weighted sum of the damped walks of each length ending at the
    node. The walks are therefore propagated first, and the weights are then derived from the total
    mass per length.
    """
    edges = materialize(edges)
    nodes = materialize(
        compute_degrees(edges).withColumn("id", F.monotonically_increasing_id())
    )
    # Use numeric ids to avoid shuffling and sorting long node names in each iteration.
    indexed_edges = lookup_join_roles(
        edges, nodes, "node", {"src": "src", "dst": "dst"}
    ).selectExpr(
        "src_id AS src",
        "dst_id AS dst",
        f"{float(damping)}D / src_out_degree AS weight",
    )
    graph = Edges(indexed_edges)

    walks = [nodes.selectExpr("id AS node", "1D AS value", "0 AS length")]
    for lengths in batched(range(1, iterations + 1), ITERATIONS_PER_JOB):
        batch_walks = [walks[-1].where(f"length = {lengths[0] - 1}")]
        for length in lengths:
            batch_walks.append(
                graph.spread(batch_walks[-1]).selectExpr("*", f"{length} AS length")
            )
        walks.append(materialize(union_all(batch_walks[1:])))
    all_walks = union_all(walks)

    masses = dict(all_walks.groupBy("length").sum("value").collect())
    weights = F.lit(_walk_weights([masses.get(n, 0.0) for n in range(iterations + 1)]))
    rank = F.sum(F.col("value") * F.get(weights, "length")).alias("rank")
    return nodes.join(all_walks.groupBy(F.expr("node AS id")).agg(rank), "id").drop(
        "id"
    )


def propagate_values(
    edges: DataFrame, sources: DataFrame, iterations: int
) -> DataFrame:
    """Propagate a ``value`` to each ``node`` within ``iterations`` hops of a source.

    Sources are fixed at 1. In each iteration, every other node takes the mean of its in-neighbors'
    previous values, weighted by edge ``weight``. Unreached nodes count as 0.
    """
    inflows = (
        edges.groupBy("dst")
        .agg(F.sum("weight").alias("inflow"))
        .join(sources.selectExpr("node AS dst"), "dst", "left_anti")
    )
    edges_with_inflow = lookup_join(edges, inflows, ["dst"], "inner")
    graph = Edges(
        edges_with_inflow.selectExpr("src", "dst", "weight / inflow AS weight")
    )

    values = source_values = sources.selectExpr("node", "1D AS value")
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_JOB == 0:
            values = materialize(values)
        values = graph.spread(values).unionByName(source_values)
    return values


def find_nearest_source(graph: Edges, sources: DataFrame, max_hops: int) -> DataFrame:
    """Find the nearest ``source`` and distance in ``hops`` for each ``node`` within ``max_hops``.

    Uses multi-source breadth-first search, expanding only the frontier in each step. Ties go to
    the smallest source.
    """
    visited = frontier = sources.selectExpr("node", "0L AS hops", "node AS source")
    for hops in range(1, max_hops + 1):
        frontier = materialize(
            graph.leaving(frontier)
            .groupBy(F.expr("dst AS node"))
            .agg(F.expr(f"{hops}L AS hops"), F.min("source").alias("source"))
            .join(visited, "node", "left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth`` in a forest of ``node`` to ``parent`` edges.

    Uses pointer jumping, so the number of iterations is logarithmic in the tree depth. Roots have
    no parent edge and are omitted from the output.
    """
    updated = state = materialize(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "false AS settled")
    )
    resolved = []
    while not (unresolved := updated.where("NOT settled")).isEmpty():
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        resolved.append(updated.where("settled"))
        updated = materialize(
            lookup_join(unresolved, ancestors, ["root"]).selectExpr(
                "node",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.settled, true) AS settled",
            )
        )
        state = union_all([*resolved, updated])
    return state.drop("settled")
