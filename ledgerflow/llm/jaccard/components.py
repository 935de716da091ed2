"""Compute connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import store
from ledgerflow.operators.graph import find_roots
from ledgerflow.operators.lookup import lookup_join, lookup_join_roles


def _build_canonical_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    ordered = pairs.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return store(ordered.where("high != low").distinct())


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted from the output. Each iteration hooks every node to its smallest
    neighbour and contracts the resulting trees, so the iteration count is logarithmic in the
    component size.
    """
    edges = _build_canonical_edges(pairs, *pairs.columns)
    roots = edges.limit(0).toDF("node", "root")
    while not edges.isEmpty():
        parents = edges.groupBy(F.expr("high AS node")).agg(
            F.min("low").alias("parent")
        )
        contracted = store(find_roots(parents).select("node", "root"))
        remapped = lookup_join(roots, contracted.toDF("root", "new_root"), ["root"])
        roots = store(
            contracted.union(remapped.selectExpr("node", "coalesce(new_root, root)"))
        )
        endpoints = lookup_join_roles(
            edges, contracted, "node", {"high": "high", "low": "low"}
        )
        edges = _build_canonical_edges(
            endpoints, "coalesce(high_root, high)", "coalesce(low_root, low)"
        )
    return roots
