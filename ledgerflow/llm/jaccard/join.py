"""Cluster near-duplicate documents with a metric-space similarity join on their shingle sets.

Identical sets are deduplicated, and sets that cannot have a match are pruned. The rest are
partitioned into Voronoi regions around pivots, sets near a boundary are replicated using the
triangle inequality, and each region is joined recursively. The result is exact, and no step
enumerates the pairs within a cluster.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import select_keyed_texts, only
from ledgerflow.llm.jaccard.components import connected_components
from ledgerflow.llm.jaccard.regions import join_regions, assign_voronoi_regions
from ledgerflow.llm.jaccard.shingles import (
    SET_KEY,
    ShingleConfig,
    build_candidate_sets,
    profile_texts,
    select_rare_shingles,
)
from ledgerflow.llm.storage import store, store_result
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.sources.scratch import scratch_scope


def _label_sets(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Label each set with its component's first document and its ``links`` to other sets' rows."""
    roots = connected_components(matches.select("node", "reaches"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = store(
        sets.drop("shingles")
        .join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    representatives = nodes.groupBy("root").agg(F.min("first").alias("leader"))
    return lookup_join(nodes, representatives, ["root"]).select(
        *SET_KEY, "leader", "links"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    slice_sets: int = 512,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard index of at least ``similarity``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than
    ``shingle_words`` is a single shingle. Each input row yields ``doc_id``, ``doc_key``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``is_first``
    (whether it ranks first in that component). ``count_links`` adds ``n_links``, the number of
    other rows it is linked to, at the cost of more comparisons in large clusters. Each task
    compares two slices of about ``slice_sets`` sets.

    Null texts and texts without words have no shingles or links. Null ids sort last, and ties on
    id are broken by text hash. Duplicate rows get the same result. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    config = ShingleConfig(shingle_words, threshold)
    texts = select_keyed_texts(documents)
    sort_key_sql = "struct(doc_id IS NULL AS lacks_id, doc_id, doc_key)"

    with scratch_scope(documents.sparkSession):
        profiles = store(profile_texts(texts, config))
        unique_sets = store(
            profiles.where("n_shingles > 0")
            .groupBy(*SET_KEY, "n_shingles")
            .agg(F.expr(f"min({sort_key_sql}) AS first"), F.count("*").alias("copies"))
        )
        sets = build_candidate_sets(texts, unique_sets, config)
        regions = assign_voronoi_regions(
            sets, select_rare_shingles(sets, config), threshold
        )
        matches = join_regions(regions, sets, threshold, count_links, slice_sets)
        labels = unique_sets.join(
            _label_sets(sets, matches), SET_KEY, "left"
        ).selectExpr(
            *SET_KEY,
            "coalesce(leader, first) AS leader",
            "copies - 1 + coalesce(links, 0) AS links",
        )
        result = lookup_join(profiles, labels, SET_KEY).selectExpr(
            "doc_id",
            "doc_key",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            f"leader IS NULL OR leader = {sort_key_sql} AS is_first",
            *(["coalesce(links, 0) AS n_links"] if count_links else []),
        )
        return store_result(result)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` component, preserving all columns."""
    components = find_near_duplicates(documents, shingle_words, similarity)
    return only(documents, components.where("is_first"))
