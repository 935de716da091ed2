"""Test generic operators against brute-force results, using both small- and large-data plans."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.asof import asof_join, find_interval_matches
from ledgerflow.operators.folds import (
    LATEST,
    MOMENTS,
    SUM,
    aggregate_moments,
    sample_stddev,
)
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.operators.graph import (
    Edges,
    propagate_values,
    find_roots,
    find_nearest_source,
    page_rank,
)
from ledgerflow.operators.lookup import lookup_join
from ledgerflow.operators.ordered import order_within_keys
from ledgerflow.operators.ranking import exact_quantile
from ledgerflow.operators.sizing import broadcast_config, is_small
from ledgerflow.operators.sliding import Span, aggregate_sliding_windows
from tests.support.rows import collect_tuples, utc


def largest_task_share(df: DataFrame) -> float:
    partition_counts = Counter(collect_tuples(df.select(F.spark_partition_id())))
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_spark, how):
    keys = [1] * 40 + [None] * 20 + list(range(2, 12))
    facts = create_literal_df(
        either_spark, [(key, n % 3) for n, key in enumerate(keys)], "k int, v int"
    )
    records = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")]
    dimension = create_literal_df(either_spark, records, "k int, name string")
    joined = lookup_join(facts, dimension, ["k"], how)
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(facts.join(dimension, "k", how))
    )


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    large_spark, hot_key
):
    key_expr = f"IF(id % 10 > 0, {hot_key}, id) AS k"
    facts = large_spark.range(2000, numPartitions=40).selectExpr(key_expr)
    dimension = large_spark.range(2000).selectExpr("id AS k", "id AS v")
    assert largest_task_share(facts.join(dimension, "k", "left")) > 0.9
    assert largest_task_share(lookup_join(facts, dimension, ["k"])) < 0.5


def test_large_or_unknown_size_dataframes_are_not_broadcast(spark):
    large_df = spark.range(10**9)
    unknown_size_df = spark.createDataFrame([(1,)], "id int")
    assert is_small(spark.range(10))
    for df in (large_df, unknown_size_df):
        assert not is_small(df)
        assert broadcast_config(df) is df


def test_ordered_scans_span_slices_and_respect_key_boundaries(
    either_spark, large_spark
):
    rng = random.Random(0)
    records = [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", "z"]),
            n,
            rng.choice([None] * 9 + [n]),
        )
        for n in range(200)
    ]
    ordered = order_within_keys(
        create_literal_df(either_spark, records, "k string, n int, v int"), ["k"], ["n"]
    )
    assert ordered.sliced == (either_spark is large_spark)
    scanned = (
        ordered.running(SUM, so_far="v")
        .running(LATEST, reverse=True, upcoming="v")
        .previous(before="v")
        .following(after="n")
        .total(size="1")
    )

    def build_expected_row(key, n, value):
        group = [(m, v) for k, m, v in records if k == key]
        prefix = [v for m, v in group if m <= n and v is not None]
        next_non_null = next((v for m, v in group if m >= n and v is not None), None)
        lag = next((v for m, v in reversed(group) if m < n), None)
        lead = next((m for m, _ in group if m > n), None)
        return (
            key,
            n,
            value,
            sum(prefix) if prefix else None,
            next_non_null,
            lag,
            lead,
            len(group),
        )

    assert Counter(collect_tuples(scanned.rows)) == Counter(
        build_expected_row(*record) for record in records
    )


def test_forward_fill_spans_all_null_slices(large_spark):
    df = large_spark.range(400).selectExpr("id", "IF(id = 3, 'early', NULL) AS v")
    filled_df = order_within_keys(df, [], ["id"]).running(LATEST, v="v").rows
    assert dict(collect_tuples(filled_df)) == {
        n: "early" if n >= 3 else None for n in range(400)
    }


@pytest.mark.parametrize(
    ("nearest", "expected"),
    [
        (
            False,
            {5: None, 10: "tie won", 15: "tie won", 16: "tie won", 20: None, 29: None},
        ),
        (
            True,
            {
                5: "tie won",
                10: "tie won",
                15: "tie won",
                16: None,
                20: None,
                29: "last",
            },
        ),
    ],
)
def test_asof_join_matches_one_tick_even_if_value_is_null(
    either_spark, nearest, expected
):
    tick_rows = [("a", 10, 2, "tie won"), ("a", 10, 1, "tie lost"), ("a", 20, 0, None)]
    tick_rows += [
        ("a", 30, 0, "last"),
        ("b", 1, 0, "other key"),
        (None, 1, 0, "no key"),
    ]
    ticks = create_literal_df(
        either_spark, tick_rows, "k string, t int, rank int, v string"
    )
    fact_rows = [*(("a", t) for t in expected), (None, 40), ("a", None)]
    facts = create_literal_df(either_spark, fact_rows, "k string, t int")
    joined = asof_join(facts, ticks, ["k"], "t", ["v"], ["rank"], nearest)
    assert Counter(collect_tuples(joined.select("t", "v"))) == Counter(
        [*expected.items(), (40, None), (None, None)]
    )


def test_intervals_are_half_open_and_may_be_empty_or_leave_gaps(either_spark):
    records = [("a", 2, 2, "empty"), ("a", 2, 4, "closed"), ("a", 6, None, "open")]
    schema = "k string, from_block bigint, to_block_excl bigint, v string"
    probes = either_spark.range(8).selectExpr("'a' AS k", "id")
    intervals = create_literal_df(either_spark, records, schema)
    matches = find_interval_matches(probes, intervals, ["k"], "id", ["v"])
    assert dict(collect_tuples(matches.drop("k"))) == {
        2: "closed",
        3: "closed",
        6: "open",
        7: "open",
    }


def test_sliding_sums_keep_precision_with_outlier_outside_window(either_spark):
    rng = random.Random(0)
    start = utc("2023-03-10 23:59")
    second = timedelta(seconds=1)
    offsets = rng.sample(range(1, 200), 120)
    amounts = {start + n * second: float(rng.randrange(99)) for n in offsets}
    amounts[start] = 1e70
    timestamps = [start + n * second for n in range(-20, 240)]
    events = create_literal_df(either_spark, amounts.items(), "ts timestamp, x double")
    probes = create_literal_df(either_spark, [(t,) for t in timestamps], "ts timestamp")
    spans = {"back": Span(back=30 * second), "around": Span(3 * second, 4 * second)}

    def sum_window(t, span):
        window_amounts = [
            x for ts, x in amounts.items() if t - span.back < ts <= t + span.ahead
        ]
        return sum(window_amounts) if window_amounts else None

    actual = sorted(
        collect_tuples(aggregate_sliding_windows(events, probes, [], "ts", spans, SUM))
    )
    assert actual == [
        (t, *(sum_window(t, span) for span in spans.values())) for t in timestamps
    ]


def test_sliding_stddev_is_numerically_stable_for_large_prices(either_spark):
    rng = random.Random(0)
    start = utc("2023-03-10")
    second = timedelta(seconds=1)
    prices = [
        (start + rng.randrange(90) * second, 3e4 + rng.randrange(9) / 1e6)
        for _ in range(150)
    ]
    ticks = create_literal_df(either_spark, prices, "ts timestamp, price double")
    events = ticks.groupBy("ts").agg(aggregate_moments("price").alias("m"))
    moments_df = aggregate_sliding_windows(
        events, ticks, [], "ts", {"recent": Span(back=20 * second)}, MOMENTS
    )
    for t, stddev in collect_tuples(moments_df.select("ts", sample_stddev("m_recent"))):
        window = [price for ts, price in prices if t - 20 * second < ts <= t]
        expected = (
            pytest.approx(statistics.stdev(window), abs=1e-10)
            if len(window) > 1
            else None
        )
        assert stddev == expected


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_exact_quantile_returns_kth_smallest_value(either_spark, percent):
    rng = random.Random(0)
    values_by_key = {
        "wide": [rng.choice((-1, 1)) * 10 ** rng.uniform(-18, 70) for _ in range(300)],
        "narrow": [1 + rng.randrange(40) / 1e9 for _ in range(200)],
        "single": [0.0],
    }
    records = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    df = create_literal_df(either_spark, records, "k string, v double")
    assert set(collect_tuples(exact_quantile(df, ["k"], "v", percent / 100))) == {
        (key, len(values), sorted(values)[math.ceil(percent * len(values) / 100) - 1])
        for key, values in values_by_key.items()
    }


def test_page_rank_matches_reference_power_iteration(either_spark):
    rng = random.Random(0)
    edges = {(rng.choice([0, rng.randrange(25)]), rng.randrange(40)) for _ in range(90)}
    out_degree = Counter(src for src, _ in edges)
    nodes = {node for edge in edges for node in edge}
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        )
        ranks = {
            node: (0.3 + 0.7 * dangling_mass) / len(nodes)
            + 0.7
            * sum(ranks[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in nodes
        }
    actual = page_rank(
        create_literal_df(either_spark, edges, "src int, dst int"), 0.7, 7
    )
    assert dict(collect_tuples(actual.select("node", "rank"))) == pytest.approx(
        ranks, rel=1e-12
    )


def test_propagate_values_advances_one_hop_per_iteration(spark):
    chain = [(n, n + 1, 1.0) for n in range(9)] + [(99, 1, 3.0), (5, 0, 1.0)]
    edges = create_literal_df(spark, chain, "src int, dst int, weight double")
    values = propagate_values(
        edges, create_literal_df(spark, [(0,)], "node int"), iterations=7
    )
    assert dict(collect_tuples(values)) == {0: 1.0} | dict.fromkeys(range(1, 8), 0.25)


def test_find_nearest_source_breaks_ties_by_smallest_id(spark):
    edges = [(2, 10), (1, 10), (10, 11), (3, 11), (11, 12), (12, 13), (1, 2)]
    graph = Edges(create_literal_df(spark, edges, "src int, dst int"))
    sources = create_literal_df(spark, [(1,), (2,), (3,)], "node int")
    actual = sorted(collect_tuples(find_nearest_source(graph, sources, max_hops=2)))
    assert actual == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (10, 1, 1),
        (11, 1, 3),
        (12, 2, 3),
    ]


def test_find_roots_resolves_long_chain(spark):
    chain = spark.range(1, 1000).selectExpr("id AS node", "id - 1 AS parent")
    assert sorted(collect_tuples(find_roots(chain))) == [
        (n, 0, n) for n in range(1, 1000)
    ]
