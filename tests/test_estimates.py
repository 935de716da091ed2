"""Check that approximate aggregates and random samples stay within their error bounds."""

from collections import Counter

import pytest

from ledgerflow import Ledger
from ledgerflow.operators.frames import union_all
from ledgerflow.quality.queries import random_preview
from ledgerflow.quality.transfers import sample_rows
from ledgerflow.transfers.queries import amount_quantiles, flow_distinct_estimates
from ledgerflow.transfers.standardize import RAW_COLUMNS
from tests.support.comparison import SqlDefinitions
from tests.support.rows import transfer, collect_tuples, write_ledger


@pytest.fixture
def largest_sample_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(params=["awkward_dir", "sample_dir", "largest_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(spark, data_dir):
    transfers = SqlDefinitions(data_dir).table("transfers_standardize").to_pandas()
    estimates = collect_tuples(amount_quantiles(spark, data_dir))
    assert {token for token, *_ in estimates} == set(transfers.token)
    for token, count, *quantiles in estimates:
        amounts = transfers.amount_norm[transfers.token == token].dropna()
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9), quantiles, strict=True):
            assert estimate in set(amounts)
            assert (amounts <= estimate).mean() >= probability - 0.01
            assert (amounts < estimate).mean() <= probability + 0.01


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts = SqlDefinitions(data_dir).table("exact_distinct_counts")
    exact_rows = sorted(tuple(row.values()) for row in counts.to_pylist())
    estimated_rows = sorted(collect_tuples(flow_distinct_estimates(spark, data_dir)))
    for exact, estimate in zip(exact_rows, estimated_rows, strict=True):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.05, abs=2)


def test_null_amounts_and_senders_do_not_affect_other_estimates(spark, tmp_path):
    input_dir = write_ledger(
        tmp_path, raw_transfers=[transfer(1, amount_raw="n/a", from_addr=None)]
    )
    assert collect_tuples(amount_quantiles(spark, input_dir)) == [
        ("alder", 0, None, None)
    ]
    assert {
        row[3:] for row in collect_tuples(flow_distinct_estimates(spark, input_dir))
    } == {(1, 1, 1)}
    assert random_preview(spark, input_dir).count() == 1


def test_preview_samples_source_rows_deterministically_per_seed(
    spark, awkward_dir, expected
):
    source_rows = expected.table("raw_transfers").select(RAW_COLUMNS).to_pylist()
    sample, same_seed, other_seed = (
        collect_tuples(random_preview(spark, awkward_dir, seed)) for seed in (1, 1, 2)
    )
    assert len(sample) == 3
    assert Counter(sample) <= Counter(tuple(row.values()) for row in source_rows)
    assert sample == same_seed != other_seed


def test_sampling_is_uniform_across_row_positions(spark, tmp_path):
    records = [transfer(n, log_index=n) for n in range(4000)]
    raw_df = Ledger(spark, write_ledger(tmp_path, raw_transfers=records)).raw_transfers
    sampled_df = union_all(
        sample_rows(raw_df, size=100, seed=seed) for seed in range(10)
    )
    quartile_counts = Counter(row.log_index // 1000 for row in sampled_df.collect())
    assert all(200 < quartile_counts[quartile] < 300 for quartile in range(4))
