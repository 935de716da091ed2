"""Tests with hand-computed expected results, independent of the SQL definitions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerflow import Ledger, Period
from ledgerflow.chain.blocks import get_block_number_at
from ledgerflow.chain.logs import deduplicate_logs
from ledgerflow.compliance.screening import with_blacklist_flags
from ledgerflow.functions.times import DEPEG_DAYS
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.oracles.queries import depeg_episodes
from ledgerflow.pools.swaps import estimate_slippage, select_swap_logs, value_swaps
from ledgerflow.quality.transfers import check_validity, profile_columns
from ledgerflow.risk.features import RiskWeights, subtract_months, select_training_rows
from ledgerflow.risk.queries import risk_score_replay, risk_scores
from ledgerflow.transfers.classify import Category, classify
from ledgerflow.transfers.flows import sum_exact_flows
from ledgerflow.transfers.standardize import (
    DUMP_COLUMN_MAPPING,
    extract_stable_transfers,
    standardize,
)
from tests.support import rows
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    POOLS,
    TOPICS,
    address,
    data,
    topic,
    transfer,
    collect_tuples,
    utc,
)

ZERO, USER = address(0), address(1)
NOON = utc("2023-03-10 12:00")


def log(
    index: int, block: int, emitter: str, topics: list[str], payload: str = "0x"
) -> tuple:
    return topic(900 + index), index, block, NOON, emitter, topics, payload


def test_classify_applies_first_matching_rule(spark):
    cases = [
        (ZERO, USER, None, "DEX_POOL", "MINT", "ISSUER_OUT"),
        (ZERO, None, None, None, "MINT", "ISSUER_OUT"),
        (USER, ZERO, "CEX", None, "BURN", "ISSUER_IN"),
        (ZERO, ZERO, None, None, "DIRECT_TRANSFER", "P2P"),
        (USER, USER, "DEX_POOL", "DEX_ROUTER", "DEX_SWAP", "DEX_IN"),
        (USER, USER, "DEX_ROUTER", "CEX", "DEX_SWAP", "DEX_OUT"),
        (USER, USER, "CEX", "CEX", "DIRECT_TRANSFER", "CEX_IN"),
        (USER, USER, "CEX", "USER", "DIRECT_TRANSFER", "CEX_OUT"),
        (USER, USER, "cex", None, "DIRECT_TRANSFER", "P2P"),
    ]
    schema = "from_addr string, to_addr string, from_type string, to_type string"
    labeled_df = create_literal_df(spark, [case[:4] for case in cases], schema)
    assert collect_tuples(classify(labeled_df)) == cases
    with pytest.raises(ValueError, match="SIDEWAYS"):
        classify(labeled_df, rules=(("true", Category.DEFI_OTHER, "SIDEWAYS"),))


def test_standardize_reports_all_missing_columns(ledger):
    with pytest.raises(ValueError, match="ts, amount_raw"):
        standardize(
            ledger.raw_transfers.drop("amount_raw", "ts", "log_index"), ledger.tokens
        )


def test_extract_accepts_chain_dump_column_names(ledger, expected):
    dump_df = ledger.raw_transfers.withColumnsRenamed(
        {new: old for old, new in DUMP_COLUMN_MAPPING.items()}
    )
    extract_df = extract_stable_transfers(dump_df, ledger.tokens, date(2023, 1, 1))
    assert_same_rows(extract_df, expected.table("transfers_export"))


def test_quality_checks_report_missing_column_without_raising(ledger):
    incomplete_df = ledger.standardized.drop("to_addr")
    assert collect_tuples(profile_columns(incomplete_df).where("is_missing")) == [
        ("to_addr", True, None)
    ]
    report = check_validity(incomplete_df).first()
    assert report.bad_to_addresses == report.row_count


def test_exact_total_is_null_only_if_final_sum_overflows(spark, tmp_path):
    max_raw, half_limit = 10**38 - 1, 5 * 10**37
    amounts_by_day = {
        1: [max_raw, max_raw, -max_raw],
        2: [max_raw, 1],
        3: [half_limit, half_limit, -1],
        4: [10**38, -7],
    }
    records = [
        transfer(
            n,
            ts=utc(f"2023-03-0{day}"),
            token_address=rows.CEDAR,
            amount_raw=str(amount),
        )
        for day, amounts in amounts_by_day.items()
        for n, amount in enumerate(amounts, start=10 * day)
    ]
    ledger = Ledger(spark, rows.write_ledger(tmp_path, raw_transfers=records))
    totals_df = sum_exact_flows(ledger.classified).orderBy("date")
    max_decimal = Decimal("9" * 20 + "." + "9" * 18)
    assert collect_tuples(totals_df.select("oversized_rows", "total_amount")) == [
        (0, max_decimal),
        (0, None),
        (0, max_decimal),
        (1, Decimal("-7e-18")),
    ]


def test_swap_is_valued_at_latest_price_in_chain_order(spark, tmp_path):
    update_topics = [TOPICS["answer_updated"]]
    # The pool holds 500 opal and 800,000 alder, in base units of 18 and 6 decimals.
    pool_state = (4 * 2**96 // 10**5, 2 * 10**16, 0)
    logs = [
        log(1, 7, rows.AGGREGATORS[2], update_topics, data(1500 * 10**8)),
        log(
            2,
            7,
            POOLS[1],
            [TOPICS["swap"]],
            data(-2 * 10**18, 3300 * 10**6, *pool_state),
        ),
        log(3, 7, rows.AGGREGATORS[2], update_topics, data(1600 * 10**8)),
        log(4, 7, rows.AGGREGATORS[0], update_topics, data(90_000_000)),
    ]
    ledger = Ledger(
        spark, rows.write_ledger(tmp_path, event_logs=logs, chain_blocks=[(7, NOON)])
    )
    market_inputs = (ledger.swaps, ledger.whitelist, ledger.tokens, ledger.prices)
    valued_df = value_swaps(*market_inputs).select(
        "amount0_usd", "amount1_usd", "notional_usd"
    )
    assert collect_tuples(valued_df) == [(-3200, 2970, 6170)]
    slippage = estimate_slippage(*market_inputs, order_sizes_usd=[200_000]).first()
    assert (slippage.depth0_usd, slippage.depth1_usd) == pytest.approx(
        (800_000, 720_000)
    )
    assert slippage.sell0_slippage_bps == pytest.approx(2000)


def test_last_blacklist_action_applies_to_whole_block_per_token(spark, tmp_path):
    actions = [(10, "listed"), (10, "released"), (20, "listed"), (30, "released")]
    logs = [
        log(index, block, rows.ALDER, [TOPICS[action], topic(1)])
        for index, (block, action) in enumerate(actions)
    ]
    records = [transfer(block, block_number=block) for block in (9, 10, 19, 20, 29, 30)]
    records.append(transfer(0, block_number=25, token_address=rows.BIRCH))
    blocks = [(block, NOON) for block in (10, 20, 30)]
    rows.write_ledger(
        tmp_path, event_logs=logs, raw_transfers=records, chain_blocks=blocks
    )
    ledger = Ledger(spark, str(tmp_path))
    flagged_df = with_blacklist_flags(ledger.standardized, ledger.blacklist_timeline)
    assert {
        row.block_number for row in flagged_df.where("from_blacklisted").collect()
    } == {20, 29}


def test_timestamp_maps_to_latest_block_at_or_before_it(spark, tmp_path):
    block_times = [(5, utc("2022-12-31")), (7, NOON), (8, NOON), (6, utc("2023-03-11"))]
    blocks_df = Ledger(
        spark, rows.write_ledger(tmp_path, chain_blocks=block_times)
    ).blocks
    assert get_block_number_at(blocks_df, utc("2023-03-10 11:59:59.999999")) is None
    assert get_block_number_at(blocks_df, datetime(2023, 3, 10, 12)) == 8
    assert get_block_number_at(blocks_df, utc("2030-01-01")) == 6
    assert get_block_number_at(blocks_df, utc("2023-03-10 18:00"), nearest=True) == 8
    assert get_block_number_at(blocks_df, utc("2023-03-10 18:01"), nearest=True) == 6


def test_select_swap_logs_accepts_lists_and_period(ledger, expected):
    day = date(2023, 3, 1)
    pools = [POOLS[0].replace("dd", "DD")]
    topics = [TOPICS["swap"]]
    swap_logs_df = select_swap_logs(
        ledger.logs, ledger.blocks, pools, topics, Period(day, day)
    )
    expected_rows = [
        (swap["tx_hash"],)
        for swap in expected.table("swaps_decode").to_pylist()
        if swap["pool"] == POOLS[0] and swap["block_timestamp_utc"].date() == day
    ]
    assert expected_rows
    assert sorted(
        collect_tuples(deduplicate_logs(swap_logs_df).select("tx_hash"))
    ) == sorted(expected_rows)


def test_march_depeg_appears_in_episodes_and_risk_scores(spark, sample_dir):
    episodes_df = (
        depeg_episodes(spark, sample_dir)
        .orderBy("min_price")
        .select("token", "start_ts")
    )
    token, start = collect_tuples(episodes_df)[0]
    assert token == "alder" and start.date() in DEPEG_DAYS.days()
    riskiest = max(
        risk_score_replay(spark, sample_dir).collect(), key=lambda r: r.mean_prs_score
    )
    assert riskiest.token == "alder" and riskiest.date in DEPEG_DAYS.days()


def test_risk_scores_use_custom_weights(spark, awkward_dir):
    for row in risk_scores(spark, awkward_dir, RiskWeights(2, 3, 5, 7)).collect():
        expected_prs = 2 * float(row.oracle_deviation_bps or 0) + 3 * (
            row.liquidity_risk_score or 0
        )
        assert row.prs_score == pytest.approx(expected_prs)
        assert (
            row.crs_score == 5 * row.direct_sanctions_risk + 7 * row.freeze_event_risk
        )
    with pytest.raises(ValueError, match="above 0"):
        RiskWeights(freeze=0)


def test_training_rows_are_filtered_by_calendar_months_or_period(spark):
    assert subtract_months(utc("2024-03-31 08:00"), 13) == utc("2023-02-28 08:00")
    records = [("alder", utc(f"2023-03-0{day}"), "MINT") for day in (1, 2, 3)]
    schema = "token string, block_timestamp_utc timestamp, category string"
    features_df = create_literal_df(spark, records, schema)
    second_day = date(2023, 3, 2)
    assert (
        collect_tuples(
            select_training_rows(features_df, "alder", Period(second_day, second_day))
        )
        == records[1:2]
    )
    assert (
        collect_tuples(
            select_training_rows(features_df, "alder", utc("2023-03-02"), "MINT")
        )
        == records[1:]
    )
