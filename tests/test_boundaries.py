"""Boundary and tie-breaking tests for timelines, windows and replays, with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest

from ledgerflow.catalog import get_all_queries
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.risk.evaluation import evaluate_signals
from ledgerflow.risk.policies import PolicyGrid, rank_policies
from ledgerflow.risk.signals import compute_lead_times
from tests.support.rows import (
    AGGREGATORS,
    ALDER,
    BIRCH,
    PROXIES,
    TOPICS,
    address,
    data,
    topic,
    transfer,
    collect_tuples,
    utc,
    write_ledger,
)

A, B, C, D = map(address, (1, 2, 3, 4))
ZERO = address(0)
MICROSECOND = timedelta(microseconds=1)
SIGNALS_SCHEMA = "token string, hour_ts timestamp, dex_out_share double"
EPISODES_SCHEMA = "token string, start_ts timestamp"

_transfer_ids = count(1000)


def hour(number: float):
    """Return the timestamp for a block number; test blocks are one hour apart."""
    return utc("2023-03-10") + timedelta(hours=number)


def log(
    block: int,
    emitter: str,
    kind: str,
    *topics: int,
    payload: str = "0x",
    index: int = 0,
):
    encoded_topics = [TOPICS[kind], *map(topic, topics)]
    return (
        topic(next(_transfer_ids)),
        index,
        block,
        hour(block),
        emitter,
        encoded_topics,
        payload,
    )


def make_transfer(sender, receiver, **overrides):
    return transfer(next(_transfer_ids), from_addr=sender, to_addr=receiver) | overrides


def make_aggregator_update(block: int, aggregator: str, index: int = 0):
    return log(
        block, PROXIES[0], "aggregator_updated", 0, int(aggregator, 16), index=index
    )


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        blocks = [(number, hour(number)) for number in range(48)]
        result_df = get_all_queries()[query_name](
            spark, write_ledger(tmp_path, chain_blocks=blocks, **tables)
        )
        return collect_tuples(
            result_df.select(*columns.split()).orderBy(*columns.split())
        )

    return run_query


def test_relay_requires_inbound_transfer_before_outbound(result_of):
    routes = {
        1: [(A, B), (B, C), (C, A)],
        2: [(B, C), (A, B)],
        3: [(ZERO, None), (None, ZERO)],
        4: [(A, A), (A, D)],
        5: [(A, B)],
    }
    legs = [
        make_transfer(
            *parties,
            tx_hash=topic(tx_id),
            log_index=index,
            token_address=(ALDER, BIRCH)[index == 2],
        )
        for tx_id, route in routes.items()
        for index, parties in enumerate(route)
    ]
    assert result_of(
        "routing_obfuscation",
        "tx_hash legs tokens addresses relays unlabeled_relays is_round_trip",
        raw_transfers=legs * 2,
        address_labels=[(C, "a pool", "DEX_POOL", None, None)],
    ) == [
        (topic(1), 3, 2, 3, 2, 1, True),
        (topic(2), 2, 1, 3, 0, 0, True),
        (topic(3), 2, 1, 0, 0, 0, False),
        (topic(4), 2, 1, 2, 1, 1, False),
    ]


def test_sanction_interval_ends_at_first_snapshot_without_address(result_of):
    snapshots = [
        ("sdn", 0, f"{A} {A}"),
        ("sdn", 1, A),
        ("sdn", 2, None),
        ("sdn", 3, A),
        ("sdn", 9, A),
    ]
    lines = [
        (name, hour(offset), 1, text)
        for name, offset, text in [*snapshots, ("consolidated", 5, B)]
    ]
    columns = "list_name address effective_from effective_to downloads"
    assert result_of("sanctions_timeline", columns, sanction_lines=lines) == [
        ("consolidated", B, hour(5), None, 1),
        ("sdn", A, hour(0), hour(2), 2),
        ("sdn", A, hour(3), None, 2),
    ]


def test_adjacent_freezes_merge_and_lower_priority_sources_resume(result_of):
    actions = [
        (4, ALDER, "listed"),
        (6, ALDER, "released"),
        (6, BIRCH, "listed"),
        (8, BIRCH, "released"),
    ]
    zero_length_freeze = [
        log(3, ALDER, "listed", 2),
        log(3, ALDER, "released", 2, index=1),
    ]
    assert result_of(
        "address_risk_timeline",
        "address effective_from effective_to risk_source",
        event_logs=[log(*action, 1) for action in actions] + zero_length_freeze,
        sanction_lines=[("sdn", hour(2), 1, A), ("sdn", hour(10), 1, "")],
        address_labels=[(A, "a thief", "MALICIOUS", None, hour(1))],
    ) == [
        (A, hour(1), hour(2), "community_label"),
        (A, hour(2), hour(4), "ofac_offchain"),
        (A, hour(4), hour(8), "onchain_freeze"),
        (A, hour(8), hour(10), "ofac_offchain"),
        (A, hour(10), None, "community_label"),
    ]


def test_allowance_jump_requires_at_least_10x_previous_positive_value(result_of):
    unlimited = 2**256 - 1
    cases = [(0, False), (10**70, False), (10**71 - 1, False), (10**72 - 10, True)]
    cases += [(unlimited - 1, True), (unlimited, True), (unlimited, False)]
    logs = [
        log(5, ALDER, "approval", 1, 2, payload=data(n), index=log_index)
        for log_index, (n, _) in enumerate(cases)
    ]
    logs += [
        log(6, ALDER, "approval", 1, 3, payload=data(unlimited)),
        log(7, ALDER, "approval", 1, 2),
    ]
    actual = result_of(
        "allowance_jumps",
        "block_number log_index allowance is_jump",
        event_logs=logs * 2,
    )
    assert [row[2:] for row in actual] == [
        (str(n), is_jump) for n, is_jump in [*cases, (unlimited, True)]
    ]


def test_freeze_windows_exclude_start_and_include_end(result_of):
    transfers = [
        make_transfer(A, B, ts=hour(6)),
        make_transfer(A, B, ts=hour(6) + MICROSECOND, amount_raw="2000000"),
        make_transfer(A, A, ts=hour(30), amount_raw="4000000"),
        make_transfer(B, A, ts=hour(30) + MICROSECOND, amount_raw=None),
        make_transfer(B, A, ts=hour(54), amount_raw="8000000"),
        make_transfer(B, A, ts=hour(54) + MICROSECOND),
        make_transfer(A, B, ts=hour(30), token_address=BIRCH),
    ]
    assert result_of(
        "freeze_window_activity",
        "transfers_before transfers_after sent_before sent_after received_before received_after",
        raw_transfers=transfers * 2,
        event_logs=[
            log(30, ALDER, "listed", 1),
            log(31, ALDER, "released", 1),
            log(9, ALDER, "listed", 4),
        ],
    ) == [(0, 0, 0.0, 0.0, 0.0, 0.0), (2, 2, 6.0, 0.0, 4.0, 8.0)]


def test_hourly_signals_use_half_open_24h_lookback_and_lookahead_windows(result_of):
    ticks = [
        (0, 0, 90_000_000),
        (0, 1, 100_000_000),
        (10, 0, 0),
        (25, 0, 99_500_000),
        (26, 0, 99_510_000),
    ]
    actual = result_of(
        "peg_hourly_signals",
        "token hour_ts deviation_bps transfers_24h dex_out_share depeg_ahead",
        event_logs=[
            log(
                block,
                AGGREGATORS[0],
                "answer_updated",
                payload=data(answer),
                index=index,
            )
            for block, index, answer in ticks
        ],
        raw_transfers=[
            make_transfer(C, A, ts=hour(1)),
            make_transfer(A, B, ts=hour(1) + MICROSECOND),
        ],
        address_labels=[(C, "a pool", "DEX_POOL", None, None)],
    )
    alder_by_hour = {row[1]: row[2:] for row in actual if row[0] == "alder"}
    assert list(alder_by_hour) == list(map(hour, range(27)))
    assert [alder_by_hour[hour(n)] for n in (0, 1, 2, 3, 24, 25, 26)] == [
        (0.0, 0, 0.0, False),
        (0.0, 1, 1.0, True),
        (0.0, 2, 0.5, True),
        (0.0, 2, 0.5, None),
        (0.0, 2, 0.5, None),
        (50.0, 1, 0.0, None),
        (49.0, 0, 0.0, None),
    ]


def test_evaluation_groups_tied_scores_and_allows_one_percent_false_positive_rate(
    spark,
):
    cases = [
        (9.0, True),
        (5.0, True),
        (5.0, False),
        (1.0, True),
        *[(1.0, False)] * 99,
        (99.0, None),
    ]
    rows = [("alder", score, 0.5, label) for score, label in cases] + [
        ("birch", 1.0, 0.0, False)
    ]
    schema = (
        "token string, deviation_bps double, dex_out_share double, depeg_ahead boolean"
    )
    assert sorted(
        collect_tuples(evaluate_signals(create_literal_df(spark, rows, schema)))
    ) == [
        (
            "alder",
            "deviation_bps",
            103,
            3,
            pytest.approx((1 + 2 / 3 + 3 / 103) / 3),
            2 / 3,
            5.0,
        ),
        ("alder", "dex_out_share", 103, 3, pytest.approx(3 / 103), 0.0, None),
        ("birch", "deviation_bps", 1, 0, None, None, None),
        ("birch", "dex_out_share", 1, 0, None, None, None),
    ]


def test_48h_alert_lookback_includes_lower_bound_and_excludes_episode_start(spark):
    shares = {1: 0.9, 2: 0.2, 3: 0.19, 49: 0.3, 50: 0.9}
    signals_df = create_literal_df(
        spark,
        [("alder", hour(n), share) for n, share in shares.items()],
        SIGNALS_SCHEMA,
    )
    episodes = [("alder", hour(50)), ("alder", hour(50.125)), ("birch", hour(50))]
    assert sorted(
        collect_tuples(
            compute_lead_times(
                create_literal_df(spark, episodes, EPISODES_SCHEMA), signals_df
            )
        )
    ) == [
        ("alder", hour(50), 2, hour(2), 2880.0),
        ("alder", hour(50.125), 2, hour(49), 67.5),
        ("birch", hour(50), 0, None, None),
    ]


def test_cooldown_starts_at_last_raised_alert_and_excludes_end(spark):
    shares = [0.15] * 8 + [0.1, 0.15, 0.15]
    signals_df = create_literal_df(
        spark, [("alder", hour(n), s) for n, s in enumerate(shares)], SIGNALS_SCHEMA
    )
    episodes_df = create_literal_df(
        spark,
        [("alder", hour(6)), ("alder", hour(55)), ("birch", hour(6))],
        EPISODES_SCHEMA,
    )
    # Alerts fire at hours 0, 3, 6 and 9 with a 1-hour hold, and at 2 and 5 with a 3-hour hold.
    assert sorted(
        collect_tuples(
            rank_policies(signals_df, episodes_df, PolicyGrid((15, 16), (1, 3), (3,)))
        )
    ) == [
        (15, 1, 3, 4, 1, 2, 1, (6 + 46) * 30.0, 1),
        (15, 3, 3, 2, 0, 1, 2, 240.0, 2),
        (16, 1, 3, 0, 0, 0, 3, None, 3),
        (16, 3, 3, 0, 0, 0, 3, None, 4),
    ]


def test_intraday_aggregator_update_takes_effect_in_same_block(result_of):
    old = AGGREGATORS[0]
    intermediate = AGGREGATORS[5]
    new = AGGREGATORS[6]
    logs = [
        make_aggregator_update(0, old),
        make_aggregator_update(12, intermediate),
        make_aggregator_update(12, new, index=1),
    ]
    logs += [
        log(block, old, "answer_updated", payload=data(10**8, 7))
        for block in (0, 11, 12)
    ]
    logs += [
        log(block, new, "answer_indexed", -5, payload=data(8)) for block in (11, 12)
    ]
    logs += [
        log(12, intermediate, "new_transmission", payload=data(1)),
        log(13, new, "answer_updated"),
    ]
    columns = "block_number aggregator updated_at_raw price_scaled"
    assert result_of("oracle_prices_by_timeline", columns, event_logs=logs * 2) == [
        (0, old, 7, 1),
        (11, old, 7, 1),
        (12, new, 8, Decimal("-0.00000005")),
    ]
    columns = "date aggregator is_listed answers"
    assert result_of("active_aggregator_coverage", columns, event_logs=logs) == [
        (date(2023, 3, 10), old, True, 2),
        (date(2023, 3, 10), new, False, 1),
        (date(2023, 3, 11), new, False, 0),
    ]
