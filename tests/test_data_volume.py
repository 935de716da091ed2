"""Transfer jobs avoid redundant shuffles and writes, and keep shuffled and stored data compact."""

import random
import re
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from ledgerflow import Ledger, Warehouse
from ledgerflow.catalog import get_all_queries
from ledgerflow.operators import lookup
from ledgerflow.operators.compact import pack_hex, while_packed
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.operators.sizing import (
    LOOKUP_MEMORY_SETTING,
    fits_in_memory,
    estimate_source_bytes,
)
from ledgerflow.plans import corrections, flows, publish
from ledgerflow.plans.recluster import recluster
from ledgerflow.quality.transfers import compare_stages
from ledgerflow.risk.signing import SigningAdvisor
from ledgerflow.sources import tables
from ledgerflow.sources.scratch import materialize
from ledgerflow.transfers import velocity
from tests.support.rows import (
    CEDAR,
    address,
    list_data_files,
    topic,
    transfer,
    collect_tuples,
    write_ledger,
)

STANDARDIZED = tables.STANDARDIZED_TRANSFERS
CLASSIFIED = tables.CLASSIFIED_TRANSFERS
ADDRESS_COLUMNS = {"from_addr", "to_addr"}
# Synthetic edge cases for address and hash columns.
EDGE_CASE_STRINGS = [
    None,
    "",
    "0x",
    "0xa",
    "0x0a",
    "0xAB",
    "0xab",
    "0Xab",
    "0xab ",
    "0xa\n",
    "\x01",
    "0xé",
]


@pytest.fixture
def grown(spark):
    """Return a session where tables exceed the broadcast threshold but labels fit in memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture
def few_dir(tmp_path):
    transfers = [transfer(n % 5, from_addr=address(n % 5 + 1)) for n in range(6)]
    labels = [{"address": address(1), "label": "DEX_POOL"}]
    return write_ledger(tmp_path / "in", raw_transfers=transfers, address_labels=labels)


@pytest.fixture
def shuffle_joins(monkeypatch):
    """Record the join key names and types of each lookup that shuffles its fact table."""
    join_keys, original_join = [], lookup.salted_join

    def spy_join(facts, dimension, on, *args, **kwargs):
        join_keys.extend(facts.select(*on).dtypes)
        return original_join(facts, dimension, on, *args, **kwargs)

    monkeypatch.setattr(lookup, "salted_join", spy_join)
    return join_keys


@pytest.fixture
def arranged(monkeypatch):
    """Capture the last DataFrame passed to the writer for each table."""
    dfs_by_table = {}
    original_arrange = Warehouse._arrange

    def spy_arrange(warehouse, table, df):
        dfs_by_table[table.name] = original_arrange(warehouse, table, df)
        return dfs_by_table[table.name]

    monkeypatch.setattr(Warehouse, "_arrange", spy_arrange)
    return dfs_by_table


def count_rows_read(spark, action) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from files."""
    context = spark.sparkContext
    context.addJobTag(tag := uuid4().hex)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context._jsc.sc().statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_binary_shuffle(df) -> bool:
    return bool(re.search("Exchange.*unhex", plan(df), re.DOTALL))


def test_hex_packing_halves_size_and_is_lossless(spark):
    records = [(text,) for text in (*EDGE_CASE_STRINGS, address(7), topic(7))]
    df = create_literal_df(spark, records, "tx_hash string")
    packed = [value for (value,) in collect_tuples(df.select(pack_hex("tx_hash")))]
    assert len(set(packed)) == len(records)
    assert [len(value) for value in packed[-2:]] == [21, 33]
    assert Counter(
        collect_tuples(while_packed(df, lambda packed_df: packed_df.repartition(2)))
    ) == Counter(records)


def test_fits_in_memory_uses_row_size_not_file_size(grown):
    dimension = materialize(
        grown.range(1000).selectExpr("repeat('a', 1000) || id AS address")
    )
    assert fits_in_memory(dimension, ["address"])
    grown.conf.set(LOOKUP_MEMORY_SETTING, 10**6)
    assert estimate_source_bytes(dimension) < 10**6
    assert not fits_in_memory(dimension, ["address"])


def test_stored_hashes_compress_to_about_half_size(spark, warehouse):
    rng = random.Random(0)
    hashes = [(f"0x{rng.randbytes(32).hex()}", None) for _ in range(5000)]
    warehouse.replace(
        tables.FAILED_FILES,
        create_literal_df(spark, hashes, tables.FAILED_FILES.schema),
    )
    assert warehouse.stored_bytes(tables.FAILED_FILES) < 42 * len(hashes)


def test_both_transfer_tables_are_clustered_by_one_shuffle(grown, tmp_path, arranged):
    senders = [*EDGE_CASE_STRINGS, *map(address, range(30))]
    raw = [transfer(n, from_addr=sender) for n, sender in enumerate(senders)] * 2
    ledger = Ledger(grown, write_ledger(tmp_path, raw_transfers=raw))
    warehouse = Warehouse.temporary(grown)
    outputs = {
        STANDARDIZED.name: ledger.standardized,
        CLASSIFIED.name: ledger.classified,
    }
    publish.publish(warehouse, outputs, outputs)
    assert (
        sum(len(re.findall(r"\bExchange", plan(df))) for df in arranged.values()) == 1
    )
    assert has_binary_shuffle(arranged[CLASSIFIED.name])
    for table in (STANDARDIZED, CLASSIFIED):
        expected_df = table.conform(outputs[table.name])
        assert Counter(collect_tuples(warehouse.read(table))) == Counter(
            collect_tuples(expected_df)
        )
        for file in list_data_files(warehouse.path(table)):
            file_senders = pq.read_table(Path(warehouse.path(table), file))[
                "from_addr"
            ].to_pylist()
            assert file_senders == sorted(
                file_senders, key=lambda addr: (addr is not None, addr)
            )


def test_publish_preserves_standardized_rows_when_outputs_differ(grown, few_dir):
    ledger = Ledger(grown, few_dir)
    warehouse = Warehouse.temporary(grown)
    corrected_df = ledger.standardized.replace(address(3), address(9), "from_addr")
    outputs = {STANDARDIZED.name: corrected_df, CLASSIFIED.name: ledger.classified}
    publish.publish(warehouse, outputs, outputs)
    assert Counter(
        collect_tuples(warehouse.read(STANDARDIZED).drop("date"))
    ) == Counter(collect_tuples(corrected_df))


def test_publish_reads_written_table_once(grown, tmp_path):
    ledger = Ledger(
        grown, write_ledger(tmp_path, raw_transfers=map(transfer, range(100)))
    )
    warehouse = Warehouse.temporary(grown)
    outputs = {
        STANDARDIZED.name: ledger.standardized,
        CLASSIFIED.name: ledger.classified,
    }
    materialized = {name: materialize(df) for name, df in outputs.items()}
    # Four scans: sample, shuffle and copy the classified rows, and checksum the standardized rows.
    assert (
        count_rows_read(
            grown, lambda: publish.publish(warehouse, materialized, materialized)
        )
        == 4 * 100
    )


@pytest.mark.parametrize(("narrow", "wide"), [(0, 0), (0, 1), (1, 0), (1, 2), (2, 2)])
def test_materialized_outputs_preserve_nulls_and_duplicates(
    grown, tmp_path, arranged, narrow, wide
):
    raw = [
        transfer(1),
        transfer(2, tx_hash=None, ts=None, to_addr=None, source_file=None),
    ]
    first_ledger = Ledger(
        grown, write_ledger(tmp_path / "first", raw_transfers=raw * narrow)
    )
    second_ledger = Ledger(
        grown, write_ledger(tmp_path / "second", raw_transfers=raw * wide)
    )
    warehouse = Warehouse.temporary(grown)
    outputs = {
        STANDARDIZED.name: first_ledger.standardized,
        CLASSIFIED.name: second_ledger.classified,
    }
    publish.publish(
        warehouse, {name: materialize(df) for name, df in outputs.items()}, outputs
    )
    assert has_binary_shuffle(arranged[STANDARDIZED.name]) == (narrow != wide)
    for table in (STANDARDIZED, CLASSIFIED):
        expected_df = table.conform(outputs[table.name])
        assert Counter(collect_tuples(warehouse.read(table))) == Counter(
            collect_tuples(expected_df)
        )


def test_computed_outputs_are_not_rescanned_for_comparison(grown, tmp_path):
    ledger = Ledger(
        grown, write_ledger(tmp_path, raw_transfers=map(transfer, range(100)))
    )
    warehouse = Warehouse.temporary(grown)
    outputs = publish.compute_outputs(ledger)
    table_names = [STANDARDIZED.name, CLASSIFIED.name]
    assert (
        count_rows_read(grown, lambda: publish.publish(warehouse, outputs, table_names))
        < 4 * 100
    )


@pytest.mark.parametrize(("copies", "memory"), [(0, 10**6), (2, 10**6), (2, 1)])
def test_computed_outputs_preserve_nulls_and_duplicates(
    grown, tmp_path, copies, memory
):
    raw = [transfer(1, from_addr=addr) for addr in EDGE_CASE_STRINGS] + [
        transfer(2, tx_hash=None, ts=None)
    ]
    labels = [
        {"address": addr, "label": label}
        for addr in EDGE_CASE_STRINGS
        for label in ("CEX", "BRIDGE")
    ]
    grown.conf.set(LOOKUP_MEMORY_SETTING, memory)
    input_dir = write_ledger(
        tmp_path, raw_transfers=raw * copies, address_labels=labels
    )
    ledger = Ledger(grown, input_dir)
    warehouse = Warehouse.temporary(grown)
    publish.publish(warehouse, publish.compute_outputs(ledger))
    expected_df = STANDARDIZED.conform(ledger.standardized)
    assert Counter(collect_tuples(warehouse.read(STANDARDIZED))) == Counter(
        collect_tuples(expected_df)
    )


def test_mismatched_copy_is_never_published(grown, few_dir, monkeypatch):
    ledger = Ledger(grown, few_dir)
    warehouse = Warehouse.temporary(grown)
    warehouse.replace(STANDARDIZED, ledger.standardized.limit(1))
    outputs = {
        STANDARDIZED.name: ledger.standardized.limit(2),
        CLASSIFIED.name: ledger.classified,
    }
    original_arrange = Warehouse._arrange

    def fail_after_copy(warehouse, table, df):
        if table is STANDARDIZED:
            raise InterruptedError
        return original_arrange(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "_arrange", fail_after_copy)
    with pytest.raises(InterruptedError):
        publish.publish(warehouse, outputs, outputs)
    assert warehouse.read(STANDARDIZED).count() == 1
    assert not warehouse.exists(CLASSIFIED)


@pytest.mark.parametrize(
    "name",
    [
        "tables_publish",
        "sql_guarded_run",
    ],
)
def test_labels_exceeding_memory_are_not_rejoined_per_table(
    grown, few_dir, arranged, name
):
    grown.conf.set(LOOKUP_MEMORY_SETTING, 1)
    get_all_queries()[name](grown, few_dir)
    assert not any(
        "Join" in plan(arranged[table.name])
        for table in (CLASSIFIED, tables.DAILY_FLOWS)
    )


def test_retry_does_not_shuffle_accepted_transfers_by_key(
    grown, tmp_path, shuffle_joins
):
    raw = [transfer(1), transfer(2, token_address=CEDAR)]
    ledger = Ledger(grown, write_ledger(tmp_path, raw_transfers=raw))
    warehouse = Warehouse.temporary(grown)
    ledger_without_cedar = ledger.with_inputs(
        token_configs=ledger.tokens.where("symbol != 'cedar'")
    )
    flows.replace_outputs(ledger_without_cedar, warehouse, ledger.raw_transfers)
    assert corrections.retry_quarantine(ledger, warehouse) == 1
    assert warehouse.read(tables.CLASSIFIED_STAGE).count() == 2
    assert not any("tx_hash" in dtype for _, dtype in shuffle_joins)


def stage_without_cedar(ledger: Ledger) -> Warehouse:
    warehouse = Warehouse.temporary(ledger.spark)
    ledger_without_cedar = ledger.with_inputs(
        token_configs=ledger.tokens.where(f"token_address != '{CEDAR}'")
    )
    flows.replace_outputs(ledger_without_cedar, warehouse, ledger.raw_transfers)
    return warehouse


def test_retry_reads_accepted_transfers_only_for_published_flows(grown, tmp_path):
    raw = [*map(transfer, range(1000)), transfer(1000, token_address=CEDAR)]
    ledger = Ledger(grown, write_ledger(tmp_path, raw_transfers=raw))
    warehouse = stage_without_cedar(ledger)
    publish.publish(warehouse, publish.read_stored_outputs(warehouse))
    assert (
        count_rows_read(grown, lambda: corrections.retry_quarantine(ledger, warehouse))
        < 2 * 1000
    )
    for table in (tables.DAILY_FLOWS, tables.FLOWS_STAGE):
        assert Counter(collect_tuples(warehouse.read(table))) == Counter(
            collect_tuples(ledger.daily_flows)
        )


@pytest.mark.parametrize("symbol", ["alder", None])
def test_retry_aggregates_edge_case_rows_with_shared_or_null_symbol(
    spark, tmp_path, symbol
):
    null_fields = {
        "tx_hash": None,
        "log_index": None,
        "from_addr": None,
        "amount_raw": None,
    }
    quarantined = [
        transfer(1, token_address=CEDAR.upper()),
        transfer(2, token_address=CEDAR, **null_fields),
    ]
    raw = [
        transfer(1),
        transfer(3, ts=None),
        transfer(4, token_address=None),
        *quarantined,
    ] * 2
    ledger = Ledger(spark, write_ledger(tmp_path, raw_transfers=raw))
    ledger = ledger.with_inputs(
        token_configs=ledger.tokens.replace("cedar", symbol, "symbol")
    )
    warehouse = stage_without_cedar(ledger)
    assert [corrections.retry_quarantine(ledger, warehouse) for _ in range(2)] == [4, 0]
    for stage, expected_df in {
        tables.CLASSIFIED_STAGE: ledger.classified,
        tables.FLOWS_STAGE: ledger.daily_flows.dropna(subset="date"),
    }.items():
        assert Counter(collect_tuples(warehouse.read(stage))) == Counter(
            collect_tuples(stage.conform(expected_df))
        )


def test_retry_reaggregates_all_tokens_after_interrupted_job(spark, tmp_path):
    raw = [
        transfer(1),
        transfer(2, token_address=CEDAR),
        transfer(3, source_file="late"),
    ]
    ledger = Ledger(spark, write_ledger(tmp_path, raw_transfers=raw))
    early_df, late_df = (
        ledger.raw_transfers.where(f"source_file {op} 'late'") for op in ("!=", "=")
    )
    warehouse = stage_without_cedar(ledger.with_inputs(raw_transfers=early_df))
    with pytest.raises(InterruptedError), warehouse.changing(*flows.OUTPUTS):
        flows.stage_files(ledger, warehouse, late_df)
        raise InterruptedError
    assert corrections.retry_quarantine(ledger, warehouse) == 1
    staged_df = warehouse.read(tables.FLOWS_STAGE)
    assert Counter(collect_tuples(staged_df)) == Counter(
        collect_tuples(ledger.daily_flows)
    )


def test_stage_files_materializes_once(grown, few_dir, arranged):
    ledger = Ledger(grown, few_dir)
    flows.stage_files(ledger, Warehouse.temporary(grown), ledger.raw_transfers)
    sources = {
        frozenset(arranged[stage.name].inputFiles()) for stage in flows.TRANSFER_STAGES
    }
    assert len(sources) == 1


@pytest.mark.parametrize(
    "name",
    [
        "daily_flows_reload",
        "transfers_label",
        "transfers_classify",
        "risk_tables_build",
        "stream_classified_transfers",
        "risk_scores",
        "stream_outflow_windows",
        "transfers_range_read",
        "outflow_velocity",
    ],
)
def test_in_memory_lookups_do_not_shuffle_transfers(
    grown, few_dir, shuffle_joins, name
):
    get_all_queries()[name](grown, few_dir)
    assert ADDRESS_COLUMNS.isdisjoint(dict(shuffle_joins))


def test_restate_labels_does_not_shuffle_transfers_by_address(
    grown, few_dir, shuffle_joins
):
    ledger = Ledger(grown, few_dir)
    warehouse = Warehouse.temporary(grown)
    stale_ledger = ledger.with_inputs(
        address_labels=ledger.labels.replace("DEX_POOL", "CEX")
    )
    warehouse.replace_all(
        {
            CLASSIFIED: stale_ledger.classified,
            tables.DAILY_FLOWS: stale_ledger.daily_flows,
        }
    )
    changes_df = corrections.restate_labels(ledger, warehouse).select(
        "direction", "rows_in", "rows_out"
    )
    assert sorted(collect_tuples(changes_df)) == [
        ("CEX_OUT", 0, 2),
        ("DEX_OUT", 2, 0),
        ("P2P", 0, 0),
    ]
    assert ADDRESS_COLUMNS.isdisjoint(dict(shuffle_joins))


@pytest.mark.parametrize(("memory", "full_passes"), [(10**6, 0), (1, 1)])
def test_restated_partitions_are_materialized_and_shuffled_only_if_labels_exceed_memory(
    grown, few_dir, arranged, monkeypatch, memory, full_passes
):
    ledger = Ledger(grown, few_dir)
    warehouse = Warehouse.temporary(grown)
    stale_ledger = ledger.with_inputs(
        address_labels=ledger.labels.replace("DEX_POOL", "CEX")
    )
    warehouse.replace_all(
        {
            CLASSIFIED: stale_ledger.classified,
            tables.DAILY_FLOWS: stale_ledger.daily_flows,
        }
    )
    expected_rows = Counter(collect_tuples(CLASSIFIED.conform(ledger.classified)))
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(corrections, "materialize", spy_materialize)
    grown.conf.set(LOOKUP_MEMORY_SETTING, memory)
    changes_df = corrections.restate_labels(ledger, warehouse).select(
        "direction", "rows_in", "rows_out"
    )
    assert sorted(collect_tuples(changes_df)) == [
        ("CEX_OUT", 0, 2),
        ("DEX_OUT", 2, 0),
        ("P2P", 0, 0),
    ]
    assert Counter(collect_tuples(warehouse.read(CLASSIFIED))) == expected_rows
    assert materialized_columns.count("tx_hash") == full_passes
    assert (
        len(re.findall(r"\bExchange", plan(arranged[CLASSIFIED.name]))) == full_passes
    )
    for file in list_data_files(warehouse.path(CLASSIFIED)):
        senders = pq.read_table(Path(warehouse.path(CLASSIFIED), file))[
            "from_addr"
        ].to_pylist()
        assert senders == sorted(senders)


def test_staged_partitions_use_table_compression_codec(spark, few_dir, warehouse):
    warehouse.replace(CLASSIFIED, Ledger(spark, few_dir).classified)
    warehouse.rewrite(CLASSIFIED, lambda df: df, warehouse.partitions(CLASSIFIED))
    footers = [
        pq.read_metadata(file) for file in Path(warehouse.root).rglob("part-*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == 12
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_labels_exceeding_memory_use_binary_join_keys(
    grown, ledger, awkward_dir, shuffle_joins
):
    grown.conf.set(LOOKUP_MEMORY_SETTING, 1)
    low_memory_ledger = Ledger(grown, awkward_dir)
    labeled_df = flows.label_by_file(low_memory_ledger, low_memory_ledger.standardized)
    assert shuffle_joins == [("from_addr", "binary"), ("to_addr", "binary")]
    assert Counter(collect_tuples(labeled_df)) == Counter(
        collect_tuples(ledger.labeled)
    )


def test_compare_stages_counts_distinct_packed_keys(spark):
    keys = [(tx_hash, 0, "export-0") for tx_hash in EDGE_CASE_STRINGS] * 2
    raw_df = create_literal_df(
        spark, keys, "tx_hash string, log_index int, source_file string"
    )
    counts_df = compare_stages({"raw": materialize(raw_df)}).select("distinct_logs")
    assert has_binary_shuffle(counts_df)
    assert collect_tuples(counts_df) == [(len(EDGE_CASE_STRINGS),)]


def test_daily_flows_shuffle_only_packed_hashes(grown, few_dir):
    totals_df = Ledger(grown, few_dir).daily_flows.select(
        "direction", "tx_count", "total_amount"
    )
    assert has_binary_shuffle(totals_df)
    assert "SortMergeJoin" not in plan(totals_df)
    assert sorted(collect_tuples(totals_df)) == [("DEX_OUT", 1, 2.0), ("P2P", 4, 4.0)]


def test_signing_requests_are_not_shuffled_by_address(grown, few_dir, shuffle_joins):
    ledger = Ledger(grown, few_dir)
    interval_schema = "effective_from timestamp, effective_to timestamp"
    advisor = SigningAdvisor(
        create_literal_df(
            grown, [], "token string, signal_hour timestamp, peg_score double"
        ),
        create_literal_df(
            grown, [(address(3), 0.9)], "address string, freeze_score double"
        ),
        create_literal_df(
            grown, [], f"address string, risk_source string, {interval_schema}"
        ),
    )
    warnings_df = advisor.decide(ledger.standardized).where("warn")
    assert collect_tuples(warnings_df.select("from_addr")) == [(address(3),)]
    assert ADDRESS_COLUMNS.isdisjoint(dict(shuffle_joins))


def test_reclustering_shuffles_packed_rows(spark, few_dir, warehouse, arranged):
    classified_df = Ledger(spark, few_dir).classified
    for _ in range(2):
        warehouse.append(CLASSIFIED, classified_df)
    rows_before = Counter(collect_tuples(warehouse.read(CLASSIFIED)))
    assert recluster(warehouse, CLASSIFIED)
    assert has_binary_shuffle(arranged[CLASSIFIED.name])
    assert Counter(collect_tuples(warehouse.read(CLASSIFIED))) == rows_before


def test_price_lookup_and_deduplication_share_one_shuffle(grown, few_dir):
    features_df = Ledger(grown, few_dir).features
    assert not re.search(
        "Exchange hashpartitioning.*(tx_hash|_addr)", plan(features_df)
    )
    assert features_df.count() == 5


def test_velocity_and_deduplication_share_one_packed_shuffle(
    grown, few_dir, monkeypatch
):
    captured_dfs, original_sized = [], velocity.sized

    def spy_sized(df):
        captured_dfs.append(df)
        return original_sized(df)

    monkeypatch.setattr(velocity, "sized", spy_sized)
    velocity_df = get_all_queries()["outflow_velocity"](grown, few_dir)
    (transfers_df,) = captured_dfs
    assert not re.search(
        "Exchange hashpartitioning.*tx_hash", plan(transfers_df) + plan(velocity_df)
    )
    assert dict(transfers_df.dtypes)["tx_hash"] == "binary"
    actual_rows = collect_tuples(
        velocity_df.select("tx_hash", "dex_out_5m", "dex_in_5m")
    )
    assert sorted(actual_rows) == [(transfer(n)["tx_hash"], 0.2, 0.0) for n in range(5)]
