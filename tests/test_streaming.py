"""Test that streams converge to the expected rows regardless of batch boundaries or restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow import Ledger, Warehouse
from ledgerflow.plans import models
from ledgerflow.risk.model import RiskModel
from ledgerflow.sources import tables
from ledgerflow.streaming import logs, signing, transfers
from ledgerflow.streaming.settings import Arrivals
from tests.support import rows
from tests.support.comparison import assert_same_rows
from tests.support.rows import STRAY, to_arrow_table, transfer, write_file

STREAMS = {
    "stream_classified_transfers": (
        transfers.start_classifying,
        tables.CLASSIFIED_TRANSFERS,
    ),
    "stream_daily_flows": (transfers.start_daily_flows, tables.STREAMED_DAILY_FLOWS),
    "stream_outflow_windows": (transfers.start_outflow_windows, tables.OUTFLOW_WINDOWS),
    "stream_risk_alerts": (transfers.start_risk_alerts, tables.RISK_ALERTS),
    "stream_freeze_snapshot": (logs.start_freeze_snapshot, tables.FREEZE_SNAPSHOT),
    "stream_latest_prices": (logs.start_latest_prices, tables.LATEST_PRICES),
}


class FailingWarehouse(Warehouse):
    """Warehouse that fails a micro-batch after partially writing its transfers, logs or state."""

    def append(self, table, df):
        if "tx_hash" not in df.columns:
            return super().append(table, df)
        super().append(table, df.where("hash(tx_hash) % 2 = 0"))
        raise InterruptedError

    def upsert(self, table, df, key):
        super().upsert(table, df.where(f"hash({key[-1]}) % 2 = 0"), key)

    def rewrite(self, table, transform, partitions=None):
        super().rewrite(table, transform, partitions)
        raise InterruptedError


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_data_duplicates_and_batch_failure(
    either_spark, awkward_dir, expected, tmp_path, name
):
    ledger = Ledger(either_spark, awkward_dir)
    warehouse = Warehouse(either_spark, str(tmp_path / "warehouse"))
    start_stream, table = STREAMS[name]
    # The edge-case dataset is shuffled, so each batch has late rows and cross-batch duplicates.
    source = expected.table(
        "event_logs" if start_stream.__module__ == logs.__name__ else "raw_transfers"
    )
    batch_size = source.num_rows // 3
    input_dir = tmp_path / "inbox"
    config = Arrivals(str(input_dir), files_per_batch=1)

    write_file(input_dir / "0.parquet", source.slice(0, batch_size))
    start_stream(ledger, warehouse, config).awaitTermination()
    assert not warehouse.read(table).isEmpty()

    write_file(input_dir / "1.parquet", source.slice(batch_size, batch_size))
    write_file(input_dir / "2.parquet", source.slice(2 * batch_size))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start_stream(
            ledger, FailingWarehouse(ledger.spark, warehouse.root), config
        ).awaitTermination()
    start_stream(ledger, warehouse, config).awaitTermination()

    expected_table = expected.table(name)
    assert_same_rows(
        warehouse.read(table).select(expected_table.column_names), expected_table
    )


def test_running_stream_quarantines_once_and_cleans_up_scratch(
    ledger, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    scratch_dir = Path(ledger.spark.conf.get("spark.checkpoint.dir"))
    input_dir.mkdir()
    scratch_before = set(scratch_dir.glob("ledgerflow-*/*"))
    config = Arrivals(str(input_dir), interval="1 second")
    query = transfers.start_classifying(ledger, warehouse, config)
    try:
        for batch_number in (1, 2):
            records = [transfer(batch_number), transfer(9, token_address=STRAY)]
            write_file(tmp_path / "upload", to_arrow_table("raw_transfers", records))
            (tmp_path / "upload").rename(input_dir / f"{batch_number}.parquet")
            query.processAllAvailable()
            assert warehouse.read(tables.CLASSIFIED_TRANSFERS).count() == batch_number
            assert warehouse.read(tables.QUARANTINED_TRANSFERS).count() == 1
    finally:
        query.stop()
    assert set(scratch_dir.glob("ledgerflow-*/*")) == scratch_before


def test_missing_key_column_fails_stream_until_file_is_fixed(
    ledger, warehouse, tmp_path
):
    file = tmp_path / "inbox" / "one.parquet"
    table = to_arrow_table(
        "raw_transfers", [transfer(1, log_index=n) for n in range(2)]
    )
    write_file(file, table.drop_columns("log_index"))
    config = Arrivals(str(file.parent))
    with pytest.raises(StreamingQueryException, match="log_index in one.parquet"):
        transfers.start_classifying(ledger, warehouse, config).awaitTermination()
    write_file(file, table)
    transfers.start_classifying(ledger, warehouse, config).awaitTermination()
    assert warehouse.read(tables.CLASSIFIED_TRANSFERS).count() == 2


def test_log_stays_pending_across_restarts_until_block_arrives(
    spark, warehouse, tmp_path
):
    listed_topic = rows.TOPICS["listed"]
    event_ts = rows.utc("2025-06-01")
    freeze_logs = [
        (rows.topic(n), 0, n, event_ts, rows.ALDER, [listed_topic, rows.topic(n)], None)
        for n in (1, 2, 3)
    ]
    data_dir = rows.write_ledger(tmp_path / "inputs", event_logs=freeze_logs * 2)
    ledger = Ledger(spark, data_dir, paths={"chain_blocks": str(tmp_path / "blocks")})

    def collect_sorted(table, column="block_number"):
        return sorted(row[column] for row in warehouse.read(table).collect())

    batches = (
        ([(1, event_ts)], [1], [2, 3]),
        ([(2, event_ts), (3, rows.utc("2022-12-31"))], [1, 2], []),
    )
    for batch_number, (blocks, delivered, pending) in enumerate(batches):
        write_file(
            tmp_path / "blocks" / f"{batch_number}.parquet",
            to_arrow_table("chain_blocks", blocks),
        )
        for start_stream in (logs.start_log_intake, logs.start_freeze_snapshot):
            start_stream(
                ledger, warehouse, Arrivals(ledger.path("event_logs"))
            ).awaitTermination()
        assert collect_sorted(tables.DELIVERED_LOGS) == delivered
        assert collect_sorted(tables.FREEZE_SNAPSHOT, "last_update_block") == delivered
        assert (
            collect_sorted(tables.PENDING_LOGS)
            == collect_sorted(tables.PENDING_FREEZES)
            == pending
        )

    config = Arrivals(ledger.path("event_logs"))
    logs.start_freeze_snapshot(ledger, warehouse, config, buckets=1).awaitTermination()
    assert collect_sorted(tables.FREEZE_SNAPSHOT, "bucket") == [0, 0]


def test_signing_requests_are_decided_exactly_once_using_point_in_time_data(
    ledger, warehouse, expected, tmp_path
):
    experiments, scores = models.prepare_experiments(ledger), {}
    for name, experiment in experiments.items():
        model = RiskModel(
            -1.0, *(dict.fromkeys(experiment.features, value) for value in (0.1, 0.0))
        )
        models.save_model(warehouse, name, model)
        loaded_model = models.load_model(warehouse, name)
        scored_df = loaded_model.score(experiment.cases).select(
            *experiment.key, "score"
        )
        scores |= {row[:-1]: row[-1] for row in rows.collect_tuples(scored_df)}
    source = expected.table("raw_transfers")
    for batch_number, batch in enumerate(
        (source.slice(0, source.num_rows // 2), source)
    ):
        write_file(tmp_path / "inbox" / f"{batch_number}.parquet", batch)
        signing.start_signing_decisions(
            ledger,
            warehouse,
            Arrivals(str(tmp_path / "inbox")),
            0.45,
            experiments=experiments,
        ).awaitTermination()

    signals = expected.table("peg_hourly_signals").to_pylist()
    timeline = expected.table("address_risk_timeline").to_pylist()
    expected_rows = []
    for request in expected.table("unique_transfers").to_pylist():
        ts, token, addresses = (
            request["ts"],
            request["token"],
            (request["from_addr"], request["to_addr"]),
        )
        if request["is_stable"] and ts >= rows.utc("2023-03-01"):
            prior_hours = (
                s["hour_ts"]
                for s in signals
                if s["token"] == token and s["hour_ts"] < ts
            )
            hour = max(prior_hours, default=None)
            peg_score = scores.get((token, hour))
            freeze_score = max(
                (scores[addr,] for addr in addresses if (addr,) in scores), default=None
            )
            active_sources = (
                row["risk_source"]
                for row in timeline
                if row["address"] in addresses
                and row["effective_from"] < ts <= (row["effective_to"] or ts)
            )
            # The alphabetical order of risk source names happens to match their priority order.
            risk_source = max(active_sources, default=None)
            warn = (
                risk_source is not None
                or max(peg_score or 0, freeze_score or 0) >= 0.45
            )
            expected_rows.append(
                (
                    request["tx_hash"],
                    request["log_index"],
                    ts,
                    token,
                    hour,
                    peg_score,
                    freeze_score,
                    risk_source,
                    warn,
                )
            )
    decisions = warehouse.read(tables.SIGNING_DECISIONS)
    assert sorted(
        rows.collect_tuples(decisions.drop("seconds_to_decision", "date"))
    ) == sorted(expected_rows)
    assert (
        0
        < signing.compute_p95_decision_latency(decisions)
        < timedelta(minutes=10).total_seconds()
    )
