"""Catalog of stored tables with their schemas, partitioning and clustering."""

from dataclasses import replace

from pyspark.sql import functions as F

from ledgerflow.functions.names import safe_folder_name
from ledgerflow.functions.times import utc_date
from ledgerflow.sources.inputs import INPUT_SCHEMAS
from ledgerflow.sources.warehouse import PartitionMode, Table

# Recorded in the run manifest. Increment it when the schema of a transfer table changes.
SCHEMA_VERSION = "2"
SNAPSHOT_BUCKETS = 16

_RAW_SCHEMA = (
    "ts timestamp, tx_hash string, log_index bigint, token_address string, from_addr string,"
    " to_addr string, amount_raw string, block_number bigint"
)
_STANDARD_SCHEMA = (
    "ts timestamp, chain string, tx_hash string, log_index bigint, token string,"
    " token_address string, from_addr string, to_addr string, amount_raw string, decimals bigint,"
    " amount_norm double, block_number bigint"
)
_LABELED_SCHEMA = f"{_STANDARD_SCHEMA}, from_type string, to_type string"
_CLASSIFIED_SCHEMA = f"{_LABELED_SCHEMA}, category string, direction string"
_FLOW_KEY_SCHEMA = (
    "date date, chain string, token string, category string, direction string"
)
_FLOWS_SCHEMA = f"{_FLOW_KEY_SCHEMA}, tx_count bigint, total_amount double"
_LOG_SCHEMA = "block_number bigint, block_timestamp_utc timestamp, tx_hash string, log_index bigint"
_PAYLOAD_SCHEMA = "topics array<string>, data string"
_INTERVAL_SCHEMA = (
    "from_block bigint, to_block_excl bigint, from_ts timestamp, to_ts_excl timestamp"
)
_FEATURES_SCHEMA = (
    "tx_hash string, log_index bigint, block_number bigint, block_timestamp_utc timestamp,"
    " token string, amount_norm double, from_addr string, to_addr string, category string,"
    " direction string, direct_sanctions_risk boolean, freeze_event_risk boolean,"
    " oracle_deviation_bps decimal(38,9), liquidity_risk_score decimal(38,9)"
)
_SANCTIONS_SCHEMA = (
    "address string, source string, first_seen_ts timestamp, last_seen_ts timestamp,"
    " program string, collected_at timestamp"
)
_TRANSFER_CLUSTER_COLUMNS = ("token", "from_addr", "to_addr")


def _date_partitioned_table(
    name: str, schema: str, ts: str, cluster_by: tuple[str, ...] = ()
) -> Table:
    derived = {"date": lambda: utc_date(ts)}
    return Table(name, f"{schema}, date date", ("date",), cluster_by, derived=derived)


def _date_partitioned_log_table(name: str, schema: str, cluster_by: str) -> Table:
    return _date_partitioned_table(name, schema, "block_timestamp_utc", (cluster_by,))


def _file_partitioned_table(
    name: str, schema: str, partitions: PartitionMode, file_column: str = "source_file"
) -> Table:
    derived = {"source_file": lambda: safe_folder_name(file_column)}
    return Table(
        name, f"{schema}, source_file string", ("source_file",), (), partitions, derived
    )


def freeze_snapshot(buckets: int) -> Table:
    """Define the blacklist state table, hash-partitioned to keep partition rewrites cheap."""
    return Table(
        "freeze_snapshot",
        "token string, subject string, is_blacklisted boolean, last_update_block bigint,"
        " log_index bigint, tx_hash string, bucket bigint",
        ("bucket",),
        derived={"bucket": lambda: F.pmod(F.xxhash64("subject"), buckets)},
    )


# Export of raw transfers.
TRANSFER_EXTRACT = Table(
    "stable_transfers", f"chain string, token string, date date, {_RAW_SCHEMA}"
)
TRANSFER_EXPORT = Table("export", TRANSFER_EXTRACT.schema, ("chain", "token", "date"))

# Flow job outputs, partitioned by source file.
STANDARDIZED_STAGE = _file_partitioned_table("stage_std", _STANDARD_SCHEMA, "as_read")
LABELED_STAGE = _file_partitioned_table("stage_labeled", _LABELED_SCHEMA, "as_read")
CLASSIFIED_STAGE = _file_partitioned_table(
    "stage_classified", _CLASSIFIED_SCHEMA, "as_read"
)
QUARANTINE_STAGE = _file_partitioned_table(
    "stage_quarantine", f"{_RAW_SCHEMA}, reason string", "as_read"
)
FLOWS_STAGE = Table("stage_daily_flows", _FLOWS_SCHEMA)
FILE_FLOWS = Table(
    "stage_file_flows",
    f"{_FLOWS_SCHEMA}, source_file string, attempt bigint",
    derived=CLASSIFIED_STAGE.derived,
)

# Flow job run metadata.
FAILED_FILES = Table("failed_files", "file string, reason string")
SEEN_FILES = Table(
    "seen_files", "file string, version string, source_file string, content_hash string"
)
RUN_LOG = Table(
    "run_log", "logged_at timestamp, job string, level string, message string"
)
RUN_MANIFEST = Table(
    "run_manifest",
    "source_file string, status string, row_count bigint, good_rows bigint,"
    " quarantined_rows bigint, min_ts timestamp, max_ts timestamp, min_block bigint,"
    " max_block bigint, content_hash string, schema_version string",
)

# CSV ingestion.
CSV_TRANSFERS = _file_partitioned_table(
    "csv_std_transfers",
    f"file_name string, line_no bigint, {_STANDARD_SCHEMA}",
    "large",
    "file_name",
)
CSV_FAILED_FILES = Table("csv_failed_files", FAILED_FILES.schema)
CSV_REJECTED_LINES = Table("csv_rejected_lines", INPUT_SCHEMAS["transfer_csv_lines"])

# Published transfers and flows.
STANDARDIZED_TRANSFERS = _date_partitioned_table(
    "std_token_transfers",
    f"{_STANDARD_SCHEMA}, source_file string",
    "ts",
    _TRANSFER_CLUSTER_COLUMNS,
)
CLASSIFIED_TRANSFERS = _date_partitioned_table(
    "classified_transfers",
    f"{_CLASSIFIED_SCHEMA}, source_file string",
    "ts",
    _TRANSFER_CLUSTER_COLUMNS,
)
DAILY_FLOWS = Table(
    "daily_flows",
    _FLOWS_SCHEMA,
    ("date",),
    ("token", "category", "direction"),
    partitions="small",
)
ACTIVITY_SKETCHES = _file_partitioned_table(
    "activity_sketches",
    "date date, token string, row_count bigint, tx_sketch binary, address_sketch binary",
    "small",
)

# Dimensions.
BLOCKS = Table(
    "dim_blocks",
    "block_number bigint, block_timestamp_utc timestamp, block_date date, block_hour bigint",
)
TOKENS = Table("dim_tokens", INPUT_SCHEMAS["token_configs"])
TOKEN_FEEDS = Table("dim_token_oracles", "token_address string, feed_symbol string")
ORACLE_FEEDS = Table("dim_oracle_feeds", INPUT_SCHEMAS["oracle_feeds"])
POLICY_TOPICS = Table("dim_policy_topics", "topic0 string, policy_action string")
POOL_WHITELIST = Table(
    "pool_whitelist",
    "pool string, token0 string, token1 string, fee_tier bigint, decimals0 bigint,"
    " decimals1 bigint, source_key string, is_stable_pool boolean",
)
PROXY_TIMELINE = Table(
    "proxy_timeline", f"proxy string, aggregator string, {_INTERVAL_SCHEMA}"
)
SANCTIONS = Table("dim_sanctions_offchain", _SANCTIONS_SCHEMA)
SANCTIONS_LISTING = Table(
    "sanctioned_addresses", _SANCTIONS_SCHEMA, cluster_by=("address",)
)

# The raw layer: logs as extracted.
ORACLE_UPDATE_LOGS = _date_partitioned_log_table(
    "fact_oracle_prices_raw",
    f"feed_address string, {_LOG_SCHEMA}, data string",
    "feed_address",
)
ORACLE_LOGS = _date_partitioned_log_table(
    "fact_oracle_prices_raw_all",
    f"feed_address string, {_LOG_SCHEMA}, topic0 string, data string, data_bytes binary",
    "feed_address",
)
SWAP_LOGS = _date_partitioned_log_table(
    "fact_swaps_raw",
    f"pool_address string, {_LOG_SCHEMA}, {_PAYLOAD_SCHEMA}",
    "pool_address",
)
FREEZE_EVENTS = _date_partitioned_log_table(
    "fact_freeze_events",
    f"token string, event_sig string, subject string, action string, policy_action string, {_LOG_SCHEMA}",
    "subject",
)
AGGREGATOR_LOGS = _date_partitioned_table(
    "fact_aggregator_logs", INPUT_SCHEMAS["event_logs"], "block_timestamp", ("address",)
)
BACKFILLED_SLICES = Table(
    "backfilled_slices",
    "table_name string, slice_no bigint, first_day date, last_day date, load_no bigint",
)

# The decoded layer.
ORACLE_PRICES = _date_partitioned_table(
    "fact_oracle_prices",
    f"aggregator string, {_LOG_SCHEMA}, topic0 string, answer_raw_str string, updated_at_raw_str string,"
    " symbol string, decimals bigint, answer_raw decimal(38,0), price_scaled decimal(38,9)",
    "block_timestamp_utc",
    ("symbol",),
)
PRICE_HISTORY = _date_partitioned_log_table(
    "fact_price_history",
    f"proxy string, symbol string, aggregator string, event_kind string, {_LOG_SCHEMA},"
    " answer_raw decimal(38,0), updated_at_raw decimal(38,0), price_scaled decimal(38,9)",
    "symbol",
)
VALUED_SWAPS = _date_partitioned_log_table(
    "fact_swaps_usd",
    "pool string, block_timestamp_utc timestamp, tx_hash string, log_index bigint,"
    " amount0 decimal(38,0), amount1 decimal(38,0), price_token1_per_token0 double,"
    " token0_price_usd decimal(38,9), token1_price_usd decimal(38,9),"
    " amount0_norm decimal(38,9), amount1_norm decimal(38,9),"
    " amount0_usd decimal(38,9), amount1_usd decimal(38,9), notional_usd decimal(38,9)",
    "pool",
)

# The feature layer.
RISK_FEATURES = _date_partitioned_table(
    "v_prs_crs_features", _FEATURES_SCHEMA, "block_timestamp_utc", ("token",)
)
TRAINING_SET = Table("training_set", _FEATURES_SCHEMA)
FEATURE_DIFFERENCES = _date_partitioned_table(
    "feature_differences", f"build string, {_FEATURES_SCHEMA}", "block_timestamp_utc"
)

# Tables maintained by the streaming jobs, which also append to the published classified transfers.
STREAMED_DAILY_FLOWS = replace(DAILY_FLOWS, name="streamed_daily_flows")
QUARANTINED_TRANSFERS = _date_partitioned_table(
    "quarantined_transfers", f"{_RAW_SCHEMA}, reason string, source_file string", "ts"
)
FLOW_TRANSACTIONS = Table(
    "flow_transactions",
    f"{_FLOW_KEY_SCHEMA}, tx_hash string, batch_id bigint",
    ("date",),
)
BATCH_FLOWS = Table(
    "batch_flows", f"{_FLOWS_SCHEMA}, batch_id bigint", ("date",), partitions="small"
)
POOL_OUTFLOWS = _date_partitioned_table(
    "pool_outflows",
    "tx_hash string, log_index bigint, ts timestamp, token string, amount_norm double",
    "ts",
)
OUTFLOW_WINDOWS = Table(
    "outflow_windows",
    "token string, window_start timestamp, window_end timestamp, transfers bigint, outflow double,"
    " outflow_per_minute double, date date",
    ("date",),
    ("token", "window_start"),
    partitions="small",
    derived={"date": lambda: utc_date("window_start")},
)
RISK_ALERTS = _date_partitioned_table(
    "risk_alerts",
    "tx_hash string, log_index bigint, ts timestamp, token string, from_addr string,"
    " to_addr string, amount_norm double, direct_sanctions_risk boolean, is_blacklisted boolean,"
    " reason string",
    "ts",
)
SIGNING_DECISIONS = _date_partitioned_table(
    "signing_decisions",
    "tx_hash string, log_index bigint, ts timestamp, token string, signal_hour timestamp,"
    " peg_score double, freeze_score double, risk_source string, warn boolean,"
    " seconds_to_decision double",
    "ts",
)
DELIVERED_LOGS = _date_partitioned_log_table(
    "delivered_logs",
    f"source string, emitter string, {_LOG_SCHEMA}, {_PAYLOAD_SCHEMA}",
    "emitter",
)
PENDING_LOGS = Table(
    "pending_logs",
    "source string, emitter string, block_number bigint, tx_hash string, log_index bigint,"
    f" {_PAYLOAD_SCHEMA}",
)
ARRIVED_BLOCKS = Table(
    "arrived_blocks",
    "block_number bigint, block_timestamp_utc timestamp, million bigint",
    ("million",),
    derived={"million": lambda: F.expr("block_number DIV 1000000")},
)
PENDING_FREEZES = replace(PENDING_LOGS, name="pending_freezes")
FREEZE_BLOCKS = replace(ARRIVED_BLOCKS, name="freeze_blocks")
FREEZE_SNAPSHOT = freeze_snapshot(SNAPSHOT_BUCKETS)
LATEST_PRICES = Table(
    "latest_prices", f"symbol string, price_scaled decimal(38,9), {_LOG_SCHEMA}"
)

# Trained models and their test-set metrics.
MODELS = Table(
    "risk_models",
    "feature string, weight double, mean double, base_log_odds double, model string",
    ("model",),
    partitions="small",
)
MODEL_QUALITY = Table(
    "risk_model_quality",
    "model string, cases bigint, positives bigint, roc_auc double, pr_auc double,"
    " recall_at_1pct_fpr double, alert_threshold double",
    ("model",),
    partitions="small",
)

ALL_TABLES = tuple(
    table for table in list(globals().values()) if isinstance(table, Table)
)
