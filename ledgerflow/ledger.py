"""A ledger's input tables and the derived DataFrames shared across jobs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.chain.blocks import build_block_dimension
from ledgerflow.chain.logs import deduplicate_logs, prefilter_logs, select_event_topics
from ledgerflow.compliance.freezes import blacklist_timeline, extract_freeze_events
from ledgerflow.compliance.risk_sources import resolve_risk_sources
from ledgerflow.compliance.sanctions import (
    build_listing_intervals,
    sanctioned_addresses,
)
from ledgerflow.functions.times import STUDY_PERIOD, Period
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.sizing import sized
from ledgerflow.oracles.prices import (
    decode_prices,
    extract_price_updates,
    select_oracle_logs,
)
from ledgerflow.oracles.proxies import build_proxy_timeline
from ledgerflow.pools.swaps import decode_swaps, select_swap_logs
from ledgerflow.pools.whitelist import build_whitelist, get_configured_pools
from ledgerflow.risk.features import build_features
from ledgerflow.risk.signals import aggregate_hourly_activity, compute_hourly_signals
from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.inputs import MANUAL_INPUT_COLUMNS, read_input
from ledgerflow.sources.scratch import lasting_scratch
from ledgerflow.transfers.classify import classify
from ledgerflow.transfers.flows import sum_daily_flows
from ledgerflow.transfers.labels import (
    address_types,
    label_transfers,
    build_type_history,
)
from ledgerflow.transfers.standardize import standardize


def _input_property(name: str) -> cached_property:
    return cached_property(lambda ledger: ledger.read(name))


@dataclass(frozen=True)
class Ledger:
    """Connects the library's transformations to the inputs in ``data_dir``, which load lazily.

    Each input is a ``<name>.parquet`` file or directory; manually maintained inputs may be
    ``<name>.csv``. ``paths`` overrides individual locations, and ``frames`` supplies DataFrames.
    ``period`` limits the log extracts and features. Blocks, prices and freeze events are needed
    for lookbacks, so they always cover the full ``history``.
    """

    spark: SparkSession
    data_dir: str
    period: Period = STUDY_PERIOD
    paths: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    raw_transfers = _input_property("raw_transfers")
    csv_lines = _input_property("transfer_csv_lines")
    logs = _input_property("event_logs")
    chain_blocks = _input_property("chain_blocks")
    labels = _input_property("address_labels")
    sanction_lines = _input_property("sanction_lines")
    pool_readings = _input_property("pool_readings")
    tokens = _input_property("token_configs")
    feeds = _input_property("oracle_feeds")
    pool_configs = _input_property("pool_configs")
    event_topics = _input_property("event_topics")

    def path(self, name: str) -> str:
        """Resolve the path of the named input table."""
        if name in self.paths:
            return self.paths[name]
        stem = f"{self.data_dir}/{name}"
        is_csv = (
            name in MANUAL_INPUT_COLUMNS
            and Location(self.spark, f"{stem}.csv").exists()
        )
        return f"{stem}.csv" if is_csv else f"{stem}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named input table with its declared schema."""
        if name in self.frames:
            return self.frames[name]
        return read_input(self.spark, name, self.path(name))

    def with_inputs(self, **frames: DataFrame) -> Self:
        """Return a copy of this ledger with the given DataFrames overriding its input tables."""
        return replace(self, frames={**self.frames, **frames})

    @property
    def history(self) -> Period:
        """The study period, extended to cover ``period``."""
        return self.period.spanning(STUDY_PERIOD)

    def topics(self, *kinds: str) -> DataFrame:
        """Return the signature topics (topic0) for the given event kinds."""
        return select_event_topics(self.event_topics, *kinds)

    def standardize_raw(self, raw: DataFrame) -> DataFrame:
        """Standardize raw transfers using this ledger's token configuration."""
        return standardize(raw, self.tokens)

    def classify_raw(self, raw: DataFrame) -> DataFrame:
        """Standardize, label and classify raw transfers using this ledger's tokens and labels."""
        return classify(label_transfers(self.standardize_raw(raw), self.address_types))

    def features_of(self, transfers: DataFrame) -> DataFrame:
        """Build risk features for standardized transfers using this ledger's lists and prices."""
        risk_inputs = (self.sanctions, self.freeze_events, self.prices)
        type_lookup = (
            None if "direction" in transfers.columns else address_types(self.labels)
        )
        return build_features(
            transfers, *risk_inputs, self.tokens, self.period, type_lookup
        )

    def contracts_of(self, source: str) -> DataFrame:
        """Return the contract addresses for a log source: ``oracle``, ``swaps`` or ``freezes``."""
        if source == "oracle":
            return self.feeds.selectExpr(
                "explode(array(aggregator, proxy)) AS contract"
            )
        if source == "swaps":
            return get_configured_pools(self.pool_configs).toDF("contract")
        return self.tokens.where("can_freeze").selectExpr("token_address AS contract")

    def with_logs_of(self, sources: Iterable[str], period: Period) -> Self:
        """Return a copy of this ledger with logs prefiltered for the given sources in one pass."""
        contracts = union_all(map(self.contracts_of, sources))
        filtered_logs = prefilter_logs(self.logs, contracts, self.blocks, period)
        return self.with_inputs(event_logs=sized(filtered_logs))

    def extract_price_updates(self, blocks: DataFrame) -> DataFrame:
        """Extract the configured aggregators' price updates, with timestamps from ``blocks``."""
        aggregators = self.feeds.select("aggregator")
        topics = self.topics("answer_updated")
        return extract_price_updates(
            self.logs, blocks, aggregators, topics, self.period
        )

    def extract_swap_logs(self, blocks: DataFrame) -> DataFrame:
        """Extract the configured pools' swap logs, with timestamps from ``blocks``."""
        return deduplicate_logs(self._select_swap_logs(blocks))

    def _select_swap_logs(self, blocks: DataFrame) -> DataFrame:
        pools = get_configured_pools(self.pool_configs)
        return select_swap_logs(
            self.logs, blocks, pools, self.topics("swap"), self.period
        )

    def extract_freeze_events(self, blocks: DataFrame) -> DataFrame:
        """Extract the configured tokens' freeze events, with timestamps from ``blocks``."""
        tokens = self.contracts_of("freezes")
        topics = self.freeze_topics
        return extract_freeze_events(self.logs, blocks, tokens, topics, self.period)

    def proxy_timeline(self, period: Period | None = None) -> DataFrame:
        """Build each proxy's aggregator timeline, optionally using only changes in ``period``."""
        proxies = self.feeds.select("proxy")
        topics = self.topics("aggregator_updated")
        return build_proxy_timeline(self.logs, proxies, topics, period)

    @cached_property
    def address_types(self) -> DataFrame:
        """The current type of each labeled address, resolved once for all steps and batches."""
        with lasting_scratch():
            return sized(address_types(self.labels))

    @cached_property
    def standardized(self) -> DataFrame:
        """The transfers of known tokens in the standard schema, plus ``source_file``."""
        return self.standardize_raw(self.raw_transfers)

    @cached_property
    def labeled(self) -> DataFrame:
        """The standardized transfers with sender and receiver address types."""
        return label_transfers(self.standardized, self.address_types)

    @cached_property
    def classified(self) -> DataFrame:
        """The labeled transfers with category and direction."""
        return classify(self.labeled)

    @cached_property
    def daily_flows(self) -> DataFrame:
        """Transaction counts and amounts per day, token and class."""
        return sum_daily_flows(self.classified)

    @cached_property
    def blocks(self) -> DataFrame:
        """The block dimension from the start of ``history`` onward."""
        return build_block_dimension(self.chain_blocks, self.history.start)

    @cached_property
    def oracle_logs(self) -> DataFrame:
        """The deduplicated oracle contract logs for the period."""
        return deduplicate_logs(select_oracle_logs(self.logs, self.feeds, self.period))

    @cached_property
    def prices(self) -> DataFrame:
        """The decoded oracle prices for the full history."""
        logs = select_oracle_logs(self.logs, self.feeds, self.history)
        return deduplicate_logs(decode_prices(logs, self.feeds))

    @cached_property
    def whitelist(self) -> DataFrame:
        """The validated pools."""
        return build_whitelist(self.pool_configs, self.tokens)

    @cached_property
    def swap_logs(self) -> DataFrame:
        """The raw swap logs of the configured pools."""
        return self.extract_swap_logs(self.blocks)

    @cached_property
    def swaps(self) -> DataFrame:
        """The decoded swaps."""
        return deduplicate_logs(decode_swaps(self._select_swap_logs(self.blocks)))

    @cached_property
    def freeze_topics(self) -> DataFrame:
        """The signature topics (topic0) of freeze events, with their policy actions."""
        return self.event_topics.where("event_kind = 'freeze'")

    @cached_property
    def freeze_events(self) -> DataFrame:
        """The full history of freeze events for tokens that have a blacklist."""
        tokens = self.contracts_of("freezes")
        topics = self.freeze_topics
        return extract_freeze_events(
            self.logs, self.blocks, tokens, topics, self.history
        )

    @cached_property
    def blacklist_timeline(self) -> DataFrame:
        """The blacklist status intervals per token and subject."""
        return blacklist_timeline(self.freeze_events)

    @cached_property
    def sanctions(self) -> DataFrame:
        """The addresses that have ever appeared on a sanctions list."""
        return sanctioned_addresses(self.sanction_lines)

    @cached_property
    def risk_timeline(self) -> DataFrame:
        """The highest-priority risk source flagging each address, as intervals."""
        listings = build_listing_intervals(self.sanction_lines)
        labels = build_type_history(self.labels)
        return resolve_risk_sources(self.blacklist_timeline, listings, labels)

    @cached_property
    def features(self) -> DataFrame:
        """One row of risk features per transfer."""
        return self.features_of(self.standardized)

    @cached_property
    def peg_signals(self) -> DataFrame:
        """Hourly peg signals and next-day outcomes."""
        activity = aggregate_hourly_activity(self.classified, self.tokens)
        return compute_hourly_signals(activity, self.prices, self.tokens)
