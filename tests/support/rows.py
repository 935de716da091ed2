"""Builders for small test input tables. All addresses, hashes and tokens are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ledgerflow.sources.inputs import INPUT_SCHEMAS


def address(number: int) -> str:
    return f"0x{number:040x}"


def word(number: int) -> str:
    return f"{number % 2**256:064x}"


def topic(number: int) -> str:
    return f"0x{word(number)}"


def data(*numbers: int) -> str:
    return "0x" + "".join(map(word, numbers))


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


ALDER, BIRCH, CEDAR, OPAL, MOSS, STRAY = (address(0xAA00 + n) for n in range(6))
AGGREGATORS = [address(0xBB00 + n) for n in range(7)]
PROXIES = [address(0xCC00 + n) for n in range(4)]
POOLS = [address(0xDD00 + n) for n in range(6)]

_EVENT_KINDS = {
    "swap": ("swap", None),
    "sync": ("sync", None),
    "approval": ("approval", None),
    "answer_updated": ("answer_updated", None),
    "new_transmission": ("new_transmission", None),
    "answer_indexed": ("answer_indexed", None),
    "aggregator_updated": ("aggregator_updated", None),
    "listed": ("freeze", "blacklist_on"),
    "released": ("freeze", "blacklist_off"),
    "destroyed": ("freeze", None),
    "paused": ("pause", "other"),
}
TOPICS = {name: topic(0xEE00 + index) for index, name in enumerate(_EVENT_KINDS)}

CONFIGS = {
    "token_configs": [
        (ALDER, "alder", None, 6, "alder_usd", True, True),
        (BIRCH, "birch", None, 0, "birch_usd", True, True),
        (CEDAR, "cedar", None, 18, "alder_usd", True, False),
        (OPAL, "wopal", "opal", 18, "opal_usd", False, False),
        (MOSS, "moss", "Opal", 8, None, True, False),
    ],
    "oracle_feeds": [
        (AGGREGATORS[0], "alder_usd", 8, PROXIES[0]),
        (AGGREGATORS[1], "birch_usd", 18, PROXIES[1]),
        (AGGREGATORS[2], "opal_usd", None, PROXIES[2]),
        (AGGREGATORS[3], "slate_usd", 0, PROXIES[2]),
        (AGGREGATORS[4], "quiet_usd", 8, PROXIES[3]),
    ],
    "pool_configs": [
        ("b_second_entry", POOLS[0], 100, "birch", 0, "alder", 6),
        ("a_first_entry", POOLS[0].replace("dd", "DD"), None, "ALDER", 6, "Birch", 0),
        ("volatile", POOLS[1], 500, "OPAL", None, ALDER.replace("aa", "AA"), 6),
        ("stray_address", POOLS[2], 3000, STRAY, 9, "cedar", 18),
        ("unknown_symbol", POOLS[3], 3000, "STRAY", 18, "birch", 0),
        ("no_feed", POOLS[4], 3000, "moss", 8, "cedar", None),
        ("planned", "", 500, "alder", 6, "birch", 0),
        ("draft", None, None, None, None, None, None),
    ],
    "event_topics": [
        (TOPICS[name], *classification) for name, classification in _EVENT_KINDS.items()
    ],
}


def to_arrow_table(table_name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Convert rows to an Arrow table using the input table's declared schema."""
    schema_ddl = INPUT_SCHEMAS[table_name].replace(" timestamp", " timestamptz")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE t ({schema_ddl.replace('array<string>', 'string[]')})"
    )
    schema = connection.sql("FROM t").to_arrow_table().schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_file(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_ledger(output_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to ``output_dir``; omitted tables use ``CONFIGS`` or are empty."""
    for name in INPUT_SCHEMAS:
        write_file(
            output_dir / f"{name}.parquet",
            to_arrow_table(name, (CONFIGS | tables).get(name, [])),
        )
    return str(output_dir)


def transfer(number: int, **changes: object) -> dict:
    """Build a raw transfer of one alder token, with ``changes`` overriding the defaults."""
    return {
        "tx_hash": topic(number),
        "log_index": 0,
        "ts": utc("2023-03-10 12:00"),
        "block_number": 100,
        "token_address": ALDER,
        "from_addr": address(1),
        "to_addr": address(2),
        "amount_raw": "1000000",
        "source_file": "export-0",
    } | changes


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving row order, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def list_data_files(directory: str) -> set[str]:
    """List data files recursively. Spark never reuses a file name, so a rewrite changes this set."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }
