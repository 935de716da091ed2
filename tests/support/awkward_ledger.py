"""Generate a small random ledger with a high density of edge cases.

All data is synthetic, including the deliberately malformed strings. Timestamps fall on and near
day, hour and window boundaries; blocks share timestamps; numeric values reach the limits of their
types; and rows are heavily skewed toward a few addresses.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import rows
from tests.support.rows import (
    AGGREGATORS,
    POOLS,
    PROXIES,
    TOPICS,
    address,
    data,
    topic,
    utc,
)

_ANCHOR_DATES = (
    "2023-01-01",
    "2023-02-01",
    "2023-03-01",
    "2023-03-10",
    "2023-03-12",
    "2023-03-15",
)
_LATE_BOUNDARY_TIMESTAMPS = (
    "2025-12-31",
    "2025-12-31 00:00:00.000001",
    "2025-12-31 23:59:59",
    "2026-01-01",
)
_MINUTE_OFFSETS = (-1440, -30, 0, 5, 10, 30, 60, 360, 720, 1440)
_MICROSECOND_OFFSETS = (-1, 0, 0, 0, 1, 30_000_000)
_TOKENS = (
    (rows.ALDER,) * 4
    + (rows.BIRCH,) * 2
    + (rows.CEDAR, rows.OPAL, rows.MOSS, rows.STRAY)
)
_BOUNDARY_INTEGERS = (
    0,
    1,
    -1,
    2**64 - 1,
    2**64,
    -(2**64),
    10**38 - 1,
    1 - 10**38,
    10**38,
    -(10**38),
    2**255,
)
_EDGE_CASE_AMOUNTS = (
    None,
    "",
    "n/a",
    "1e6",
    "+5",
    "12\n",
    " 7",
    "٣",
    "-0",
    "007",
    "-35",
)
_LONGEST_AMOUNTS = ("9" * 78, "9" * 79)
_ADDRESS_TYPES = (
    "CEX",
    "DEX_POOL",
    "DEX_POOL",
    "DEX_ROUTER",
    "MALICIOUS",
    "USER",
    "cex",
    "É",
    None,
)
_CSV_HEADERS = (
    "ts,tx_hash,log_index,token_address,from_addr,to_addr,amount_raw,block_number",
    "block,to,from,from_addr,amount_raw,tx_hash,ts,decimals,token,memo",
    "ts,tx_hash,token_address,from,to,amount_raw,block,decimals",
    "TS, tx_hash,from,to,amount",
    "",
    None,
)
_CSV_TIMESTAMPS = (
    "2023-03-12 02:30:00",
    "2023-03-10T23:59:59Z",
    "2023-03-10 23:59:59 UTC",
    "2023-03-10T01:00:00+05:30",
    "2023-12-31 22:00:00-08:00",
    "2023-02-30 10:00:00",
    "2023-03-10 24:00:00",
    "2023-03-10 10:00:60",
    "2023-03-10 10:00:00+01:60",
    "2023-03-10 10:00:00.5",
    "2023-03-10",
    "pending",
    "",
)


class _LedgerGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        timestamps = sorted(
            [*(self.time() for _ in range(110)), *map(utc, _LATE_BOUNDARY_TIMESTAMPS)]
        )
        self.blocks = [(1000 + 3 * index, ts) for index, ts in enumerate(timestamps)]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self):
        offset = timedelta(
            minutes=self.pick(_MINUTE_OFFSETS),
            microseconds=self.pick(_MICROSECOND_OFFSETS),
        )
        return utc(self.pick(_ANCHOR_DATES)) + offset

    def any_case(self, hex_string: str) -> str:
        return (
            hex_string[:2] + hex_string[2:].upper() if self.chance(0.2) else hex_string
        )

    def holder(self) -> int:
        return 0xF0 + self.random.randrange(self.pick((2, 8, 30, 300)))

    def party(self) -> str | None:
        if self.chance(0.15):
            return self.pick(
                (None, address(0), address(0), "0xabc", f"{address(0xF0)} ", "")
            )
        return self.any_case(address(self.holder()))

    def amount(self) -> str | None:
        if self.chance(0.1):
            return self.pick(_EDGE_CASE_AMOUNTS + _LONGEST_AMOUNTS)
        random_amount = self.random.randrange(10 ** self.pick((3, 9, 20, 26)))
        return str(self.pick((10_000, 9_999, random_amount)))

    def number(self, default: int) -> int:
        return self.pick(_BOUNDARY_INTEGERS) if self.chance(0.12) else default

    def damaged(self, hex_string: str) -> str | None:
        if self.chance(0.85):
            return self.any_case(hex_string)
        truncated = (hex_string[2:], hex_string[:-1], hex_string[:-2])
        return self.pick(
            (None, "", "0x", *truncated, f"{hex_string}zz", f"{hex_string}0\n")
        )

    def with_copies(self, records: list) -> list:
        records = (
            records
            + self.random.choices(records, k=len(records) // 10)
            + records[:1] * 20
        )
        self.random.shuffle(records)
        return records

    def transfers(self) -> list[tuple]:
        records = []
        for log_index in range(600):
            block, ts = self.pick(self.blocks)
            tx_hash = topic(self.random.randrange(self.pick((2, 60, 900))))
            token = self.any_case(self.pick(_TOKENS))
            source_file = f"export-{self.random.randrange(23):02}"
            parties = (self.party(), self.party())
            records.append(
                (
                    tx_hash,
                    log_index,
                    ts,
                    block,
                    token,
                    *parties,
                    self.amount(),
                    source_file,
                )
            )
        unknown_token_transfer = rows.transfer(
            5000, token_address=rows.STRAY, source_file="export-00-stray"
        )
        return self.with_copies([*records, unknown_token_transfer])

    def price_event(self) -> tuple:
        emitter = self.pick(
            [*AGGREGATORS[:2] * 3, *AGGREGATORS[2:4], *AGGREGATORS[5:], PROXIES[0]]
        )
        price_bps = self.pick(
            (10_000, 10_000, 10_001, 9_999, 9_951, 9_950, 10_050, 9_000, 18_765_432)
        )
        answer = (
            price_bps * 10**14 + self.pick((0, 5 * 10**8))
            if emitter == AGGREGATORS[1]
            else 0
        )
        answer = self.number(
            answer or price_bps * 10**4 * self.pick((1,) * 20 + (-1, 10**26))
        )
        kind = self.pick(
            ("answer_updated", "answer_updated", "new_transmission", "answer_indexed")
        )
        if kind == "answer_indexed":
            return (
                emitter,
                [TOPICS[kind], self.damaged(topic(answer))],
                data(1_678_000_000),
            )
        return (
            emitter,
            [TOPICS[kind], topic(1)],
            data(answer, self.number(1_678_000_000)),
        )

    def proxy_event(self) -> tuple:
        aggregator_topic = self.any_case(topic(int(self.pick(AGGREGATORS), 16)))
        return (
            self.pick(PROXIES[:3]),
            [TOPICS["aggregator_updated"], topic(0), aggregator_topic],
            "0x",
        )

    def swap_event(self) -> tuple:
        amounts = (
            self.random.randrange(-(10**n), 10**n) for n in (self.pick((9, 22)), 14)
        )
        sqrt_price_x96 = self.random.randrange(2**95, 2**97)
        words = (
            *amounts,
            sqrt_price_x96,
            self.random.randrange(6) * 10**18,
            self.random.randrange(-9, 9),
        )
        return (
            self.pick(POOLS[:2] + POOLS),
            [TOPICS["swap"]],
            data(*map(self.number, words)),
        )

    def sync_event(self) -> tuple:
        reserves = (self.number(self.pick((0, 10**7, 3 * 10**21))) for _ in range(2))
        return self.pick(POOLS), [TOPICS["sync"]], data(*reserves)

    def freeze_event(self) -> tuple:
        event_topic = TOPICS[
            self.pick(("listed", "listed", "released", "destroyed", "paused"))
        ]
        address_topics = self.pick(
            ([self.any_case(topic(self.holder()))],) * 3 + ([], [None])
        )
        return (
            self.pick(_TOKENS),
            [event_topic, *address_topics],
            self.pick((data(self.holder(), 5), "0x")),
        )

    def approval_event(self) -> tuple:
        owner_spender_topics = [
            self.any_case(topic(0xF0 + self.random.randrange(2))) for _ in range(2)
        ]
        allowance = self.pick((0, 7, 69, 70, 700, 10**76, 10**77, 10**77 - 1, -1, -1))
        return (
            self.pick(_TOKENS),
            [TOPICS["approval"], *owner_spender_topics],
            data(allowance),
        )

    def other_event(self) -> tuple:
        return (
            self.pick(AGGREGATORS),
            [topic(self.random.randrange(90))],
            data(*_BOUNDARY_INTEGERS),
        )

    def logs(self) -> list[tuple]:
        event_counts = {
            self.price_event: 350,
            self.proxy_event: 25,
            self.swap_event: 200,
            self.sync_event: 40,
            self.freeze_event: 200,
            self.approval_event: 90,
            self.other_event: 40,
        }
        records = []
        for make_event, count in event_counts.items():
            # Exclude prices from the late boundary blocks so the hourly series does not span years.
            is_oracle = make_event in (self.price_event, self.other_event)
            blocks = (
                self.blocks[: -len(_LATE_BOUNDARY_TIMESTAMPS)]
                if is_oracle
                else self.blocks
            )
            for _ in range(count):
                block, ts = self.pick(blocks)
                emitter, topics, payload = make_event()
                records.append(
                    (
                        topic(10_000 + len(records)),
                        self.random.randrange(3),
                        block,
                        self.time() if self.chance(0.05) else ts,
                        None if self.chance(0.02) else self.any_case(emitter),
                        (
                            topics[: self.random.randrange(3)]
                            if self.chance(0.06)
                            else topics
                        ),
                        self.damaged(payload),
                    )
                )
        return self.with_copies(records)

    def labels(self) -> list[tuple]:
        def make_label() -> tuple:
            updated_at = None if self.chance(0.15) else utc(self.pick(_ANCHOR_DATES))
            return (
                self.party(),
                self.pick(_ADDRESS_TYPES),
                self.pick(_ADDRESS_TYPES),
                "community",
                updated_at,
            )

        pool_label = (address(0xF1), "a pool", "DEX_POOL", "manual", utc("2024-01-01"))
        return self.with_copies([*(make_label() for _ in range(120)), pool_label])

    def sanction_lines(self) -> list[tuple]:
        def make_line() -> str | None:
            first_addr, second_addr = (
                self.any_case(address(self.holder() + 2)) for _ in range(2)
            )
            entry = f'7,"X, LTD","{first_addr}; {second_addr}"'
            return self.pick(
                (entry, f"{first_addr}ff{second_addr}", first_addr[:-1], "", None)
            )

        return [
            (list_name, utc(day), line_no, make_line())
            for list_name in ("sdn", "consolidated")
            for day in self.random.sample(_ANCHOR_DATES, 5)
            for line_no in range(self.pick((1, 6, 9)))
        ]

    def csv_lines(self) -> list[tuple]:
        column_generators = {
            "ts": lambda: self.pick(_CSV_TIMESTAMPS),
            "tx_hash": lambda: self.pick(("0xAB", "0xcd", "")),
            "token_address": lambda: self.any_case(
                self.pick(_TOKENS[:-1] * 4 + _TOKENS)
            ),
            "decimals": lambda: self.pick(
                ("6", "0", "06", "99") * 6 + ("100", "-1", "")
            ),
            "token": lambda: self.pick(("alder", "Other", "")),
            "amount_raw": lambda: (self.amount() or "").rstrip("\n"),
        }
        numeric_strings = ("7", "007", "-1", "1.0", "9" * 18, "9" * 19, "")
        records = []
        for file_index, header in enumerate([*_CSV_HEADERS[:3] * 4, *_CSV_HEADERS]):
            records.append((f"drop {file_index}.csv", 5, header))
            for line_no in range(7, 7 + self.pick((0, 6, 10))):
                line = ",".join(
                    column_generators.get(
                        column,
                        lambda: self.pick((*numeric_strings, self.party() or "")),
                    )()
                    for column in (header or "").split(",")
                )
                line = self.pick(
                    (line,) * 30 + (None, "", f"{line},surplus", line[:-12])
                )
                records.append((f"drop {file_index}.csv", line_no, line))
        self.random.shuffle(records)
        return records

    def readings(self) -> list[tuple]:
        prices = (
            None,
            *map(Decimal, ("0", "-1", "1", "1.000000000000000001", "1.02", "98765")),
        )
        return [
            (
                reading_id,
                self.any_case(self.pick(POOLS[:2])),
                self.time() + timedelta(seconds=self.pick((0, 0, 15, 150, -90_000))),
                self.pick(prices),
            )
            for reading_id in range(120)
        ]


def write_edge_case_ledger(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    generator = _LedgerGenerator(seed)
    return rows.write_ledger(
        output_dir,
        raw_transfers=generator.transfers(),
        event_logs=generator.logs(),
        chain_blocks=[block for block in generator.blocks if generator.chance(0.95)],
        address_labels=generator.labels(),
        sanction_lines=generator.sanction_lines(),
        transfer_csv_lines=generator.csv_lines(),
        pool_readings=generator.readings(),
    )
