"""Tests for ingesting CSV transfers, sanctions lists and the pool whitelist."""

import csv
import logging
from pathlib import Path

import pytest

from ledgerflow.operators.frames import create_literal_df
from ledgerflow.plans import intake
from ledgerflow.pools.whitelist import build_whitelist
from ledgerflow.sources import tables
from ledgerflow.sources.files import read_lines
from ledgerflow.sources.inputs import INPUT_SCHEMAS
from tests.support.rows import ALDER, STRAY, address, collect_tuples, utc


def test_rejected_csv_files_are_retained_for_retry(spark, ledger, warehouse, tmp_path):
    header = "ts,tx_hash,token_address,from,to,amount_raw,block"
    files = {
        "good": f"{header}\n2023-03-10 12:00:00,0x1,{ALDER},0xA,0xB,2500000,7\n",
        "stray": f"{header}\nsoon,0x2,{ALDER},0xA,0xB,1000000,7\nsoon,0x3,{STRAY},0xA,0xB,30,7\n",
        "narrow": "tx_hash,from,to\n0x4,0xA,0xB\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)

    def read_amounts():
        return sorted(
            collect_tuples(
                warehouse.read(tables.CSV_TRANSFERS).select("tx_hash", "amount_norm")
            )
        )

    def read_failure_reasons():
        failures = warehouse.read(tables.CSV_FAILED_FILES).collect()
        return {file.split(".")[0]: reason for file, reason in failures}

    intake.ingest_csv_files(
        warehouse, read_lines(spark, f"{tmp_path}/*.csv"), ledger.tokens
    )
    assert read_amounts() == [("0x1", 2.5)]
    assert read_failure_reasons() == {
        "stray": "rows with unknown decimals: 1",
        "narrow": "missing columns: ts, amount_raw, block_number",
    }

    token_config = (STRAY, "stray", None, 1, None, False, False)
    tokens = ledger.tokens.union(
        create_literal_df(spark, [token_config], INPUT_SCHEMAS["token_configs"])
    )
    intake.ingest_csv_files(
        warehouse, warehouse.read(tables.CSV_REJECTED_LINES), tokens
    )
    assert read_amounts() == [("0x1", 2.5), ("0x2", 1.0), ("0x3", 3.0)]
    assert set(read_failure_reasons()) == {"narrow"}
    assert warehouse.read(tables.CSV_REJECTED_LINES).count() == 2


def test_merges_out_of_order_sanctions_downloads(spark, warehouse, tmp_path, caplog):
    # These sanctions entries are synthetic test data.
    downloads = {
        "2023-01-15": f'1,"A, LTD","{address(0xB).replace("b", "B")}; {address(0xA)}"\n',
        "2023-01-22": "1,no addresses left\n",
        "2023-01-01": f"{address(0xC)}\n\n2,x,y,z,{address(0xB)}\n",
    }
    for day, text in downloads.items():
        (tmp_path / f"{day}.csv").write_text(text)
        list_paths = {
            "sdn": f"{tmp_path}/{day}.csv",
            "consolidated": f"{tmp_path}/absent.csv",
        }
        with caplog.at_level(logging.WARNING):
            lines = intake.read_sanction_downloads(spark, list_paths, utc(day))
        intake.ingest_sanctions(warehouse, lines)

    assert "consolidated is missing" in caplog.text
    first_ts, second_ts, latest_ts = map(utc, sorted(downloads))
    assert sorted(collect_tuples(warehouse.read(tables.SANCTIONS))) == [
        (address(0xA), "OFAC", second_ts, second_ts, None, latest_ts),
        (address(0xB), "OFAC", first_ts, second_ts, None, latest_ts),
        (address(0xC), "OFAC", first_ts, first_ts, None, latest_ts),
    ]
    part_files = sorted(Path(warehouse.path(tables.SANCTIONS_LISTING)).glob("*.csv"))
    addresses = [
        row["address"]
        for file in part_files
        for row in csv.DictReader(file.read_text().split())
    ]
    assert addresses == [address(0xA), address(0xB), address(0xC)]


def test_empty_whitelist_does_not_overwrite_existing_table(ledger, warehouse):
    intake.publish_whitelist(warehouse, ledger.whitelist)
    invalid_pools = ledger.pool_configs.where(
        "source_key IN ('draft', 'planned', 'unknown_symbol')"
    )
    with pytest.raises(ValueError, match="no valid pool"):
        intake.publish_whitelist(
            warehouse, build_whitelist(invalid_pools, ledger.tokens)
        )
    assert warehouse.read(tables.POOL_WHITELIST).count() == 4
