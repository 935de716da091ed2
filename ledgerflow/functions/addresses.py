"""Column functions for ledger addresses (``0x`` followed by 40 hex digits)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x" + "0" * 40
ADDRESS_PATTERN = "0x[0-9a-fA-F]{40}"


def is_zero_address(address: str) -> Column:
    """Check for the zero address, which is used for mints and burns. Returns false for null."""
    return F.expr(f"{address} <=> '{ZERO_ADDRESS}'")


def is_account(address: str) -> Column:
    """Check whether the address is a token holder, i.e. neither null nor the zero address."""
    return F.expr(f"{address} IS NOT NULL AND {address} != '{ZERO_ADDRESS}'")


def is_valid_address(address: str) -> Column:
    """Check whether the entire string matches the address pattern. Returns false for null."""
    return F.expr(f"coalesce({address}, '')").rlike(rf"\A{ADDRESS_PATTERN}\z")


def find_addresses(text: str) -> Column:
    """Extract all addresses from free text into an array, preserving order and case."""
    return F.expr(f"regexp_extract_all({text}, '{ADDRESS_PATTERN}', 0)")
