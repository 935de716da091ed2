"""Pack hex hashes and addresses as binary to halve their shuffle size.

Spark's default shuffle codec only compresses repeated sequences, which random hex digits lack.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_COLUMNS = ("tx_hash", "from_addr", "to_addr")


def pack_hex(column: str) -> Column:
    """Losslessly encode a string column as binary. Only lowercase hex strings get shorter."""
    is_hex = F.col(column).rlike(r"\A0x[0-9a-f]*\z") & (F.octet_length(column) % 2 == 0)
    packed = F.expr(f"concat(X'01', unhex(substr({column}, 3)))")
    return F.when(is_hex, packed).otherwise(F.expr(f"concat(X'00', binary({column}))"))


def unpack_hex(column: str) -> Column:
    """Restore the original string from a column encoded by ``pack_hex``."""
    payload = f"substr({column}, 2)"
    return F.expr(
        f"IF(startswith({column}, X'01'), '0x' || lower(hex({payload})), string({payload}))"
    )


def _hex_columns(rows: DataFrame) -> list[str]:
    return [
        name for name, dtype in rows.dtypes if name in HEX_COLUMNS and dtype == "string"
    ]


def while_packed(
    rows: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle`` with the ``HEX_COLUMNS`` packed as binary, then unpack them."""
    hex_columns = _hex_columns(rows)
    shuffled = shuffle(rows.withColumns({name: pack_hex(name) for name in hex_columns}))
    return shuffled.withColumns({name: unpack_hex(name) for name in hex_columns})


def packed_sort_keys(rows: DataFrame, sort_columns: Iterable[str]) -> list[Column]:
    """Return sort keys that preserve the ``sort_columns`` ordering once ``rows`` is packed."""
    hex_columns = _hex_columns(rows)
    return [
        unpack_hex(name) if name in hex_columns else F.col(name)
        for name in sort_columns
    ]
