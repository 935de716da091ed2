"""Decoders for the 256-bit big-endian words of contract events.

Hex strings are decoded to binary once, then sliced into 32-byte words. Doubles and numbers of up to
38 digits are decoded with built-in expressions. Only the exact decimal string of a word (up to 78
digits) needs an Arrow UDF, which Spark prunes from plans that don't use it.
Malformed or truncated input returns null instead of raising an error.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD_BYTES = 32
MAX_UNSIGNED = 2**256 - 1
_LIMB = 2**64


def _hex_bytes_sql(text: str) -> str:
    digits = f"IF(startswith({text}, '0x'), substr({text}, 3), {text})"
    return f"IF(octet_length({text}) % 2 = 0, unhex({digits}), NULL)"


def _word_sql(payload: str, slot: int | str) -> str:
    in_bounds = (
        f"{slot} >= 0 AND octet_length({payload}) >= {WORD_BYTES} * ({slot} + 1)"
    )
    return f"IF({in_bounds}, substr({payload}, {WORD_BYTES} * {slot} + 1, {WORD_BYTES}), NULL)"


def _limb_sql(word: str, index: int, sql_type: str) -> str:
    """Build SQL for one of a word's four unsigned 64-bit limbs; index 0 is the most significant."""
    return f"CAST(conv(hex(substr({word}, {8 * index + 1}, 8)), 16, 10) AS {sql_type})"


def _topic_address_sql(topic: str) -> str:
    return f"concat('0x', lower(substr({topic}, 27)))"


def _price_ratio_sql(sqrt_price_x96: str) -> str:
    return f"power(double({sqrt_price_x96}) / {float(2**96)}D, 2)"


def _make_word_text_udf(signed: bool) -> Callable[[Column], Column]:
    """Create the UDF as a closure so it is serialized by value and executors need not import it."""

    def to_decimal_strings(words: pa.Array) -> pa.Array:
        strings = [
            None if word is None else str(int.from_bytes(word, signed=signed))
            for word in words.to_pylist()
        ]
        return pa.array(strings, pa.string())

    return F.arrow_udf(to_decimal_strings, StringType())


def decode_hex(text: str) -> Column:
    """Decode an even-length hex string, with an optional ``0x`` prefix, to binary."""
    return F.expr(_hex_bytes_sql(text))


def word_at(payload: str, slot: int | str) -> Column:
    """Return the word at zero-based index ``slot``, or null if it is missing or incomplete."""
    return F.expr(_word_sql(payload, slot))


def split_into_words(payload: str) -> Column:
    """Split the payload into an array of complete words, or return null if there are none."""
    starts = f"sequence(1, octet_length({payload}) - {WORD_BYTES - 1}, {WORD_BYTES})"
    words = f"transform({starts}, start -> substr({payload}, start, {WORD_BYTES}))"
    return F.expr(f"IF(octet_length({payload}) >= {WORD_BYTES}, {words}, NULL)")


def topic_to_word(topic: str) -> Column:
    """Decode a topic to a word, or return null unless it is ``0x`` followed by 64 hex digits."""
    is_topic = (
        f"startswith({topic}, '0x') AND octet_length({topic}) = {2 + 2 * WORD_BYTES}"
    )
    return F.expr(f"IF({is_topic}, unhex(substr({topic}, 3)), NULL)")


def word_to_decimal(word: str, *, signed: bool) -> Column:
    """Decode a word to an exact ``decimal(38,0)``, or null if it exceeds 38 digits.

    Values in range fit in the lower 128 bits; the upper bits are only sign extension. Both terms
    of each sum share the value's sign, so a term overflows only if the value does.
    """
    high, low = (_limb_sql(word, index, "DECIMAL(20,0)") for index in (2, 3))
    value_by_prefix = {
        "00" * 24: low,
        "00" * 16: f"try_add(try_multiply({high}, {_LIMB}), {low})",
    }
    if signed:
        value_by_prefix["FF" * 16] = (
            f"try_add(try_multiply({high} - {_LIMB - 1}, {_LIMB}), {low} - {_LIMB})"
        )
    cases = " ".join(
        f"WHEN substr({word}, 1, {len(prefix) // 2}) = X'{prefix}' THEN {value}"
        for prefix, value in value_by_prefix.items()
    )
    return F.expr(f"CASE {cases} END")


def word_to_double(word: str) -> Column:
    """Decode an unsigned word of any magnitude to a double."""
    terms = (
        f"{_limb_sql(word, i, 'DOUBLE')} * {float(_LIMB ** (3 - i))}D" for i in range(4)
    )
    return F.expr(" + ".join(terms))


def word_to_decimal_string(word: str, *, signed: bool) -> Column:
    """Decode a word of any magnitude to an exact decimal string."""
    return _make_word_text_udf(signed)(F.expr(word))


def word_to_address(word: str) -> Column:
    """Extract the lowercase address from the last 20 bytes of a word."""
    return F.expr(f"concat('0x', lower(hex(substr({word}, 13))))")


def topic_to_address(topic: str) -> Column:
    """Extract the lowercase address from a left-padded topic."""
    return F.expr(_topic_address_sql(topic))


def price_ratio(sqrt_price_x96: str) -> Column:
    """Compute a pool's price in base units from its Q96 fixed-point square root."""
    return F.expr(_price_ratio_sql(sqrt_price_x96))


DECODERS = (
    "hex_to_bytes",
    "hex_to_integer",
    "address_from_topic",
    "uint256_word",
    "int256_word",
    "price_ratio",
)


def register_decoders(spark: SparkSession) -> None:
    """Register ``DECODERS`` as temporary SQL functions. Integers are returned as exact strings."""
    spark.udf.register("unsigned_text", _make_word_text_udf(signed=False))
    spark.udf.register("signed_text", _make_word_text_udf(signed=True))
    digits = "nullif(IF(startswith(text, '0x'), substr(text, 3), text), '')"
    word = _word_sql("payload", "slot")
    definitions = {
        "hex_to_bytes(text STRING) RETURNS BINARY": _hex_bytes_sql("text"),
        "hex_to_integer(text STRING) RETURNS STRING": f"unsigned_text(unhex({digits}))",
        "address_from_topic(topic STRING) RETURNS STRING": _topic_address_sql("topic"),
        "uint256_word(payload BINARY, slot INT) RETURNS STRING": f"unsigned_text({word})",
        "int256_word(payload BINARY, slot INT) RETURNS STRING": f"signed_text({word})",
        "price_ratio(sqrt_price_x96 DOUBLE) RETURNS DOUBLE": _price_ratio_sql(
            "sqrt_price_x96"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
