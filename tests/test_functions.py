"""Tests for column functions, using Python's int, Decimal and datetime as the reference."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import addresses, decimals, times, words
from ledgerflow.functions.times import HOUR, Period
from ledgerflow.operators.frames import create_literal_df
from ledgerflow.transfers.csv_files import parse_timestamp
from tests.support.rows import address, data, topic, collect_tuples, utc

HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)
MAX_MONEY_VALUE = Decimal("9" * 29 + ".999999999")


def round_to_money(value: Decimal) -> Decimal | None:
    rounded = HIGH_PRECISION_CONTEXT.quantize(value, Decimal("1e-9"))
    return rounded if HIGH_PRECISION_CONTEXT.abs(rounded) <= MAX_MONEY_VALUE else None


def null_on_overflow(number: int) -> int | None:
    return number if abs(number) < 10**38 else None


def test_words_decode_exactly_at_every_bit_width(spark):
    rng = random.Random(0)
    bounds = [2**bits for bits in (0, 63, 64, 127, 128, 255)] + [10**38]
    numbers = [
        sign * (bound + delta)
        for bound in bounds
        for delta in (-1, 0, 1)
        for sign in (1, -1)
    ]
    numbers += [rng.choice((1, -1)) * rng.getrandbits(bits) for bits in range(1, 257)]
    unsigned = [number % 2**256 for number in numbers]
    decoded_df = create_literal_df(
        spark, [(n.to_bytes(32),) for n in unsigned], "word binary"
    ).select(
        words.word_to_decimal_string("word", signed=False).alias("a"),
        words.word_to_decimal_string("word", signed=True).alias("b"),
        words.word_to_decimal("word", signed=False).alias("c"),
        words.word_to_decimal("word", signed=True).alias("d"),
        words.word_to_double("word").alias("e"),
    )
    for number, row in zip(unsigned, collect_tuples(decoded_df), strict=True):
        signed = number - 2**256 if number >= 2**255 else number
        assert row[:2] == (str(number), str(signed))
        assert row[2:4] == (null_on_overflow(number), null_on_overflow(signed))
        assert row[4] == pytest.approx(float(number), rel=1e-15)


def test_decode_hex_returns_null_for_malformed_input(spark):
    cases = {"0xAb": b"\xab", "ab": b"\xab", "0x": b"", "": b""}
    cases |= dict.fromkeys(
        ["0XAB", "0xabc", "0xzz", "0x0x12", "0xa\n", "é", " 0xab ", None]
    )
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert dict(collect_tuples(df.select("text", words.decode_hex("text")))) == cases


def test_registered_decoders_are_callable_from_sql(spark):
    session = spark.newSession()
    words.register_decoders(session)
    log = (data(-5, 2**97) + "00", topic(0xAB))
    logs = create_literal_df(session, [log], "data string, topic string")
    expected = {
        "int256_word(hex_to_bytes(data), 0)": "-5",
        "uint256_word(hex_to_bytes(data), 0)": str(2**256 - 5),
        "uint256_word(hex_to_bytes(data), 2)": None,
        "uint256_word(hex_to_bytes(data), -1)": None,
        "price_ratio(uint256_word(hex_to_bytes(data), 1))": 4.0,
        "address_from_topic(upper(topic))": address(0xAB),
        "hex_to_integer('0xfff')": "4095",
        "hex_to_integer('0x')": None,
    }
    result_df = session.sql(f"SELECT {', '.join(expected)} FROM {{logs}}", logs=logs)
    assert list(result_df.first()) == list(expected.values())


def test_money_arithmetic_preserves_38_digit_precision(spark):
    rng = random.Random(0)

    def generate_amount() -> Decimal:
        unscaled = rng.choice((1, -1)) * rng.randrange(10 ** rng.randrange(1, 39))
        return HIGH_PRECISION_CONTEXT.scaleb(Decimal(unscaled), -9)

    half, epsilon = Decimal("0.5"), Decimal("1e-9")
    pairs = [(generate_amount(), generate_amount()) for _ in range(500)]
    pairs += [
        (epsilon, half),
        (-epsilon, half),
        (MAX_MONEY_VALUE, Decimal(1)),
        (MAX_MONEY_VALUE, epsilon),
    ]
    result_df = create_literal_df(
        spark, pairs, "a decimal(38,9), b decimal(38,9)"
    ).select(
        decimals.money_product("a", "b").alias("product"),
        decimals.money_signed_sum(("a", "a"), ("b", "1")).alias("sum"),
        decimals.peg_deviation_bps("a").alias("deviation"),
        decimals.scale_down("a", 4).alias("scaled"),
    )
    for (a, b), row in zip(pairs, collect_tuples(result_df), strict=True):
        assert row == (
            round_to_money(HIGH_PRECISION_CONTEXT.multiply(a, b)),
            round_to_money(
                HIGH_PRECISION_CONTEXT.add(HIGH_PRECISION_CONTEXT.abs(a), b)
            ),
            round_to_money(
                HIGH_PRECISION_CONTEXT.multiply(
                    HIGH_PRECISION_CONTEXT.abs(HIGH_PRECISION_CONTEXT.subtract(a, 1)),
                    10_000,
                )
            ),
            round_to_money(HIGH_PRECISION_CONTEXT.scaleb(a, -4)),
        )


@pytest.mark.parametrize(
    ("instant", "floor", "ceiling"),
    [
        ("2023-03-12 05:00:00.000001", "2023-03-12 05:00", "2023-03-12 06:00"),
        ("2023-01-01 00:00", "2023-01-01 00:00", "2023-01-01 00:00"),
        ("1969-12-31 23:59:59.5", "1969-12-31 23:00", "1970-01-01 00:00"),
    ],
)
def test_datetime_functions_use_utc(spark, instant, floor, ceiling):
    ts = utc(instant)
    result_df = create_literal_df(spark, [(ts,)], "ts timestamp").select(
        times.utc_date("ts"),
        times.utc_hour("ts"),
        times.floor_time("ts", HOUR),
        times.ceil_time("ts", HOUR),
        times.shift_time("ts", 24 * HOUR),
    )
    assert collect_tuples(result_df) == [
        (ts.date(), ts.hour, utc(floor), utc(ceiling), ts + 24 * HOUR)
    ]


@pytest.mark.parametrize(
    "bounds", [(None, date(2023, 1, 1)), (date(2023, 1, 2), date(2023, 1, 1))]
)
def test_period_rejects_missing_or_reversed_bounds(bounds):
    with pytest.raises(ValueError, match="period"):
        Period(*bounds)


def test_csv_timestamp_parsing_respects_timezone_offsets(spark):
    cases = {
        "2023-03-12 02:30:00": utc("2023-03-12 02:30"),
        "2023-03-12T02:30:00 UTC": utc("2023-03-12 02:30"),
        "2023-01-01 01:00:00+05:30": utc("2022-12-31 19:30"),
        "2024-02-29T23:00:00-01:00": utc("2024-03-01 00:00"),
    } | dict.fromkeys(
        ["2023-02-29 00:00:00", "2023-01-01 00:00:00+25:00", "2023-1-1 0:0:0", None]
    )
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert dict(collect_tuples(df.select("text", parse_timestamp("text")))) == cases


def test_address_validation_requires_full_match(spark):
    valid = address(0xAB)
    cases = {
        valid: True,
        f"{valid} ": False,
        f"{valid}\n": False,
        valid[:-1]: False,
        None: False,
    }
    df = create_literal_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(collect_tuples(df.select("text", addresses.is_valid_address("text"))))
        == cases
    )


def test_extracts_addresses_embedded_in_text(spark):
    text = f"{address(1)}ff,0X{'a' * 40},x{address(2)}{address(3)},{address(4)[:-1]}"
    result_df = (
        spark.range(1)
        .withColumn("text", F.lit(text))
        .select(addresses.find_addresses("text"))
    )
    assert result_df.first()[0] == [address(1), address(2), address(3)]
