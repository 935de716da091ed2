"""Exact arithmetic on prices and dollar amounts of type ``decimal(38,9)``.

Spark reduces the scale below nine when adding or multiplying two such values, and its ``abs`` keeps
only 34 digits. The scale never drops below six, so these functions multiply by 1000 first to retain
nine decimal places. Results are rounded half away from zero and are null on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "DECIMAL(38,9)"


def scale_down(number: str, places: int | str, result_type: str = MONEY) -> Column:
    """Compute ``number / 10^places`` by shifting the decimal point instead of dividing."""
    return F.expr(
        f"try_cast(concat(string({number}), 'E', string(-({places}))) AS {result_type})"
    )


def money_product(left: str, right: str) -> Column:
    """Compute ``left * right`` to nine decimal places."""
    return scale_down(f"try_multiply({left} * 1000, {right})", 3)


def money_signed_sum(*terms: tuple[str, str]) -> Column:
    """Sum (amount, sign) terms, subtracting the amounts whose sign is negative."""
    total, *remaining_terms = (
        f"{amount} * IF({sign} < 0, -1000, 1000)" for amount, sign in terms
    )
    for term in remaining_terms:
        total = f"try_add({total}, {term})"
    return scale_down(total, 3)


def money_sum(amount: str) -> Column:
    """Sum amounts across rows, returning 0 if there are none and null only if the total overflows.

    The high and low digits are summed separately so that partial sums cannot overflow.
    """
    sign, base = f"IF({amount} < 0, '-', '')", 10**19
    unscaled = f"try_cast(try_cast({amount} AS STRING) || 'E9' AS DECIMAL(38,0))"
    digits = f"lpad(trim(LEADING '-' FROM string({unscaled})), 38, '0')"
    high_sum, low_sum = (
        f"coalesce(sum(CAST({sign} || {side}({digits}, 19) AS DECIMAL(19,0))), 0)"
        for side in ("left", "right")
    )
    borrow = f"IF({high_sum} < 0, -1, 1)"
    return scale_down(
        f"try_add(try_multiply({high_sum} - {borrow}, {base}), {low_sum} + {borrow} * {base})",
        9,
    )


def peg_deviation_bps(price: str) -> Column:
    """Compute the absolute deviation of a price from one dollar, in basis points."""
    signed_bps = f"try_subtract(try_multiply({price}, 10000), 10000)"
    return F.expr(f"try_cast({signed_bps} * IF({price} < 1, -1, 1) AS {MONEY})")
