"""Exact number parsing and decimal arithmetic.

Money is parsed straight to a decimal (never through a binary float), and every
average or percentage is rounded half away from zero from the exact quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_space

# A decimal number: optional sign, digits with an optional point and fraction (or a
# bare fraction), and an optional exponent. Words such as 'inf', '1_000', '(5)' or
# 'free' do not match.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Amounts and whole numbers in their usual spelling, which need no clean-up before they are read.
PLAIN_AMOUNT = r"^-?[0-9]{1,12}([.][0-9]{1,2})?\z"
PLAIN_WHOLE = r"^[0-9]{1,9}\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text to decimal(precision, scale), or NULL if it does not parse.

    Every '$' and ',' is removed, so '$1,200.50' is 1200.50 and '12,50' is 1250.00.
    The value is rounded half-up to `scale` places; a value too large for the type
    is NULL.
    """
    text, amount = _col(c), f"decimal({precision},{scale})"
    stripped = trim_space(F.translate(text, "$,", ""))
    return F.when(text.rlike(PLAIN_AMOUNT), text.try_cast(amount)).when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast(amount))


def parse_whole_int(c: str | Column) -> Column:
    """Text holding a whole number within the int range to int ('2.0' is 2), else NULL."""
    raw = _col(c)
    text = trim_space(raw)
    as_decimal = text.try_cast("decimal(38,18)")
    whole = (
        text.rlike(NUMBER_PATTERN)
        & (as_decimal == F.floor(as_decimal))
        & as_decimal.between(INT_MIN, INT_MAX)
    )
    return F.when(raw.rlike(PLAIN_WHOLE), raw.try_cast("int")).when(whole, as_decimal.cast("int"))


def _as_integer_units(c: Column, scale: int) -> Column:
    """An exact value with at most `scale` fraction digits, times 10**scale, as decimal(38,0)."""
    return (c.cast("decimal(38,6)") * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def div_half_up(numerator: Column, denominator: Column, scale: int = 6, input_scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero at `scale` places, exactly.

    Both inputs are exact numbers with at most `input_scale` fraction digits (money
    sums, counts). The quotient is computed with integer arithmetic, so no
    intermediate rounding can push a value across a half. NULL when the
    denominator is NULL or 0. Returns decimal(38, scale).
    """
    n = _as_integer_units(numerator, input_scale)
    d = _as_integer_units(denominator, input_scale)
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    shifted = (an * F.lit(Decimal(2) * Decimal(10) ** scale)).cast("decimal(38,0)") + ad
    twice = (ad * F.lit(Decimal(2))).cast("decimal(38,0)")
    exact_multiple = (shifted - (shifted % twice)).cast("decimal(38,0)")
    units = (exact_multiple / twice).cast("decimal(38,0)")
    value = (units / F.lit(Decimal(10) ** scale)).cast(f"decimal(38,{scale})")
    signed = F.when(sign < 0, -value).otherwise(value)
    return F.when(d != 0, signed.cast(f"decimal(38,{scale})"))


def percent_half_up(part: Column, whole: Column, scale: int = 6) -> Column:
    """100 * part / whole, rounded half-up at `scale` places; NULL when whole is NULL or 0."""
    return div_half_up(part * F.lit(100), whole, scale=scale)


def growth_percent(current: Column, previous: Column, scale: int = 6) -> Column:
    """100 * (current - previous) / previous, half-up; NULL when previous is NULL or 0."""
    return percent_half_up(current - previous, previous, scale=scale)


def unit_price_half_up(amount: str, quantity: str) -> Column:
    """Column `amount` / column `quantity` rounded half away from zero to cents, for a
    decimal(18,2) amount and a positive int quantity, in 64-bit integer arithmetic.

    Cents of a decimal(18,2) fit a long, so (2|cents| + qty) div (2 qty) is exact and
    cheap; the result is decimal(18,2).
    """
    cents = f"CAST({amount} * 100 AS BIGINT)"
    qty = f"CAST({quantity} AS BIGINT)"
    whole = f"(abs({cents}) * 2 + {qty}) div ({qty} * 2)"
    signed = F.expr(f"CASE WHEN {cents} < 0 THEN -({whole}) ELSE {whole} END")
    return (signed.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
