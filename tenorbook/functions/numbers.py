"""Numeric string parsing and precision-preserving arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    call_function,
    coalesce,
    elt,
    isnan,
    lit,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tenorbook.functions.columns import column

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

# Stricter than Spark's casts, which also accept "NaN", "Infinity" and Java literals such as "9.10D".
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null for any other text."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude first so that exponents such as 1e-999999999 never reach decimal arithmetic.
    is_negligible = F.abs(parse_number(text)) < 1e-9
    return elt(is_negligible.cast("int") + 1, text, lit("0")).try_cast(decimal_type)


def parse_cents(text: Column, precision: int = 12) -> Column:
    """Parse a number, rounding half away from zero to two decimals. Return null on invalid input or overflow."""
    return _parse_decimal(text, f"decimal({precision},2)")


def parse_cents_half_even(text: Column, precision: int = 18) -> Column:
    """Parse like ``parse_cents``, but round half to even. Ties are detected exactly for input of any length."""

    def extract_significant_digits(number: Column) -> Column:
        return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))

    three_decimals = _parse_decimal(text, f"decimal({precision + 2},3)")
    may_be_tie = extract_significant_digits(
        three_decimals.cast("string")
    ) == extract_significant_digits(text)
    rounded_half_even = bround(three_decimals, 2).try_cast(f"decimal({precision},2)")
    return when(may_be_tie, rounded_half_even).otherwise(parse_cents(text, precision))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the named column with NaN replaced by null. Only float and double columns are affected."""
    values = column(name)
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return when(~isnan(values), values)
    return values


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, on which arithmetic is several times faster than on wide decimals."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * lit("0.01").cast("decimal(2,2)")).cast(AMOUNT_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient without converting to floating point."""
    return call_function("div", dividend, divisor)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def sum_or_zero(amount: Column | str, decimal_type: str = TOTAL_TYPE) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(decimal_type)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or 0 if the denominator is 0 or either operand is null."""
    return null_to_zero(
        try_divide(
            null_to_zero(numerator).cast("double"),
            null_to_zero(denominator).cast("double"),
        )
    )


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals using integer arithmetic."""
    basis_points = integer_divide(count * 20_000 + total, total * 2)
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def rounded_mean(decimal_sum: Column, count: Column) -> Column:
    """Divide a decimal sum by a count, rounding half to even to two decimals. Return null if the count is 0.

    Spark keeps only six decimals when dividing a 38-digit sum, too few to distinguish an exact tie from a value
    close to one. The integer quotient and the fractional part are therefore computed separately.
    """
    remainder = try_mod(decimal_sum, count)
    quotient = try_divide(decimal_sum - remainder, count).cast("decimal(35,0)")
    return quotient + bround(try_divide(remainder.cast("decimal(37,18)"), count), 2)
