"""Test numeric parsing and rounding against Python's exact arithmetic."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tenorbook.functions.numbers import (
    from_cents,
    rounded_mean,
    parse_cents,
    parse_cents_half_even,
    parse_number,
    percentage,
    to_cents,
)
from tests.helpers import evaluate_column_function, rows, table

CENT = Decimal("0.01")
VALID_NUMBERS = [
    "12.5",
    " -3 ",
    "+.5",
    "7.",
    "1e3",
    "2.5E-2",
    "0.005",
    "0.015",
    "-0.025",
    "1.005",
    "125e-3",
    "0.00499999",
    "0.025" + "0" * 60 + "1",
    "0.025" + "0" * 60,
    "1e-999999",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "1e",
    "NaN",
    "Infinity",
    "12,50",
    "(3.00)",
    "5 EUR",
    "9.10D",
    "0x10",
    "1\n",
    "１２",
]


def test_parses_valid_numeric_strings(spark):
    assert evaluate_column_function(spark, parse_number, VALID_NUMBERS) == {
        text: float(text) for text in VALID_NUMBERS
    }


@pytest.mark.parametrize("parse", [parse_number, parse_cents, parse_cents_half_even])
def test_invalid_numeric_strings_parse_to_null(spark, parse):
    assert evaluate_column_function(spark, parse, INVALID_NUMBERS) == dict.fromkeys(
        INVALID_NUMBERS
    )


@pytest.mark.parametrize(
    ("parse", "rounding"),
    [(parse_cents, ROUND_HALF_UP), (parse_cents_half_even, ROUND_HALF_EVEN)],
)
def test_cents_are_rounded_from_exact_decimal_value(spark, parse, rounding):
    assert evaluate_column_function(spark, parse, VALID_NUMBERS) == {
        text: Decimal(text).quantize(CENT, rounding) for text in VALID_NUMBERS
    }


def test_parse_cents_returns_null_on_overflow(spark):
    expected = {
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "1e999999999": None,
    }
    assert evaluate_column_function(spark, parse_cents, expected) == expected


def test_amounts_round_trip_through_integer_cents(spark):
    amounts = ["0.01", "-0.29", "1.15", "9999999999.99"]
    round_tripped = evaluate_column_function(
        spark, lambda text: from_cents(to_cents(parse_cents(text))), amounts
    )
    assert round_tripped == {text: Decimal(text) for text in amounts}


def test_percentage_rounds_exact_quotient_half_up(spark):
    pairs = [
        (part, whole) for whole in (1, 3, 32, 160, 800) for part in range(whole + 1)
    ] + [(10**12, 3 * 10**12)]
    counts = table(spark, "part bigint, whole bigint", pairs)
    for part, whole, rate in rows(
        counts.select("*", percentage(col("part"), col("whole")))
    ):
        assert rate == (Decimal(100 * part) / whole).quantize(CENT, ROUND_HALF_UP)


def test_rounded_mean_distinguishes_exact_ties_from_near_ties(spark):
    cases = [
        ("0.01", 2),
        ("0.03", 2),
        ("-0.05", 2),
        ("-7.00", 3),
        ("5000000000.01", 10**12),
        ("1" + "0" * 30, 7),
    ]
    sums = table(spark, "total decimal(38,2), n bigint", cases)
    for total, count, mean in rows(
        sums.select("*", rounded_mean(col("total"), col("n")))
    ):
        assert Fraction(mean) == round(Fraction(total) / count, 2)
