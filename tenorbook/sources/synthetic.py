"""Synthetic agreements for volume tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    when,
    xxhash64,
)

from tenorbook.functions.numbers import from_cents

# Candidate values, sampled uniformly.
CUSTOMERS = ("C100", "C101", "C102", "C103")
ASSET_TYPES = ("CAR", "FLEET", "EQUIPMENT")
CURRENCIES = ("EUR", "USD", "GBP")
PAYMENT_CENTS = range(100_00, 2000_00 + 1)

ACTIVE_PERCENT = 80
START_DATE, END_DATE = "2023-01-01", "2026-01-01"


def generate_agreements(
    spark: SparkSession,
    n: int = 5_000_000,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``n`` raw agreements on the executors.

    Each sampled value is derived from a hash of the seed, column name and row number, so the output is
    deterministic regardless of partitioning or task retries.
    """

    def random_int(col_name: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}:{col_name}"), "id"), lit(upper_bound)).cast(
            "int"
        )

    def random_choice(col_name: str, values: tuple[str, ...]) -> Column:
        return lit(list(values))[random_int(col_name, len(values))].alias(col_name)

    row_id = col("id").cast("string")
    cents = random_int("monthly_payment", len(PAYMENT_CENTS)) + PAYMENT_CENTS.start
    return spark.range(0, n, numPartitions=partitions).select(
        concat(lit("LN-"), lpad(row_id, greatest(length(row_id), lit(7)), "0")).alias(
            "agreement_id"
        ),
        random_choice("customer_id", CUSTOMERS),
        random_choice("asset_type", ASSET_TYPES),
        lit(START_DATE).alias("start_date"),
        lit(END_DATE).alias("end_date"),
        from_cents(cents).alias("monthly_payment"),
        random_choice("currency", CURRENCIES),
        when(random_int("status", 100) < ACTIVE_PERCENT, "active")
        .otherwise("closed")
        .alias("status"),
    )
