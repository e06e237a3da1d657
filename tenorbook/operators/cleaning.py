"""Normalise and validate agreements without a shuffle. Invalid rows are flagged, never dropped."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    lower,
    struct,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tenorbook.functions.columns import column
from tenorbook.functions.dates import parse_date_text
from tenorbook.functions.terms import currency_code, customer_or_unknown
from tenorbook.sources.book import DATE_COLUMNS
from tenorbook.sources.export_files import read_agreements_csv


def normalise_currency(agreements: DataFrame) -> DataFrame:
    """Convert ``currency`` to upper case without trimming it."""
    return agreements.withColumn("currency", currency_code())


def normalise_status(agreements: DataFrame) -> DataFrame:
    """Convert ``status`` to lower case without trimming it."""
    return agreements.withColumn("status", lower("status"))


def normalise_case(agreements: DataFrame) -> DataFrame:
    """Normalise both ``currency`` and ``status``."""
    return normalise_status(normalise_currency(agreements))


def parse_dates(agreements: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Parse both date columns as ``timestamp_ntz``, null if unparseable. Date and timestamp columns are only cast."""

    def parse_column(name: str) -> Column:
        if isinstance(
            agreements.schema[name].dataType,
            (DateType, TimestampNTZType, TimestampType),
        ):
            return col(name).cast("timestamp_ntz")
        return parse_date_text(col(name).cast("string"), extra_formats)

    return agreements.withColumns({name: parse_column(name) for name in DATE_COLUMNS})


def drop_time_of_day(agreements: DataFrame) -> DataFrame:
    """Cast both parsed date columns to ``date`` to match the ledger schema."""
    return agreements.withColumns(
        {name: col(name).cast("date") for name in DATE_COLUMNS}
    )


def _with_error_flag(agreements: DataFrame, name: str, is_invalid: Column) -> DataFrame:
    return agreements.withColumn(name, coalesce(is_invalid, lit(False)))


def flag_date_errors(agreements: DataFrame) -> DataFrame:
    """Add ``has_date_error``: either date is null after parsing."""
    return _with_error_flag(
        agreements, "has_date_error", isnull("start_date") | isnull("end_date")
    )


def flag_date_logic_errors(agreements: DataFrame) -> DataFrame:
    """Add ``has_date_logic_error``: both parsed dates are non-null and the end is not after the start."""
    return _with_error_flag(
        agreements, "has_date_logic_error", col("end_date") <= col("start_date")
    )


def flag_payment_errors(agreements: DataFrame) -> DataFrame:
    """Add ``has_payment_error``: the monthly payment is zero or negative. Nulls are not flagged."""
    return _with_error_flag(
        agreements, "has_payment_error", col("monthly_payment") <= 0
    )


def fill_customer_id(agreements: DataFrame) -> DataFrame:
    """Replace a null ``customer_id`` with ``UNKNOWN``."""
    return agreements.withColumn("customer_id", customer_or_unknown())


def clean_agreements(
    agreements: DataFrame | None = None,
    *,
    csv_path: str | None = None,
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run all cleaning steps on ``agreements`` or, if it is not given, on the CSV export at ``csv_path``.

    Cleaning is idempotent and preserves all rows and extra columns. Malformed CSV lines are skipped on read;
    pass ``read_agreements_csv(..., strict=True)`` as ``agreements`` to have them reported.
    """
    if agreements is None and csv_path is None:
        raise ValueError("There is nothing to clean: pass a table or a csv_path.")
    raw = (
        read_agreements_csv(SparkSession.active(), str(csv_path))
        if agreements is None
        else agreements
    )
    normalised = parse_dates(fill_customer_id(normalise_case(raw)), extra_date_formats)
    return (
        normalised.transform(flag_date_errors)
        .transform(flag_date_logic_errors)
        .transform(flag_payment_errors)
    )


def get_error_flag_columns(df: DataFrame) -> list[str]:
    """Return the column names matching ``has_*_error``. Custom flags named this way are picked up automatically."""
    return [
        name
        for name in df.columns
        if name.startswith("has_") and name.endswith("_error")
    ]


def is_flagged(df: DataFrame) -> Column:
    """Return true for rows with any error flag set."""
    return reduce(
        operator.or_,
        [column(name).eqNullSafe(True) for name in get_error_flag_columns(df)],
        lit(False),
    )


def flag_counts(cleaned: DataFrame) -> list[Column]:
    """Return aggregate expressions counting rows with each of the three standard flags and rows with any flag."""
    return [
        count_if("has_date_error").alias("date_errors"),
        count_if("has_date_logic_error").alias("date_logic_errors"),
        count_if("has_payment_error").alias("payment_errors"),
        count_if(is_flagged(cleaned)).alias("flagged_count"),
    ]


def summarise_errors(df: DataFrame) -> DataFrame:
    """Return one row per error ``flag`` with its ``error_count``, computed in a single pass."""
    counts = [
        struct(lit(name), count_if(column(name).cast("boolean")))
        for name in get_error_flag_columns(df)
    ]
    counts_array = array(*counts).cast("array<struct<flag:string,error_count:bigint>>")
    return df.agg(counts_array.alias("counts")).select(inline("counts"))
