"""Data quality profiling of an export by file, column, date format and agreement type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    day,
    grouping_id,
    inline,
    length,
    lit,
    month,
    struct,
    trim,
    when,
    year,
)

from tenorbook.functions.columns import column
from tenorbook.functions.dates import detect_date_format, parse_date_text
from tenorbook.functions.loose_dates import (
    date_from_parts,
    extract_date_parts,
    infer_date_precision,
)
from tenorbook.functions.numbers import null_to_zero, parse_cents, ratio
from tenorbook.operators.cleaning import flag_counts
from tenorbook.sources.book import AGREEMENT_COLUMNS, DATE_COLUMNS
from tenorbook.sources.export_files import field_text, classify_line, split_fields


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and ``value`` rows, casting values to string."""
    structs = [
        struct(
            lit(name).alias("column_name"), column(name).cast("string").alias("value")
        )
        for name in columns
    ]
    return df.select(inline(array(*structs)))


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Count the lines of each export file by type, so that a bad delivery can be rejected.

    Expects ``file_name``, ``line_no`` and ``line_text``. In addition to the four line types, counts records with
    too few fields and records whose amount is present but unparseable.
    """
    kind = col("kind")
    fields = col("fields")
    amount = col("amount")
    classified = (
        lines.withColumn("kind", classify_line())
        .withColumn("fields", when(kind == "record", split_fields()))
        .withColumn("amount", field_text(fields, "monthly_payment"))
    )
    return classified.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(kind == "header").alias("header_lines"),
        count_if(kind == "blank").alias("blank_lines"),
        count_if(kind == "malformed").alias("malformed_lines"),
        count_if(kind == "record").alias("records"),
        count_if(array_size(fields) < len(AGREEMENT_COLUMNS)).alias("short_records"),
        count_if(amount.isNotNull() & parse_cents(amount).isNull()).alias(
            "bad_amount_records"
        ),
        F.min(when(kind == "malformed", col("line_no"))).alias("first_malformed_line"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's null, blank and distinct counts, maximum length and most frequent value.

    All statistics are exact and need one scan and one shuffle of the value counts.
    """
    value, frequency = col("value"), col("count")
    profile = (
        _unpivot_columns(df, df.columns)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            F.sum(when(trim(value) == "", frequency)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(
                when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
            ).alias("top"),
        )
    )
    all_columns = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    return all_columns.join(profile, "column_name", "left").select(
        "column_name",
        *[
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "blank_count", "distinct_count")
        ],
        "max_length",
        col("top.value").alias("top_value"),
        null_to_zero(-col("top.rarity")).alias("top_count"),
    )


def date_format_census(
    raw_agreements: DataFrame, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Count dates per column and format, including missing, unparseable and day/month-ambiguous values."""
    value, parsed = col("value"), col("day")
    date_format = (
        when(value.isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .otherwise(detect_date_format(value))
    )
    is_ambiguous = (
        (col("date_form") == "mdy_slash")
        & (day(parsed) <= 12)
        & (day(parsed) != month(parsed))
    )
    return (
        # Date columns have low cardinality, so aggregate first and parse each distinct string once.
        _unpivot_columns(raw_agreements, columns)
        .groupBy("column_name", "value")
        .count()
        .withColumn("day", parse_date_text(value).cast("date"))
        .withColumn("date_form", date_format)
        .groupBy("column_name", "date_form")
        .agg(
            F.sum("count").alias("value_count"),
            F.sum(when(is_ambiguous, col("count")).otherwise(0)).alias(
                "ambiguous_count"
            ),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )
    )


def recover_dates(
    df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, pivot_year: int = 1970
) -> DataFrame:
    """Add best-effort parses of free-form dates such as ``17.03.2022``, ``9-Feb-22`` or ``signed 3rd of May 2024``.

    For each column, ``<column>_recovered`` holds the date and ``<column>_reading`` holds the parse status:
    ``accepted`` if standard cleaning also parses it; ``day``, ``week``, ``month``, ``quarter`` or ``year`` for a date
    inferred at that precision, set to the first day of the period; otherwise ``missing`` or ``unreadable``.

    ``columns`` must be in chronological order, such as start then end. A two-digit year in the first column resolves
    to ``pivot_year`` or later. In later columns it resolves to at most ten years before the previous column or, if
    that is null, to the century after ``pivot_year``, so an end date of ``31-Dec-99`` is the open-ended date in 2099.
    """
    accepted = col("_accepted")
    parts = col("_parts")
    min_year = lit(pivot_year)
    next_century = lit(pivot_year // 100 * 100 + 100)
    for name in columns:
        text = column(name)
        recovered = column(f"{name}_recovered")
        parse_status = (
            when(text.isNull(), "missing")
            .when(accepted.isNotNull(), "accepted")
            .when(recovered.isNull(), "unreadable")
            .otherwise(infer_date_precision(parts))
        )
        df = (
            df.withColumn("_accepted", parse_date_text(text).cast("date"))
            .withColumn("_parts", when(accepted.isNull(), extract_date_parts(text)))
            .withColumn(
                f"{name}_recovered",
                coalesce(accepted, date_from_parts(parts, min_year)),
            )
            .withColumn(f"{name}_reading", parse_status)
            .drop("_accepted", "_parts")
        )
        min_year = coalesce(year(recovered) - 10, next_century)
    return df


def error_rate_cube(cleaned: DataFrame) -> DataFrame:
    """Compute error counts and the flagged rate by asset type and currency, with all subtotals.

    ``grouped_by`` distinguishes a subtotal from a group whose asset type or currency is null in the data. The
    cube runs on pre-aggregated counts to avoid expanding every input row.
    """
    keys = ["asset_type", "currency"]
    aggregated = cleaned.groupBy(*keys).agg(
        count("*").alias("record_count"), *flag_counts(cleaned)
    )
    count_columns = [name for name in aggregated.columns if name not in keys]
    grouping_level = lit(["both", "asset_type", "currency", "total"])[
        grouping_id().cast("int")
    ]
    return (
        aggregated.cube(*keys)
        .agg(
            grouping_level.alias("grouped_by"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .select(
            "grouped_by",
            *keys,
            *count_columns,
            ratio("flagged_count", "record_count").alias("flagged_rate"),
        )
    )
