"""Plain-text reports with right-aligned columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count_if, length, lit, lpad

from tenorbook.functions.columns import column
from tenorbook.functions.numbers import rounded_mean, null_to_zero
from tenorbook.functions.text import MISSING_NUMBER, format_cell
from tenorbook.operators.cleaning import get_error_flag_columns
from tenorbook.reports.document import Document, Line
from tenorbook.reports.summary import summary_metrics

# Templates for the text above the table in each report type.
REPORT_PREFACE = """\
=== Report Summary ===
{figures}

=== Data ==="""
RUN_SUMMARY_PREFACE = """\
=== Pipeline Run Summary ===
Total records processed: {records}

Error flag counts:
{figures}

Risk-score aggregates:"""


def _max_cell_lengths(df: DataFrame) -> Column:
    """Return an aggregate expression for the maximum formatted cell length of each column."""
    return array(
        *[null_to_zero(F.max(length(format_cell(df, name)))) for name in df.columns]
    )


def _build_aligned_document(
    preface: str, df: DataFrame, max_lengths: Sequence[int], order_by: Sequence[str]
) -> Document:
    """Build the preface and table, right-aligning each column to its longest cell or header without truncation."""
    widths = {
        name: max(len(name), max_length)
        for name, max_length in zip(df.columns, max_lengths)
    }
    header = " ".join(name.rjust(width) for name, width in widths.items())
    row_line = concat_ws(
        " ",
        *[lpad(format_cell(df, name), width, " ") for name, width in widths.items()],
    )
    return Document(
        [Line(text) for text in (*preface.split("\n"), header)], df, row_line, order_by
    )


def _format_metrics(
    names: Iterable[str], values: Iterable[int | Decimal | None]
) -> str:
    display_values = [MISSING_NUMBER if value is None else value for value in values]
    return "\n".join(f"  {name}: {value}" for name, value in zip(names, display_values))


def text_report(df: DataFrame, order_by: Sequence[str] = ()) -> Document:
    """Build a report of summary metrics followed by all rows. Metrics and column widths are computed in one pass."""
    metrics = summary_metrics(df)
    max_lengths, *values = df.agg(_max_cell_lengths(df), *metrics.values()).first()
    return _build_aligned_document(
        REPORT_PREFACE.format(figures=_format_metrics(metrics, values)),
        df,
        max_lengths,
        order_by,
    )


def run_count_conditions(cleaned_df: DataFrame) -> dict[str, Column]:
    """Return the conditions counted in a run summary: ``records`` for all rows, plus one per error flag."""
    return {
        "records": lit(True),
        **{flag: column(flag) for flag in get_error_flag_columns(cleaned_df)},
    }


def run_summary(cleaned_df: DataFrame, scores: DataFrame) -> Document:
    """Build a pipeline run summary with the record count, error flag counts and the full score table."""
    count_exprs = [
        count_if(condition).alias(name)
        for name, condition in run_count_conditions(cleaned_df).items()
    ]
    return run_summary_from_counts(
        cleaned_df.agg(*count_exprs).first().asDict(), scores
    )


def run_summary_from_counts(counts: Mapping[str, int], scores: DataFrame) -> Document:
    """Build the ``run_summary`` report from precomputed counts of ``run_count_conditions``."""
    flag_counts = {name: count for name, count in counts.items() if name != "records"}
    preface = RUN_SUMMARY_PREFACE.format(
        records=counts["records"],
        figures=_format_metrics(flag_counts, flag_counts.values()),
    )
    exact_mean = null_to_zero(
        rounded_mean(col("total_exposure"), col("agreement_count"))
    )
    display_df = scores.withColumn("avg_exposure", exact_mean)
    return _build_aligned_document(
        preface,
        display_df,
        display_df.agg(_max_cell_lengths(display_df)).first()[0],
        ["customer_id"],
    )
