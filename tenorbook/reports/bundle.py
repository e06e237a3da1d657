"""Write a table as an HTML report, a text report and a CSV export, and reconcile the three outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tenorbook.functions.columns import column
from tenorbook.functions.numbers import TOTAL_TYPE, integer_divide
from tenorbook.functions.text import escape_html_literal
from tenorbook.reports.html import html_report
from tenorbook.reports.summary import summary_metrics
from tenorbook.reports.template import templated_report
from tenorbook.reports.text import REPORT_PREFACE, text_report
from tenorbook.sources.outputs import OutputFolder

HTML = "report_html"
TEXT = "report_text"
CSV = "report_csv"


def _serialise_nested_columns(df: DataFrame) -> DataFrame:
    """Serialise array, map and struct columns to JSON, since CSV does not support nested types."""
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    return df.withColumns({name: to_json(column(name)) for name in nested_cols})


def write_report_bundle(
    df: DataFrame,
    outputs: OutputFolder,
    title: str = "Report",
    order_by: Sequence[str] = (),
    template: str | None = None,
) -> None:
    """Write the HTML, text and CSV outputs, overwriting existing ones. The HTML uses ``template`` if given.

    ``df`` is scanned for each output, so ``materialise`` it first if it is expensive or may change between scans.
    """
    if template is None:
        page = html_report(df, title, order_by)
    else:
        page = templated_report(df, template, title, order_by)
    # Mark the previous outputs stale so they cannot be mistaken for part of this bundle after an interrupted write.
    outputs.refuse_as_source(CSV, df)
    for name in (HTML, TEXT, CSV):
        outputs.mark_stale(name)
    page.write(outputs, HTML)
    text_report(df, order_by).write(outputs, TEXT)
    outputs.replace_csv(CSV, _serialise_nested_columns(df))


def _read_first_lines(text_df: DataFrame, count: int) -> list[str]:
    """Return the first ``count`` lines of a stored document, in file order."""
    sort_keys = [
        col("_metadata.file_name"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    ]
    return [
        row.line
        for row in text_df.select("line", struct(*sort_keys).alias("place"))
        .orderBy("place")
        .take(count)
    ]


def read_back_bundle(outputs: OutputFolder) -> DataFrame:
    """Return the ``data_rows`` count and reported summary metrics for each ``format`` in a bundle.

    Requires the standard HTML page. The CSV export has no summary, so its metrics are computed from its rows.
    """
    csv_df = outputs.read(CSV)
    metrics = summary_metrics(csv_df)
    line = col("line")

    def extract_html_metric(name: str) -> Column:
        prefix = f"<dt>{escape_html_literal(name)}</dt><dd>"
        value = replace(substr(line, lit(len(prefix) + 1)), lit("</dd>"))
        return F.max(when(line.startswith(prefix), value.try_cast(TOTAL_TYPE)))

    def summarise_output(
        file_format: str, df: DataFrame, row_count: Column, values: Sequence[Column]
    ) -> DataFrame:
        total_rows, *amounts = values
        agg_exprs = [
            row_count.cast("bigint"),
            total_rows.cast("bigint"),
            *[amount.try_cast(TOTAL_TYPE) for amount in amounts],
        ]
        return df.agg(lit(file_format), *agg_exprs).toDF(
            "format", "data_rows", *metrics
        )

    # Text report cells can contain arbitrary text, including newlines, so parse the metrics and header by position.
    # Rows have the same fixed width as the header, so derive the row count from the total character count.
    preface_start, preface_end = REPORT_PREFACE.split("{figures}")
    names = [*metrics, *csv_df.columns]
    text_df = outputs.read(TEXT)
    head = "\n".join(
        _read_first_lines(
            text_df,
            "".join([preface_start, preface_end, *names]).count("\n")
            + len(metrics)
            + 1,
        )
    )
    remaining = head.removeprefix(preface_start)
    text_metrics = []
    for name in metrics:
        value, _, remaining = remaining.removeprefix(f"  {name}: ").partition("\n")
        text_metrics.append(lit(value))
    header = remaining[len(preface_end) :]
    text_row_count = integer_divide(
        F.sum(length(line) + 1) - len(head) - 1, lit(len(header) + 1)
    )

    return (
        summarise_output(
            "html",
            outputs.read(HTML),
            count_if(line.startswith("<tr><td>")),
            [*map(extract_html_metric, metrics)],
        )
        .union(summarise_output("text", text_df, text_row_count, text_metrics))
        .union(summarise_output("csv", csv_df, F.count("*"), list(metrics.values())))
    )
