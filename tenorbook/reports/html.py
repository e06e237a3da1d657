"""Render a DataFrame as a standard HTML report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from tenorbook.functions.text import (
    MISSING_TEXT,
    format_cell,
    escape_html,
    escape_html_literal,
)
from tenorbook.reports.document import Document, Line
from tenorbook.reports.summary import summarise

_PAGE_START = """\
<!doctype html>
<html lang="en">
<head><meta charset="utf-8"><title>{title}</title>
<style>
:root {{ font: 14px/1.4 system-ui; }}
dl {{ display: grid; grid-template-columns: max-content auto; }}
thead {{ position: sticky; top: 0; background: Canvas; }}
td {{ border-top: thin solid silver; padding: 2px 12px; white-space: pre-wrap; }}
</style></head>
<body>
"""
_PAGE_END = "</tbody>\n</table>\n</body>\n</html>"


def html_cell(df: DataFrame, col_name: str) -> Column:
    """Format a column as HTML-escaped text, rendering nulls as ``None``."""
    return escape_html(format_cell(df, col_name, missing_number=MISSING_TEXT))


def html_report(
    df: DataFrame, title: str = "Report", order_by: Sequence[str] = ()
) -> Document:
    """Build a complete HTML page with the title, summary metrics and all rows. All text is escaped."""
    title = escape_html_literal(title)
    summary = summarise(df)
    header_cells = "".join(
        f"<th>{escape_html_literal(col_name)}</th>" for col_name in df.columns
    )
    head = [
        Line(
            f"<h1>{title}</h1>", before=_PAGE_START.format(title=title), after="\n<dl>"
        ),
        *[
            Line(f"<dt>{escape_html_literal(key)}</dt><dd>{value}</dd>")
            for key, value in summary.items()
        ],
        Line(
            f"<tr>{header_cells}</tr>",
            before="</dl>\n<table>\n<thead>",
            after="</thead>\n<tbody>",
        ),
    ]
    cells = concat_ws(
        "</td><td>", *[html_cell(df, col_name) for col_name in df.columns]
    )
    row_line = concat(lit("<tr><td>"), cells, lit("</td></tr>"))
    return Document(head, df, row_line, order_by, tail=[Line(None, after=_PAGE_END)])
