"""Render reports from a caller-supplied page template.

Templates are written with Jinja's ``{{ value }}``, ``{% for x in list %} ... {% endfor %}`` and ``{# comment #}``.
The available variables are:

``title``    the report title
``summary``  the summary metrics, as ``summary.total_rows`` or ``for key, value in summary.items()``
``columns``  the column names
``rows``     the rows, in a single loop; access cells by name (``row.status``) or by position (``row[0]``)

The body of the row loop is compiled to a Spark expression, so executors render it. Values are HTML-escaped.
Filters and conditionals are rejected: compute such logic in the DataFrame's columns instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from tenorbook.functions.text import escape_html_literal
from tenorbook.reports.document import Document, Line
from tenorbook.reports.html import html_cell
from tenorbook.reports.summary import summarise

_COMMENT = re.compile(r"\{#.*?#\}", re.DOTALL)
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_LOOP = re.compile(r"\{%\s*for\s+(\w+(?:\s*,\s*\w+)?)\s+in\s+(\S+)\s*%\}")
_LOOP_END = re.compile(r"\{%\s*endfor\s*%\}")
_VALUE = re.compile(r"""(\w+)(?:(\.items\(\))|\.(\w+)|\[['"](.*)['"]\]|\[(\d+)\])?""")


class TemplateError(ValueError):
    """Raised when a template uses an unknown value or unsupported syntax."""


@dataclass(frozen=True)
class _RowsPlaceholder:
    """Placeholder for all rows. Holds cell expressions by name before rendering, and the row's fragments after."""

    content: Mapping[str, Column] | Sequence[str | Column]


def _resolve_expression(expression: str, scope: Mapping[str, object]) -> object:
    match = _VALUE.fullmatch(expression.strip())
    if not match:
        raise TemplateError(f"Unsupported expression {expression!r}.")
    name, items_call, attribute, key, position = match.groups()
    try:
        value = scope[name]
        if items_call:
            return list(value.items())
        if position:
            return _get_loop_items(value)[int(position)]
        return value[attribute or key] if attribute or key else value
    except (LookupError, AttributeError, TypeError):
        raise TemplateError(f"Unknown value {expression!r}.") from None


def _get_loop_items(value: object) -> list:
    if isinstance(value, Mapping):
        return [
            cell if isinstance(cell, Column) else key for key, cell in value.items()
        ]
    if isinstance(value, (list, tuple)):
        return list(value)
    raise TemplateError("Only summary, columns, rows and a row can be looped over.")


def _parse_loop_body(tokens: Iterator[str]) -> list[str]:
    body, depth = [], 1
    for token in tokens:
        depth += bool(_LOOP.fullmatch(token)) - bool(_LOOP_END.fullmatch(token))
        if depth == 0:
            return body
        body.append(token)
    raise TemplateError("A loop has no {% endfor %}.")


def _render(
    template: Sequence[str], scope: Mapping[str, object]
) -> Iterator[str | Column | _RowsPlaceholder]:
    tokens = iter(template)
    for token in tokens:
        if loop := _LOOP.fullmatch(token):
            loop_vars = re.findall(r"\w+", loop[1])
            source = _resolve_expression(loop[2], scope)
            body = _parse_loop_body(tokens)
            if isinstance(source, _RowsPlaceholder):
                yield _RowsPlaceholder(
                    list(
                        _render(
                            body, {**scope, "rows": None, loop_vars[0]: source.content}
                        )
                    )
                )
                continue
            for element in _get_loop_items(source):
                yield from _render(
                    body,
                    {
                        **scope,
                        **dict(
                            zip(loop_vars, element if len(loop_vars) > 1 else [element])
                        ),
                    },
                )
        elif token.startswith("{%"):
            raise TemplateError(f"Unsupported tag {token!r}.")
        elif token.startswith("{{"):
            value = _resolve_expression(token[2:-2], scope)
            if isinstance(value, (Mapping, list, _RowsPlaceholder)):
                raise TemplateError(f"{token} is not a single value.")
            yield (
                value if isinstance(value, Column) else escape_html_literal(str(value))
            )
        else:
            yield token


def templated_report(
    df: DataFrame, template: str, title: str = "Report", order_by: Sequence[str] = ()
) -> Document:
    """Render the DataFrame with the given template string. Each row starts on a new line."""
    scope = {
        "title": title,
        "summary": summarise(df),
        "columns": df.columns,
        "rows": _RowsPlaceholder({name: html_cell(df, name) for name in df.columns}),
    }
    fragments = list(
        _render(_TAG.split(_COMMENT.sub("", template).removesuffix("\n")), scope)
    )
    loop_indices = [
        index
        for index, fragment in enumerate(fragments)
        if isinstance(fragment, _RowsPlaceholder)
    ]
    if not loop_indices:
        return Document([Line("".join(fragments))], df.limit(0), lit(""))
    if len(loop_indices) > 1:
        raise TemplateError("A template can loop over rows only once.")
    header, (row_prefix, *rest), footer = (
        fragments[: loop_indices[0]],
        fragments[loop_indices[0]].content,
        fragments[loop_indices[0] + 1 :],
    )
    row_line = concat(*map(lit, [row_prefix.removeprefix("\n"), *rest]))
    return Document(
        [Line("".join(header))],
        df,
        row_line,
        order_by,
        [Line("".join(footer).removeprefix("\n"))],
    )
