"""Text documents made up of a header, one line per DataFrame row, and a footer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, isnotnull, lit, struct, when

from tenorbook.functions.columns import column
from tenorbook.operators.ordered import with_row_number, sort_skewed
from tenorbook.sources.outputs import OutputFolder


class Line(NamedTuple):
    """A document line with optional content and its surrounding markup."""

    content: str | None
    before: str = ""
    after: str = ""


@dataclass(frozen=True)
class Document:
    """A document that renders ``head``, then ``row_line`` for each row of ``table``, then ``tail``.

    Rows are sorted by ``order_by``. If it is empty, input order is preserved and no shuffle occurs.
    """

    head: Sequence[Line]
    table: DataFrame
    row_line: Column
    order_by: Sequence[str] = ()
    tail: Sequence[Line] = ()

    def write(self, outputs: OutputFolder, name: str) -> int:
        """Write the document as text, overwriting any existing output, and return the line count."""
        return _write_lines(self._lines(), outputs, name)

    def write_and_number(self, outputs: OutputFolder, name: str) -> DataFrame:
        """Write the document and return its content as ``line_no`` and ``line``, sorting only once."""
        numbered_df = with_row_number(self._lines(), "line_no")
        _write_lines(numbered_df, outputs, name)
        return numbered_df.filter(isnotnull("line")).select("line_no", "line")

    def _lines(self) -> DataFrame:
        body_position = len(self.head)
        lines_df = (
            self._fixed_lines(self.head, 0)
            .unionByName(
                self.table.withColumn("_place", lit(body_position)),
                allowMissingColumns=True,
            )
            .unionByName(
                self._fixed_lines(self.tail, body_position + 1),
                allowMissingColumns=True,
            )
        )
        if self.order_by:
            lines_df = sort_skewed(lines_df, ["_place", *map(column, self.order_by)])
        line = when(col("_place") == body_position, self.row_line).otherwise(
            col("_fixed.content")
        )
        return lines_df.select("_fixed.before", line.alias("line"), "_fixed.after")

    def _fixed_lines(self, lines: Sequence[Line], start_position: int) -> DataFrame:
        line_array = array(*[struct(*map(lit, line)) for line in lines])
        typed_array = line_array.cast(
            "array<struct<content:string,before:string,after:string>>"
        )
        exploded_df = self.table.sparkSession.tvf.posexplode(typed_array)
        return exploded_df.select(
            (col("pos") + start_position).alias("_place"), col("col").alias("_fixed")
        )


def _write_lines(lines_df: DataFrame, outputs: OutputFolder, name: str) -> int:
    return outputs.replace_text(
        name, lines_df.select(concat_ws("", "before", "line", "after").alias("line"))
    )
