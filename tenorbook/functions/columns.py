"""Helpers for quoting column names and exploding columns into rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct


def column(name: str) -> Column:
    """Return the column with exactly this name, quoted to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into the given rows, which must all have the same columns."""
    return inline(
        array(
            *[
                struct(*[value.alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
