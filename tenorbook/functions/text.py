"""String formatting and HTML escaping for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, concat_ws, lit, replace, when
from pyspark.sql.types import BooleanType, DecimalType, FractionalType, NumericType

from tenorbook.functions.numbers import nan_to_null

MISSING_TEXT = "None"
MISSING_NUMBER = "NaN"

# HTML entities for the characters that are unsafe in text and attributes. The ampersand must come first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&#34;", "'": "&#39;"}


def escape_html(text: Column) -> Column:
    """Escape a text column for HTML, exactly once."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def escape_html_literal(text: str) -> str:
    """Escape a Python string, such as a title, using the same rules as ``escape_html``."""
    return text.translate(str.maketrans(HTML_ENTITIES))


def format_cell(
    df: DataFrame, name: str, missing_number: str = MISSING_NUMBER
) -> Column:
    """Format a column as a non-null display string without rounding numbers.

    Decimals keep their scale. Floats get at least two decimals, with scientific notation only for extreme values.
    """
    data_type = df.schema[name].dataType
    value = nan_to_null(df, name)
    text = value.cast("string")
    if isinstance(data_type, BooleanType):
        text = when(value, "True").when(~value, "False")
    elif isinstance(data_type, FractionalType) and not isinstance(
        data_type, DecimalType
    ):
        decimal_value = text.try_cast("decimal(38,20)")
        fixed_point_text = call_function(
            "format_number", decimal_value, lit("0.00" + "#" * 18)
        )
        text = when(decimal_value.cast(data_type) == value, fixed_point_text).otherwise(
            text
        )
    return coalesce(
        text,
        lit(missing_number if isinstance(data_type, NumericType) else MISSING_TEXT),
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
