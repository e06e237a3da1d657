"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    regexp_replace,
    trim,
    trunc,
    try_to_date,
    when,
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_SHORT_MONTH = "|".join(name[:3] for name in MONTH_NAMES)
_REST_OF_MONTH = "|".join(f"(?<={name[:3]}){name[3:]}" for name in MONTH_NAMES)
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

# Regexes for date components. "#" is replaced with the format's index to keep group names unique.
_COMPONENT_PATTERNS = {
    "year": r"(?<y#>(?!0000)\d{4})",
    "month": r"(?<m#>0?[1-9]|1[0-2])",
    "day": r"(?<d#>\d\d?)",
    "month2": r"(?<m#>\d\d)",
    "day2": r"(?<d#>\d\d)",
    "short_month": f"(?<m#>(?i:{_SHORT_MONTH}))",
    "rest_of_month": f"(?i:{_REST_OF_MONTH})?",
    "time": rf"(?:(?<time>[ T]{_TIME_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?)(?:Z|[+-]{_TIME_PATTERN})?)?",
}

# Supported date formats in order of precedence: 3/4/2024 is parsed month first.
_NUMERIC_FORMATS = {
    "iso": "{year}-{month}-{day}{time}",
    "ymd_slash": "{year}/{month}/{day}",
    "mdy_slash": "{month}/{day}/{year}",
    "dmy_slash": "{day}/{month}/{year}",
    "compact": "{year}{month2}{day2}",
}
_MONTH_NAME_FORMATS = {
    "day_month": "{day} {short_month} {year}",
    "month_day": "{short_month}{rest_of_month} {day}, {year}",
}
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def _build_formats_regex(formats: Sequence[str]) -> str:
    patterns = (
        fmt.format(**_COMPONENT_PATTERNS).replace("#", str(index))
        for index, fmt in enumerate(formats)
    )
    return rf"\A *+(?:{'|'.join(patterns)}) *\z"


def _build_ymd_replacement(formats: Sequence[str]) -> str:
    """Build the year-month-day replacement for ``_build_formats_regex``. Groups of unmatched formats are empty."""
    return "-".join(
        "".join(f"${{{part}{index}}}" for index in range(len(formats)))
        for part in "ymd"
    )


def parse_date_text(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date string in any supported format as ``timestamp_ntz``, or return null if none matches.

    The time of day is preserved, and any UTC offset is dropped without being applied. ``extra_formats`` are
    fallback Spark datetime patterns for values that match no built-in format. Each built-in conversion is guarded
    by a regex check, because Spark's casts are too permissive and are slow on invalid input.
    """
    numeric = list(_NUMERIC_FORMATS.values())
    textual = list(_MONTH_NAME_FORMATS.values())
    iso_text = regexp_replace(
        text, _build_formats_regex(numeric), _build_ymd_replacement(numeric) + "${time}"
    )
    month_name_text = regexp_replace(
        text, _build_formats_regex(textual), _build_ymd_replacement(textual)
    )
    parsed = (
        when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_build_formats_regex(numeric)),
            iso_text.try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(_build_formats_regex(textual)),
            try_to_date(month_name_text, "yyyy-MMM-d").cast("timestamp_ntz"),
        )
    )
    if not extra_formats:
        return parsed
    fallbacks = [try_to_date(trim(text), pattern) for pattern in extra_formats]
    return parsed.otherwise(coalesce(*fallbacks).cast("timestamp_ntz"))


def detect_date_format(text: Column) -> Column:
    """Return the name of the first supported format that matches, without checking that the date is valid."""
    formats = _NUMERIC_FORMATS | _MONTH_NAME_FORMATS
    return coalesce(
        *[
            when(text.rlike(_build_formats_regex([fmt])), name)
            for name, fmt in formats.items()
        ]
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, for calendar month differences and ranges."""
    return F.year(date) * 12 + F.month(date) - 1


def date_to_month_index(date: dt.date) -> int:
    """Return the ``month_index`` of a Python date."""
    return date.year * 12 + date.month - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return add_months(lit("0001-01-01").cast("date"), index - 12)


def shift_month_start(date: dt.date, months: int) -> dt.date:
    """Add ``months`` to a Python date and return the first day of the resulting month."""
    year, month = divmod(date_to_month_index(date) + months, 12)
    return dt.date(year, month + 1, 1)
