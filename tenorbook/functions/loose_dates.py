"""Fuzzy date parsing for text that matches none of the strict formats."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    get,
    length,
    lit,
    lower,
    make_date,
    pmod,
    regexp_replace,
    split,
    str_to_map,
    substr,
    try_element_at,
    weekday,
    weekofyear,
    when,
)

from tenorbook.functions.dates import MONTH_NAMES

# Month names in English, German, French, Spanish, Italian and Dutch.
_MONTH_NAMES_BY_LANGUAGE = (
    " ".join(MONTH_NAMES),
    "januar februar märz april mai juni juli august september oktober november dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "gennaio febbraio marzo aprile maggio giugno luglio agosto settembre ottobre novembre dicembre",
    "januari februari maart april mei juni juli augustus september oktober november december",
)


def _build_month_lookup() -> dict[str, int]:
    """Map month names and their unambiguous three- and four-letter abbreviations to month numbers."""
    months_by_token = defaultdict(set)
    for names in _MONTH_NAMES_BY_LANGUAGE:
        for month, name in enumerate(names.split(), start=1):
            for token in (name, name[:4], name[:3]):
                months_by_token[token].add(month)
    return {
        token: min(months)
        for token, months in months_by_token.items()
        if len(months) == 1
    }


_MONTH_LOOKUP = _build_month_lookup()
_QUARTER_START_MONTHS = {"": 1, "q1": 1, "q2": 4, "q3": 7, "q4": 10}
_MONTH_NAME_PATTERN = rf"(?<!\p{{L}})(?:{'|'.join(_MONTH_LOOKUP)})(?!\p{{L}})"

# English ordinals up to twentieth, extended below to thirty-first.
_ORDINALS = (
    "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth fourteenth "
    "fifteenth sixteenth seventeenth eighteenth nineteenth twentieth"
).split()
_ORDINALS += [
    *[f"twenty-{word}" for word in _ORDINALS[:9]],
    "thirtieth",
    "thirty-first",
]
_ORDINAL_TO_DAY = {word: day for day, word in enumerate(_ORDINALS, start=1)}

# Regexes for date components. "#" is replaced with the format's index to keep group names unique.
_COMPONENT_PATTERNS = {
    "year": r"(?<y#>[12]\d{3})",
    "any_year": r"'?(?<y#>[12]\d{3}|\d\d)",
    "short_year": r"(?!19|20)(?<y#>\d\d)",
    "month": r"(?<m#>1[0-2]|0?[1-9])",
    "month2": r"(?<m#>1[0-2]|0[1-9])",
    "name": f"(?<m#>{_MONTH_NAME_PATTERN})",
    "day": rf"(?<d#>\d\d?+|\b(?:{'|'.join(_ORDINAL_TO_DAY)})\b)",
    "quarter": r"(?<m#>q[1-4])",
    "week": r"(?<m#>w\d\d)(?:-?(?<d#>[1-7]))?",
    "gap": r"[\s,./-]*+",
    "mark": r"(?: *+[-/.] *+| )",
}

# Date formats in order of precedence. Ambiguous dates are day first with dots, month first with other separators.
_DATE_FORMATS = (
    r"{year}(?:{mark}|[_年] ?){month}(?:{mark}|[_月] ?){day}",
    r"{day} ?\. ?{month} ?\. ?{any_year}",
    r"{month}{mark}{day}{mark}{any_year}",
    r"{day}{mark}{month}{mark}{any_year}",
    r"{year}{gap}{name}{gap}{day}",
    r"{day}{gap}{name}{gap}{any_year}",
    r"{name}{gap}{day}[\s,./-]++{any_year}",
    r"{name}{gap}{year}",
    r"{year}{gap}{name}",
    r"{quarter}{gap}{year}",
    r"{year}{gap}{quarter}",
    r"{year}{gap}{week}",
    r"{year} ?[-/.] ?{month}(?! ?[-/.] ?\d)",
    r"(?<!\d ?[-/.] ?){month} ?[-/.] ?{year}",
    r"{year}{month2}(?=\d\d){day}(?:t?\d{{4}}(?:\d\d)?)?",
)

# A standalone number is parsed as a date only if no word is adjacent and the text has no other digit or month name.
_STANDALONE_FORMATS = (
    r"{short_year}{month2}(?=\d\d){day}",
    r"{year}{month2}?",
    r"(?<y#>\d\d){month2}(?=\d\d){day}",
)

# Stripped before matching: times with their time zones, ordinal suffixes, and filler words such as "of" or "circa".
_NOISE_PATTERNS = (
    r"(?:(?<=\d)t|(?<!\d))\d\d?:\d\d(?::\d\d(?:[.,]\d++)?)? ?(?:[ap]m)? ?"
    r"(?:z|utc|gmt|[a-z]{1,2}[sde]t\b)?(?:[+-]\d\d:?\d\d)?",
    r"(?<=-\d\d)[- ]\d\d\.\d\d\.\d\d(?:\.\d++)?(?!\d)",
    r"(?<=\d)(?:st|nd|rd|th|er)\b",
    r"\b(?:of|the|de|in|approx|approximately|about|around|circa|ca)\b\.?",
)


def extract_date_parts(text: Column) -> Column:
    """Extract the first date in the text as raw [year, month/quarter/week, day] strings. Missing parts are empty."""
    patterns = [
        fmt.format(**_COMPONENT_PATTERNS).replace("#", str(index))
        for index, fmt in enumerate(_DATE_FORMATS + _STANDALONE_FORMATS)
    ]
    # Reject matches inside a longer numeric sequence, so that 2024-13-01 is not partially parsed.
    date_regex = rf".*?(?<!\d)(?<!\d[-/.])(?:{'|'.join(patterns[: len(_DATE_FORMATS)])})(?![-/.]?\d)"
    standalone_regex = rf"(?!.*?{_MONTH_NAME_PATTERN})\D*+(?<!\p{{L}}[ -]?)(?:{'|'.join(patterns[len(_DATE_FORMATS) :])})(?! ?\p{{L}})\D*+\z"
    replacement = "|".join(
        "".join(
            f"${{{part}{index}}}"
            for index, pattern in enumerate(patterns)
            if f"<{part}{index}>" in pattern
        )
        for part in "ymd"
    )
    hyphenated = regexp_replace(lower(text), r"\b(twenty|thirty) ", "$1-")
    cleaned = regexp_replace(hyphenated, "|".join(_NOISE_PATTERNS), " ")
    return split(
        regexp_replace(
            cleaned, rf"(?s)\A(?:{date_regex}|{standalone_regex})?.*+", replacement
        ),
        r"\|",
    )


def date_from_parts(parts: Column, pivot_year: Column | int = 1970) -> Column:
    """Return the start date of the period found by ``extract_date_parts``, or null if it is missing or invalid.

    Two-digit years resolve to the 100-year window starting at ``pivot_year``. Week numbers follow ISO 8601.
    """
    raw_year, month, day = (get(parts, index) for index in range(3))
    token_values = _QUARTER_START_MONTHS | _MONTH_LOOKUP | _ORDINAL_TO_DAY
    token_map = str_to_map(
        lit(",".join(f"{token}:{value}" for token, value in token_values.items()))
    )
    month_number, day_number = (
        coalesce(try_element_at(token_map, part), part) for part in (month, day)
    )
    expanded_year = pivot_year + pmod(raw_year.try_cast("int") - pivot_year, lit(100))
    year = when(length(raw_year) == 2, expanded_year).otherwise(
        raw_year.try_cast("int")
    )

    week = substr(month, lit(2)).try_cast("int")
    week1_anchor = make_date(year, lit(1), lit(4))
    week_date = date_add(
        week1_anchor,
        7 * (week - 1) + day_number.try_cast("int") - 1 - weekday(week1_anchor),
    )
    calendar_date = concat_ws("-", year, month_number, day_number).try_cast("date")
    parsed = when(
        month.startswith("w"), when(weekofyear(week_date) == week, week_date)
    ).otherwise(calendar_date)
    return when(raw_year != "", parsed)


def infer_date_precision(parts: Column) -> Column:
    """Return the precision of ``extract_date_parts`` output: ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    month, day = get(parts, 1), get(parts, 2)
    return (
        when(day != "", "day")
        .when(month.startswith("w"), "week")
        .when(month.startswith("q"), "quarter")
        .when(month != "", "month")
        .otherwise("year")
    )
