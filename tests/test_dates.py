"""Tests for parsing supported date formats and inferring free-form dates. All input strings are synthetic."""

import datetime as dt
import random

from pyspark.sql.functions import col, when

from tenorbook.functions.dates import (
    month_from_index,
    month_index,
    parse_date_text,
    shift_month_start,
)
from tenorbook.operators.profiling import recover_dates
from tenorbook.plans.quality import free_form_date_parsing, parse_dates
from tests.helpers import evaluate_column_function, rows, table

PARSEABLE_DATES = {
    "2024-03-05": "2024-03-05",
    "  2024-3-5 ": "2024-03-05",
    "2024-03-05 10:15": "2024-03-05 10:15",
    "2024-03-05T23:59:59.999999": "2024-03-05 23:59:59.999999",
    "2024-03-05T10:15:00Z": "2024-03-05 10:15",
    "2024-03-05T00:30-05:00": "2024-03-05 00:30",
    "2024/3/5": "2024-03-05",
    "3/4/2024": "2024-03-04",
    "13/4/2024": "2024-04-13",
    "20240229": "2024-02-29",
    "5 mar 2024": "2024-03-05",
    "MARCH 5, 2024": "2024-03-05",
    "Mar 5, 2024": "2024-03-05",
    "0001-01-01": "0001-01-01",
    "9999-12-31": "9999-12-31",
}
UNPARSEABLE_DATES = [
    None,
    "",
    "soon",
    "2023-02-29",
    "0000-01-01",
    "202403",
    "2024-03-05 junk",
    "2024-03-05T24:00",
    "2024-03-05\n",
    "2024-03-05Z",
    "13/13/2024",
    "3/4/24",
    "Sept 5, 2024",
    "Marember 5, 2024",
    "31 Apr 2024",
    "٢٠٢٤-٠١-٠٥",
]
INFERRED_DATES = {
    "17.03.2022": ("2022-03-17", "day"),
    "5.3.22": ("2022-03-05", "day"),
    "03-05-2022": ("2022-03-05", "day"),
    "25-05-2022": ("2022-05-25", "day"),
    "3/4/99": ("1999-03-04", "day"),
    "9-Feb-22": ("2022-02-09", "day"),
    "Tuesday, 5 March 2024 at 3:30 pm": ("2024-03-05", "day"),
    "signed on the 3rd of May 2024": ("2024-05-03", "day"),
    "Sept. 5th, 2024": ("2024-09-05", "day"),
    "1er août 2023": ("2023-08-01", "day"),
    "12. März 2021": ("2021-03-12", "day"),
    "2024年3月5日": ("2024-03-05", "day"),
    "20240305T101500": ("2024-03-05", "day"),
    "note " * 2_000 + "2024.03.05": ("2024-03-05", "day"),
    "240305": ("2024-03-05", "day"),
    "201231": ("2020-12-31", "day"),
    "5 / 3 / 2024": ("2024-05-03", "day"),
    "March the fifth, 2024": ("2024-03-05", "day"),
    "twenty first of May 2024": ("2024-05-21", "day"),
    "2024-W10-2": ("2024-03-05", "day"),
    "Tue Mar 05 10:15:00 UTC 2024": ("2024-03-05", "day"),
    "Tue Mar 05 10:15:00 CEST 2024": ("2024-03-05", "day"),
    "2024-03-05-10.15.00": ("2024-03-05", "day"),
    "2021-W01": ("2021-01-04", "week"),
    "2024-W53-1": (None, "unreadable"),
    "2024 - 13 - 01": (None, "unreadable"),
    "March, the ides, 2024": (None, "unreadable"),
    "AG-240305": (None, "unreadable"),
    "202403": ("2024-03-01", "month"),
    "March 2024": ("2024-03-01", "month"),
    "2024-11": ("2024-11-01", "month"),
    "Q3 2023": ("2023-07-01", "quarter"),
    "2019": ("2019-01-01", "year"),
    "2024-03-05": ("2024-03-05", "accepted"),
    "2024-13-01": (None, "unreadable"),
    "30.02.2024": (None, "unreadable"),
    "see ticket 2019": (None, "unreadable"),
    "": (None, "unreadable"),
    None: (None, "missing"),
}


def collect_recovered_dates(spark, date_strings) -> dict:
    result_df = recover_dates(
        table(spark, "text string", [[text] for text in date_strings]), ["text"]
    )
    return {
        text: (date and date.isoformat(), parse_status)
        for text, date, parse_status in rows(result_df)
    }


def test_parses_all_supported_formats(spark):
    expected = {
        text: dt.datetime.fromisoformat(timestamp)
        for text, timestamp in PARSEABLE_DATES.items()
    }
    assert evaluate_column_function(spark, parse_date_text, PARSEABLE_DATES) == expected


def test_unparseable_dates_return_null(spark):
    assert evaluate_column_function(
        spark, parse_date_text, UNPARSEABLE_DATES
    ) == dict.fromkeys(UNPARSEABLE_DATES)


def test_extra_formats_do_not_override_default_formats(spark):
    def parse_with_extra_formats(column):
        return parse_date_text(column, ["d.M.yyyy", "d/M/yyyy"])

    assert evaluate_column_function(
        spark, parse_with_extra_formats, ["3.4.2024", "3/4/2024", "soon"]
    ) == {
        "3.4.2024": dt.datetime(2024, 4, 3),
        "3/4/2024": dt.datetime(2024, 3, 4),
        "soon": None,
    }


def test_infers_free_form_dates_and_their_precision(spark):
    assert collect_recovered_dates(spark, INFERRED_DATES) == INFERRED_DATES


def test_end_date_century_is_inferred_from_start_date(spark):
    date_ranges = [
        ("2024-03-05", "31-Dec-99"),
        ("1-Jan-95", "31-Dec-99"),
        (None, "31-Dec-99"),
        ("2024-03-05", "1-Jan-23"),
    ]
    result_df = recover_dates(
        table(spark, "start_date string, end_date string", date_ranges)
    )
    assert [row.end_date_recovered.year for row in result_df.collect()] == [
        2099,
        1999,
        2099,
        2023,
    ]


def test_free_form_dates_round_trip(spark):
    formats = [
        "%d.%m.%Y",
        "%Y.%m.%d",
        "%m-%d-%y",
        "%d-%b-%Y",
        "%A, %d %B %Y",
        "%b %d %Y 09:30",
        "due %d%b%Y, unpaid",
    ]
    dates = [
        dt.date(1970, 1, 1) + dt.timedelta(offset)
        for offset in random.Random(1).sample(range(36_500), 200)
    ]
    expected = {
        date.strftime(fmt): (date.isoformat(), "day")
        for date in dates
        for fmt in formats
    }
    assert collect_recovered_dates(spark, expected) == expected


def test_date_recovery_preserves_rows_and_matches_strict_parsing(spark, odd_book):
    accepted_date = when(
        col("start_date_reading") == "accepted", col("start_date_recovered")
    )
    assert rows(
        free_form_date_parsing(spark, odd_book).select("agreement_id", accepted_date)
    ) == rows(
        parse_dates(spark, odd_book).select(
            "agreement_id", col("start_date").cast("date")
        )
    )


def test_month_arithmetic_crosses_year_boundaries(spark):
    def get_next_month_start(column):
        return month_from_index(month_index(column.cast("date")) + 1)

    assert evaluate_column_function(spark, get_next_month_start, ["2023-12-31"]) == {
        "2023-12-31": dt.date(2024, 1, 1)
    }
    assert shift_month_start(dt.date(2024, 1, 31), -13) == dt.date(2022, 12, 1)
