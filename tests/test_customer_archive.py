"""Tests that archiving selects eligible customers and never loses or duplicates rows."""

import datetime as dt
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from tenorbook.jobs.customer_archive import TABLES, CustomerArchive
from tenorbook.sources.batch_tables import AppendTable
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder
from tests.helpers import book_table, rows

CUTOFF = dt.date(2025, 1, 1)
CLOSED_AGREEMENT = {"status": "Closed", "end_date": "2024-12-31"}

AGREEMENTS = {
    "A1": {"customer_id": "gone"},
    "A2": {"customer_id": "gone"},
    "A3": {"customer_id": "ends on the day", "end_date": "2025-01-01"},
    "A4": {"customer_id": "pays on the day"},
    "A5": {"customer_id": "pays undated"},
    "A6": {"customer_id": "one runs on"},
    "A7": {"customer_id": "one runs on", "status": None},
    "A8": {"customer_id": "padded", "status": "closed "},
    "A9": {"customer_id": "no end", "end_date": None},
    "A10": {"customer_id": "stranger"},
    "A11": {"customer_id": None},
}
PAYMENTS = [("A1", "2024-12-31")] * 40 + [
    ("A4", "2025-01-01"),
    ("A5", None),
    ("A10", "2024-01-01"),
    (None, None),
]
EXPECTED_CUSTOMER_SUMMARY = [
    ("ends on the day", "live", 1, 0, 0),
    ("gone", "archive", 2, 40, 30),
    ("no agreements", "live", 0, 0, 1),
    ("no end", "live", 1, 0, 0),
    ("one runs on", "live", 2, 0, 0),
    ("padded", "live", 1, 0, 0),
    ("pays on the day", "live", 1, 1, 0),
    ("pays undated", "live", 1, 1, 0),
]


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> Book:
    book = Book(spark, str(tmp_path_factory.mktemp("ending_book")))
    tables = {
        "customers": [
            {"customer_id": customer_id}
            for customer_id, *_ in EXPECTED_CUSTOMER_SUMMARY
        ],
        "agreements": [
            {"agreement_id": key, **CLOSED_AGREEMENT, **terms}
            for key, terms in AGREEMENTS.items()
        ],
        "payments": [
            {"agreement_id": key, "payment_date": day} for key, day in PAYMENTS
        ],
        "customer_accounts": [
            {"customer_id": key}
            for key in ["gone"] * 30 + ["no agreements", "stranger", None]
        ],
    }
    for name, records in tables.items():
        book_table(spark, name, *records).write.parquet(book.path(name))
    return book


@pytest.fixture
def archive(book, outputs) -> CustomerArchive:
    archive = CustomerArchive(outputs)
    archive.create(book)
    return archive


def assert_live_and_archived_match_source(archive: CustomerArchive, book: Book) -> None:
    for name in TABLES:
        assert Counter(
            rows(archive.live(name).union(archive.archived(name)))
        ) == Counter(rows(book.table(name)))


def test_archives_only_known_customers_with_all_agreements_ended(
    archive, book, as_if_large
):
    archive.run(CUTOFF)
    assert rows(archive.census()) == EXPECTED_CUSTOMER_SUMMARY
    assert rows(archive.archived("agreements"), "agreement_id") == [("A1",), ("A2",)]
    assert_live_and_archived_match_source(archive, book)


def test_rerun_modifies_no_files_and_later_cutoff_archives_more_customers(
    archive, book
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(archive.outputs.location).rglob("*")
        }

    archive.run(CUTOFF)
    first_run_mtimes = get_file_mtimes()
    archive.create(book)
    archive.run(CUTOFF)
    assert get_file_mtimes() == first_run_mtimes

    archive.run(dt.date(2025, 1, 2))
    assert rows(archive.archived("customers"), "customer_id") == [
        ("ends on the day",),
        ("gone",),
        ("pays on the day",),
    ]
    assert_live_and_archived_match_source(archive, book)


@pytest.mark.parametrize("table", TABLES)
def test_interruption_between_archive_and_delete_does_not_lose_or_duplicate_rows(
    archive, book, table
):
    original_replace = OutputFolder.replace

    def replace_or_fail(outputs, name, *args):
        if name == f"live_{table}.1":
            raise InterruptedError
        return original_replace(outputs, name, *args)

    with (
        mock.patch.object(OutputFolder, "replace", replace_or_fail),
        pytest.raises(InterruptedError),
    ):
        archive.run(CUTOFF)
    assert_live_and_archived_match_source(archive, book)

    restarted_archive = CustomerArchive(archive.outputs)
    restarted_archive.run(CUTOFF)
    assert rows(restarted_archive.census()) == EXPECTED_CUSTOMER_SUMMARY
    assert_live_and_archived_match_source(restarted_archive, book)


def test_archiving_scans_each_table_once(archive, spark):
    archive.begin(CUTOFF)
    with (
        mock.patch.object(
            OutputFolder, "replace", autospec=True, side_effect=OutputFolder.replace
        ) as replace_spy,
        mock.patch.object(
            AppendTable, "append", autospec=True, side_effect=AppendTable.append
        ) as append_spy,
    ):
        archive.resume()
    sources = [
        " ".join(call.args[2].inputFiles())
        for call in replace_spy.call_args_list + append_spy.call_args_list
    ]
    assert [
        sum(f"/live_{name}.0/" in source for source in sources) for name in TABLES
    ] == [1, 1, 1, 1]
    assert rows(archive.census()) == EXPECTED_CUSTOMER_SUMMARY

    live_files = [
        path
        for (path,) in rows(
            archive.live("payments").selectExpr("input_file_name()").distinct()
        )
    ]
    assert rows(spark.read.parquet(*live_files)) == rows(archive.live("payments"))


@pytest.mark.parametrize("written", [7, 40])
def test_interrupted_archive_write_keeps_rows_in_live_table(archive, book, written):
    original_append = AppendTable.append

    def append_then_fail(table, batch, df):
        original_append(table, batch, df.limit(written))
        raise InterruptedError

    archive.begin(CUTOFF)
    with (
        mock.patch.object(AppendTable, "append", append_then_fail),
        pytest.raises(InterruptedError),
    ):
        archive.move("payments")
    assert rows(archive.archived("payments")) == []
    assert_live_and_archived_match_source(archive, book)

    restarted_archive = CustomerArchive(archive.outputs)
    restarted_archive.resume()
    assert rows(restarted_archive.census()) == EXPECTED_CUSTOMER_SUMMARY
    assert_live_and_archived_match_source(restarted_archive, book)


def test_archiving_preserves_duplicates_and_handles_empty_tables(
    spark, outputs, tmp_path, as_if_large
):
    book = Book(spark, str(tmp_path / "book"))
    tables = {
        "customers": [{}] * 2,
        "agreements": [{"agreement_id": "A1", **CLOSED_AGREEMENT}] * 2
        + [{"agreement_id": None, **CLOSED_AGREEMENT}],
        "payments": [{"payment_id": 1, "payment_date": "2024-01-01"}] * 2
        + [{"agreement_id": None}],
        "customer_accounts": [],
    }
    for name, records in tables.items():
        book_table(spark, name, *records).write.parquet(book.path(name))
    archive = CustomerArchive(outputs)
    archive.create(book)
    archive.run(CUTOFF)
    assert [archive.archived(name).count() for name in TABLES] == [2, 2, 2, 0]
    assert [archive.live(name).count() for name in TABLES] == [0, 1, 1, 0]
    assert_live_and_archived_match_source(archive, book)
