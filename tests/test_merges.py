"""Test change and payment merges for out-of-order batches, idempotency and failure recovery."""

import shutil
from pathlib import Path

import pytest

from tenorbook.jobs import payment_merge
from tenorbook.jobs.change_merge import (
    AgreementTable,
    RiskScoreTable,
    iter_monthly_batches,
)
from tenorbook.operators.cleaning import fill_customer_id
from tenorbook.operators.exposure import risk_scores
from tenorbook.plans.catalogue import load_reference_sql
from tenorbook.plans.updates import payment_feed_conflicts
from tenorbook.sources.book import Book
from tests.helpers import assert_matches_sql, book_table, rows, stop_at_marker


def test_merge_handles_out_of_order_and_duplicate_batches(spark, odd_book, outputs):
    book = Book(spark, odd_book)
    target = AgreementTable(outputs)
    target.create(book.agreements)
    batches = list(iter_monthly_batches(book.agreement_changes))
    for month, changes in [*reversed(batches), batches[0], ("again", batches[1][1])]:
        target.merge(month, changes)
    assert_matches_sql(
        target.read(), odd_book, load_reference_sql("upsert_agreement_changes")
    )
    assert AgreementTable(outputs).applied_batches == [
        "2025-12-01",
        "2025-10-01",
        "2025-07-01",
        "again",
    ]


def test_stale_changes_do_not_undo_newer_updates_or_deletes(spark, outputs):
    target = AgreementTable(outputs)
    target.create(book_table(spark, "agreements", {}, {}))
    newer = [{"is_deleted": True}, {"agreement_id": "A2", "status": "CLOSED"}]
    older = [
        {
            "agreement_id": f"A{number}",
            "change_id": 10 + number,
            "changed_at": "2025-06-01",
        }
        for number in (1, 2)
    ]
    target.merge("newer", book_table(spark, "agreement_changes", *newer))
    target.merge("older", book_table(spark, "agreement_changes", *older))
    assert rows(target.read(), "agreement_id", "status", "last_change_id") == [
        ("A2", "closed", 2)
    ]


def test_incremental_scores_match_full_recomputation_after_each_batch(
    spark, odd_book, outputs
):
    book = Book(spark, odd_book)
    scores = RiskScoreTable(outputs)
    scores.create(book.agreements)
    for month, changes in iter_monthly_batches(book.agreement_changes):
        scores.apply(month, changes)
        assert rows(scores.read()) == rows(
            risk_scores(fill_customer_id(scores.agreements.read()))
        )


@pytest.mark.parametrize("table", ["scored_agreements", "current_scores"])
def test_retry_completes_partially_applied_batch(spark, outputs, table):
    ledger = book_table(spark, "agreements", {}, {})
    reassignment = book_table(spark, "agreement_changes", {"customer_id": "C2"})
    RiskScoreTable(outputs).create(ledger)
    with stop_at_marker(f"{table}/_applied"):
        RiskScoreTable(outputs).apply("july", reassignment)
    for _ in range(2):
        scores = RiskScoreTable(outputs)
        scores.create(ledger)
        scores.apply("july", reassignment)
        scores.log_batch("july")
        assert rows(scores.read_log()) == [
            ("C1", 100, 1, -100, "july"),
            ("C2", 100, 1, 100, "july"),
        ]


def test_new_change_in_redelivered_batch_is_merged(spark, outputs):
    scores = RiskScoreTable(outputs)
    target = AgreementTable(outputs)
    changes = [
        {"monthly_payment": "150"},
        {"monthly_payment": "170", "changed_at": "2025-07-20"},
    ]
    for count in (1, 2, 2, 1):
        for job, merge in ((scores, scores.apply), (target, target.merge)):
            job.create(book_table(spark, "agreements", {}))
            merge("july", book_table(spark, "agreement_changes", *changes[:count]))
        scores.log_batch("july")
    assert rows(target.read(), "monthly_payment") == [(170,)]
    assert rows(scores.read_log()) == [("C1", 170, 1, 70, "july")]


def test_payment_feed_conflicts_reads_source_files_without_materialising(
    spark, odd_book
):
    assert all(
        odd_book in path
        for path in payment_feed_conflicts(spark, odd_book).inputFiles()
    )


def test_feed_merge_appends_files_only_to_partitions_with_new_payments(spark, outputs):
    def list_data_files() -> set[Path]:
        return set(Path(outputs.path(payment_merge.PAYMENTS)).glob("*/*.parquet"))

    target = payment_merge.PaymentTable(outputs)
    target.create(
        book_table(
            spark,
            "payments",
            {"payment_date": "2025-07-01"},
            {"payment_date": "2025-07-01"},
        )
    )
    initial_files = list_data_files()
    feed = book_table(
        spark,
        "payment_feed",
        {},
        {"is_late": None},
        *[{"payment_id": 3, "paid_at": "2025-08-09"}] * 2,
    )
    for batch in ("july", "july", "redelivered"):
        target.merge(batch, feed)
        totals = target.monthly_totals()
        assert rows(totals, "payment_count", "inserted_count", "conflict_count") == [
            (1, 1, 0),
            (2, 0, 1),
        ]
        assert rows(
            target.conflicts(), "payment_id", "stored_is_late", "feed_is_late"
        ) == [(2, False, None)]
        assert [path.parent.name for path in list_data_files() ^ initial_files] == [
            "payment_month=2025-08-01"
        ]


def test_orphaned_task_files_from_interrupted_merge_are_not_committed(spark, outputs):
    target = payment_merge.PaymentTable(outputs)
    target.create(book_table(spark, "payments", {}))
    folder = Path(outputs.path(payment_merge.PAYMENTS))
    (partition_dir,) = folder.glob("payment_month=*")
    shutil.copytree(
        partition_dir,
        folder
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / "payment_month=2025-07-01",
    )
    target.merge("july", book_table(spark, "payment_feed", {"payment_id": 2}))
    assert rows(outputs.read(payment_merge.PAYMENTS), "payment_id") == [(1,), (2,)]
