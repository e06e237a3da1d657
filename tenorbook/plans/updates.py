"""Batch processing of the change log and the payment feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorbook.jobs.change_merge import (
    AgreementTable,
    RiskScoreTable,
    iter_monthly_batches,
)
from tenorbook.jobs.payment_merge import PaymentTable, find_feed_conflicts
from tenorbook.operators import changes, snapshots
from tenorbook.plans import BOOK_CLOSE_DATE, LEDGER_DATE, PREVIOUS_CLOSE_DATE
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder


def upsert_agreement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into a stored copy of the ledger in monthly batches, and return that table.

    The latest change per agreement is kept regardless of arrival order, so batches can be replayed or reordered.
    """
    book = Book(spark, data_dir)
    target = AgreementTable(OutputFolder.fresh(spark, "merge"))
    target.create(book.agreements)
    for month, batch in iter_monthly_batches(book.agreement_changes):
        target.merge(month, batch)
    return target.read()


def incremental_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored risk scores in monthly batches, and return the log of changed scores.

    Only the changes are aggregated, avoiding a full recompute. The log shows risk staff whose exposure changed.
    """
    book = Book(spark, data_dir)
    scores = RiskScoreTable(OutputFolder.fresh(spark, "merge"))
    scores.create(book.agreements)
    for month, batch in iter_monthly_batches(book.agreement_changes):
        scores.apply(month, batch)
        scores.log_batch(month)
    return (
        scores.read_log()
        .select(col("batch").cast("date").alias("batch_month"), "*")
        .drop("batch")
    )


def agreement_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return each agreement's versions with their validity periods (SCD Type 2).

    Supports point-in-time lookups of agreement terms. The current version has a null ``valid_to``.
    """
    outputs = OutputFolder.given_or_fresh(spark, location)
    outputs.replace(
        "agreement_history",
        changes.build_agreement_history(Book(spark, data_dir).agreement_changes),
    )
    return outputs.read("agreement_history")


def payment_terms_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming payment to the agreement terms in effect at payment time.

    Using current terms would report a false ``shortfall`` for payments made before a price increase.
    """
    book = Book(spark, data_dir)
    return changes.join_payment_terms_as_of(
        book.payment_feed, book.agreement_changes, book.agreements
    )


def ledger_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Reconstruct an end-of-day ledger snapshot from the change log.

    The snapshot has the ledger's columns, so any agreement analysis can be rerun for that date. Dates before the
    log starts are rejected because the ledger's earlier state is unknown.
    """
    book = Book(spark, data_dir)
    return snapshots.ledger_as_of(
        book.agreements, book.agreement_changes, as_of, ledger_day=LEDGER_DATE
    )


def restated_risk_scores(
    spark: SparkSession, data_dir: str, as_of: dt.date = PREVIOUS_CLOSE_DATE
) -> DataFrame:
    """Find customers whose exposure at the previous quarter's close was restated by late-arriving changes.

    Shows the size of the correction to each customer's previously reported figure.
    """
    book = Book(spark, data_dir)
    return snapshots.restated_risk_scores(
        book.agreements, book.agreement_changes, as_of, ledger_day=LEDGER_DATE
    )


def exposure_bridge(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = PREVIOUS_CLOSE_DATE,
    as_of: dt.date = BOOK_CLOSE_DATE,
) -> DataFrame:
    """Break down the change in active exposure between the previous and current quarter close by currency and cause.

    The breakdown reveals new business and closures that offset each other in the total.
    """
    book = Book(spark, data_dir)
    return snapshots.exposure_bridge(
        book.agreements, book.agreement_changes, since, as_of, ledger_day=LEDGER_DATE
    )


def merge_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new payments from the feed into a stored copy of the payments table, and return its monthly totals.

    The merge is insert-only. If the feed conflicts with a posted payment, both versions are stored for manual review.
    """
    book = Book(spark, data_dir)
    target = PaymentTable(OutputFolder.fresh(spark, "merge"))
    target.create(book.payments)
    target.merge("whole-feed", book.payment_feed)
    return target.monthly_totals()


def payment_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both versions of each payment that differs between the feed and the posted table.

    These conflicts need manual review after a merge; ``differing_columns`` lists the mismatched columns.
    """
    book = Book(spark, data_dir)
    return find_feed_conflicts(book.payments, book.payment_feed)
