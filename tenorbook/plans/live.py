"""Plans that run the streaming jobs over stored messages.

When messages are replayed in two deliveries, the job stops after the first and a new instance resumes
from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorbook.plans import FEED_START_DATE, LAST_QUARTER_START_DATE
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder
from tenorbook.streaming.agreements import ErrorMonitor, ExportCleaner, RiskScorer
from tenorbook.streaming.feeds import replay_export_files, replay_table, table_stream
from tenorbook.streaming.job import StreamJob
from tenorbook.streaming.payments import (
    ClosureAlerts,
    DailyCollections,
    DormancyWatch,
    PaymentIngest,
    RollingLateRate,
)


def _run_on_tables(book: Book, kind: type[StreamJob]) -> DataFrame:
    job = kind(
        OutputFolder.fresh(book.spark, "stream"), *map(book.table, kind.static_tables)
    )
    job.catch_up(*[table_stream(book, table) for table in kind.streams])
    return job.result()


def _run_per_delivery(
    book: Book,
    deliveries: Iterable[DataFrame],
    kind: type[StreamJob],
    *static_tables: DataFrame,
) -> DataFrame:
    outputs = OutputFolder.fresh(book.spark, "stream")
    for stream in deliveries:
        job = kind(outputs, *static_tables)
        job.catch_up(stream)
    return job.result()


def _replay_by_quarter(book: Book, table: str) -> Iterable[DataFrame]:
    return replay_table(
        book, table, arrives_first=col("received_at") < LAST_QUARTER_START_DATE
    )


def stream_clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV export files as they arrive, appending each file's rows exactly once.

    Rows become available without waiting for a full load. Malformed lines are quarantined.
    """
    book = Book(spark, data_dir)
    return _run_per_delivery(book, replay_export_files(book), ExportCleaner)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality for the change stream, marking days with a high error rate.

    A day triggers an alert when more than 10% of its changes are flagged, which suggests an upstream problem.
    """
    return _run_on_tables(Book(spark, data_dir), ErrorMonitor)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's risk exposure from the change stream.

    The scores always match those of the updated ledger, without a full recomputation.
    """
    book = Book(spark, data_dir)
    return _run_per_delivery(
        book, _replay_by_quarter(book, "agreement_changes"), RiskScorer, book.agreements
    )


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed payment exactly once, enrich it with its customer, and accept or quarantine it.

    ``outcome`` gives the reason a payment cannot be posted. Late-arriving messages are never dropped.
    """
    book = Book(spark, data_dir)
    return _run_per_delivery(
        book, _replay_by_quarter(book, "payment_feed"), PaymentIngest, book.agreements
    )


def stream_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily collections per currency from the payment stream, reporting delayed messages separately.

    A message counts as delayed after 72 hours. The delayed totals show how much a day was initially under-reported.
    """
    return _run_on_tables(Book(spark, data_dir), DailyCollections)


def stream_late_payment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling twelve-week late-payment rate per asset type from the payment stream.

    A window starts every Monday and is reported once it has more than 100 payments.
    """
    return _run_on_tables(Book(spark, data_dir), RollingLateRate)


def stream_dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the list of dormant customers as payments arrive and time advances.

    Time comes from the feed rather than the wall clock, so replays are deterministic.
    """
    book = Book(spark, data_dir)
    static_tables = (
        book.customers,
        book.agreements,
        book.payments.filter(col("payment_date") < FEED_START_DATE),
    )
    return _run_per_delivery(
        book, _replay_by_quarter(book, "payment_feed"), DormancyWatch, *static_tables
    )


def stream_payments_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments collected within 30 days after their agreement was closed or deleted.

    These payments may need to be refunded. The payment and closure events can arrive in either order.
    """
    return _run_on_tables(Book(spark, data_dir), ClosureAlerts)
