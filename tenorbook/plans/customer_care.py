"""Plans for customer balances, duplicate detection, dormancy and archiving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenorbook.jobs.customer_archive import CustomerArchive
from tenorbook.jobs.customer_extracts import CustomerExtracts
from tenorbook.operators import customers, dormancy, names
from tenorbook.plans import BOOK_CLOSE_DATE, YEAR_START_DATE
from tenorbook.sources.book import Book
from tenorbook.sources.databases import configured_store
from tenorbook.sources.outputs import OutputFolder


def _read_accounts(spark: SparkSession, data_dir: str, table: str | None) -> DataFrame:
    return (
        configured_store(spark).read(table)
        if table
        else Book(spark, data_dir).customer_accounts
    )


def customer_balances(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return all customer names and balances, defaulting missing or non-numeric balances to 0.

    The account system stores balances as free text; this makes them safe to sum without dropping rows.
    If ``table`` is set, accounts are read from that table in the configured store instead of from the book.
    """
    return customers.customer_balances(_read_accounts(spark, data_dir, table))


def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = "CU-000000001",
    table: str | None = None,
) -> DataFrame:
    """Return one customer's balance records.

    The id may be untrusted user input: quotes and wildcards are matched literally.
    See ``customer_balances`` for ``table``.
    """
    return customers.customer_lookup(
        _read_accounts(spark, data_dir, table), customer_id
    )


def customer_records_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list of balance records for each customer.

    Uses a single join instead of one lookup per customer. A customer without records gets an empty list.
    """
    book = Book(spark, data_dir)
    return customers.customer_records_by_id(book.customers, book.customer_accounts)


def customer_record_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Paginate each customer's balance records.

    Use this when a customer's full list would not fit in one row or message.
    """
    return customers.paginate_records(
        Book(spark, data_dir).customer_accounts, page_size
    )


def customer_extract_run(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = "CU-000000001",
    location: str | None = None,
) -> DataFrame:
    """Stage customers and accounts in the configured store, write the three balance extracts, and return them.

    ``extract_name`` is ``balances`` for all account rows, ``lookup`` for the requested customer's rows and ``by_id``
    for rows of known customers. In ``by_id``, a customer without accounts gets one row with a null name and balance.
    """
    book = Book(spark, data_dir)
    store = configured_store(spark)
    store.replace("staged_customers", book.customers)
    store.replace("staged_customer_accounts", book.customer_accounts)
    extracts = CustomerExtracts(OutputFolder.given_or_fresh(spark, location))
    extracts.replace(store, "staged_customers", "staged_customer_accounts", customer_id)
    return extracts.read()


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customers with different ids and near-identical names.

    A duplicated customer's exposure is split across its ids. ``nearest_id`` is the first candidate to review.
    """
    return names.similar_customer_names(Book(spark, data_dir).customer_accounts)


def customer_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = BOOK_CLOSE_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write and return one record per customer with exposure, cost, payment behaviour and balance.

    Account managers and dashboards read this denormalised table instead of joining four tables.
    """
    book = Book(spark, data_dir)
    outputs = OutputFolder.given_or_fresh(spark, location)
    overview = customers.customer_overview(
        book.customers, book.agreements, book.payments, book.customer_accounts, as_of
    )
    outputs.replace("customer_overview", overview)
    return outputs.read("customer_overview")


def dormant_customers(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Find customers with an active agreement and no payments in the last 90 days.

    This is the call list for collections. A payment on any agreement, even a closed one, counts as activity.
    """
    book = Book(spark, data_dir)
    return dormancy.dormant_customers(
        book.customers, book.agreements, book.payments, as_of
    )


def dormancy_spells(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Find every period of more than 90 days in which a customer made no payments.

    ``running_agreements`` distinguishes customers who stopped paying from those with nothing due.
    """
    book = Book(spark, data_dir)
    return dormancy.dormancy_spells(book.agreements, book.payments, as_of)


def archive_ended_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = YEAR_START_DATE,
    location: str | None = None,
) -> DataFrame:
    """Archive former customers and return each customer's archive status and row counts.

    Their agreements, payments and account rows are archived too, which keeps the live tables small. The live tables
    are the job's own copies, so the book is not modified. To simulate an interruption between tables, one job
    starts the move and a second resumes it from persisted state.
    """
    outputs = OutputFolder.given_or_fresh(spark, location)
    interrupted_job = CustomerArchive(outputs)
    interrupted_job.create(Book(spark, data_dir))
    interrupted_job.begin(cutoff)
    interrupted_job.move("agreements")

    restarted_job = CustomerArchive(outputs)
    restarted_job.resume()
    return restarted_job.census()
