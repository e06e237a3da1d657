"""Summaries, reports and statements."""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenorbook.operators.cleaning import clean_agreements
from tenorbook.operators.customers import get_rounded_balances
from tenorbook.operators.exposure import risk_scores
from tenorbook.plans import BOOK_CLOSE_DATE
from tenorbook.reports import bundle, html, statements, summary, template, text
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.workspace import materialise

LEDGER_TITLE = "Loan Agreements Report"
LEDGER_COLUMNS = (
    "agreement_id",
    "customer_id",
    "asset_type",
    "monthly_payment",
    "status",
)


def _ledger_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Book(spark, data_dir).agreements.select(*LEDGER_COLUMNS)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and numeric column means and sums for payments, raw agreements and customers.

    These are exact control totals, suitable for reconciling two copies of a table.
    """
    book = Book(spark, data_dir)
    summaries = [
        summary.numeric_summary(book.table(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("payments", "raw_agreements", "customers")
    ]
    return reduce(DataFrame.union, summaries)


def run_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a text summary of the raw agreements load and return its lines.

    Includes the record count, the count per error flag and each customer's risk score, for load sign-off.
    """
    cleaned = clean_agreements(Book(spark, data_dir).raw_agreements)
    document = text.run_summary(cleaned, materialise(risk_scores(cleaned)))
    return document.write_and_number(
        OutputFolder.given_or_fresh(spark, location), "run_summary"
    )


def text_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the ledger as a plain-text report and return its lines.

    The report has a summary followed by all agreements in fixed-width columns, for printing or diffing.
    """
    document = text.text_report(_ledger_listing(spark, data_dir), ["agreement_id"])
    return document.write_and_number(
        OutputFolder.given_or_fresh(spark, location), bundle.TEXT
    )


def html_report(
    spark: SparkSession,
    data_dir: str,
    title: str = "Report",
    location: str | None = None,
) -> DataFrame:
    """Write all customer balances as an HTML page and return its fragments.

    Names come from an external system and may contain markup, so all text is escaped.
    """
    balances = get_rounded_balances(Book(spark, data_dir).customer_accounts)
    document = html.html_report(balances, title, balances.columns)
    outputs = OutputFolder.given_or_fresh(spark, location)
    return document.write_and_number(outputs, bundle.HTML).toDF("position", "html")


def templated_report(
    spark: SparkSession,
    data_dir: str,
    page_template: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the ledger using a page template (one card per agreement by default) and return its fragments.

    Templates allow layout changes without code changes; see ``reports.template`` for the supported syntax.
    """
    template_text = page_template or resources.files(__package__).joinpath(
        "agreement_cards.html"
    ).read_text("utf-8")
    document = template.templated_report(
        _ledger_listing(spark, data_dir), template_text, LEDGER_TITLE, ["agreement_id"]
    )
    outputs = OutputFolder.given_or_fresh(spark, location)
    return document.write_and_number(outputs, bundle.HTML).toDF("position", "html")


def report_bundle(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the ledger as HTML, text and CSV, then read back each output's row count and summary metrics.

    The three rows should differ only in ``format``; any other difference indicates an incomplete output.
    """
    outputs = OutputFolder.given_or_fresh(spark, location)
    bundle.write_report_bundle(
        _ledger_listing(spark, data_dir), outputs, LEDGER_TITLE, ["agreement_id"]
    )
    return bundle.read_back_bundle(outputs)


def customer_statements(
    spark: SparkSession,
    data_dir: str,
    year: int = BOOK_CLOSE_DATE.year,
    location: str | None = None,
) -> DataFrame:
    """Write an annual payment statement for every customer who paid in the year, and return the lines.

    Each statement's lines are contiguous in the output files, so they can be split by customer for delivery.
    """
    book = Book(spark, data_dir)
    lines = statements.statement_lines(
        book.customers, book.agreements, book.payments, year
    )
    return statements.write_statements(
        lines, OutputFolder.given_or_fresh(spark, location)
    )
