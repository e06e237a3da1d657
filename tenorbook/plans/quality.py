"""Export cleaning, and data quality checks for the export and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenorbook.jobs import screening
from tenorbook.operators import cleaning, profiling, reconciliation, spellings
from tenorbook.sources.book import DATE_COLUMNS, Book
from tenorbook.sources.outputs import OutputFolder


def normalise_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case the currency codes in the raw agreements.

    Pricing matches currencies exactly and would otherwise skip ``eur``.
    """
    return cleaning.normalise_currency(Book(spark, data_dir).raw_agreements)


def normalise_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case the statuses in the raw agreements.

    Pricing and the dormancy list match statuses exactly and would otherwise skip ``ACTIVE``.
    """
    return cleaning.normalise_status(Book(spark, data_dir).raw_agreements)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start and end dates of the raw agreements, setting unparseable values to null.

    The export mixes date formats, so each value is parsed independently; ``functions.dates`` lists the formats.
    """
    return cleaning.parse_dates(Book(spark, data_dir).raw_agreements)


def flag_date_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and flag raw agreements with a null start or end date.

    Both dates are required to derive an agreement's term and instalments.
    """
    return cleaning.flag_date_errors(parse_dates(spark, data_dir))


def flag_date_logic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and flag raw agreements that end on or before their start date.

    These dates are usually swapped or mistyped. Missing dates are a separate error and are not flagged here.
    """
    return cleaning.flag_date_logic_errors(parse_dates(spark, data_dir))


def flag_payment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw agreements with a zero or negative payment.

    These payments silently understate a customer's exposure. Null payments are not flagged.
    """
    return cleaning.flag_payment_errors(Book(spark, data_dir).raw_agreements)


def fill_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer IDs in the raw agreements with UNKNOWN.

    Their exposure is then grouped under one key instead of being dropped from the risk scores.
    """
    return cleaning.fill_customer_id(Book(spark, data_dir).raw_agreements)


def clean_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and validate the raw agreements, flagging invalid rows instead of dropping them.

    Totals still reconcile with the source, and downstream consumers choose which flags to filter on.
    """
    return cleaning.clean_agreements(Book(spark, data_dir).raw_agreements)


def harmonise_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the whitespace and case of IDs and codes in the raw agreements.

    Cleaning does not trim whitespace, so a padded ``EUR`` is never priced. Run this first to include those rows.
    """
    book = Book(spark, data_dir)
    return spellings.harmonise_spellings(book.raw_agreements, book.customers)


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw agreements with each error flag.

    A row can have several flags, so the counts may sum to more than the number of flagged rows.
    """
    return cleaning.summarise_errors(clean_agreements(spark, data_dir))


def quarantine_flagged_agreements(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split the export into accepted and quarantined rows, and return the quarantined rows with reasons.

    Quarantined rows keep their raw values, which are needed to correct them.
    """
    outputs = OutputFolder.given_or_fresh(spark, location)
    screening.quarantine_flagged(Book(spark, data_dir).raw_agreements, outputs)
    return outputs.read(screening.QUARANTINED)


def publish_agreements(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the export rows that satisfy the ledger constraints as a keyed table, and return it.

    Parquet does not enforce key, length or referential constraints, so they are validated before writing.
    """
    book = Book(spark, data_dir)
    outputs = OutputFolder.given_or_fresh(spark, location)
    screening.publish_agreements(book.raw_agreements, book.customers, outputs)
    return outputs.read(screening.PUBLISHED)


def rejected_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that cannot be published, each with the constraint it violates.

    These rows and the published table together cover all distinct rows in the export.
    """
    book = Book(spark, data_dir)
    return reconciliation.check_ledger_rules(
        book.raw_agreements, book.customers
    ).dropna(subset=["reason"])


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, blank, malformed and record lines in each source CSV file.

    Each line belongs to exactly one category. The first malformed line is reported for the data provider.
    """
    return profiling.export_file_audit(Book(spark, data_dir).agreement_export_lines)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, distinct, longest and most frequent values of each raw export column.

    Use as a first check on a new export, to catch shifted columns or excessive defaults before validation fails.
    """
    return profiling.column_profile(Book(spark, data_dir).raw_agreements)


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in the export, counting ambiguous and unparseable values.

    ``ambiguous_count`` measures the risk of parsing dates such as 3/4/2024 as month-first.
    """
    return profiling.date_format_census(Book(spark, data_dir).raw_agreements)


def free_form_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw agreement's free-form dates and report their precision.

    Cleaning parses strictly. This returns a best-effort result alongside the original text for manual review.
    """
    return profiling.recover_dates(
        Book(spark, data_dir).raw_agreements.select("agreement_id", *DATE_COLUMNS)
    )


def error_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error counts and rates by asset type and currency, with all subtotals.

    Errors concentrated in one product or currency help identify the upstream team or system responsible.
    """
    return profiling.error_rate_cube(clean_agreements(spark, data_dir))


def duplicate_agreement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate agreement IDs in the export and the columns in which their rows differ.

    Distinguishes exact duplicates and formatting differences from different agreements that share an ID.
    """
    return reconciliation.duplicate_agreement_ids(Book(spark, data_dir).raw_agreements)


def export_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned export against the ledger by agreement ID.

    Every ID should report ``match`` before the legacy system is decommissioned.
    """
    book = Book(spark, data_dir)
    return reconciliation.export_ledger_reconciliation(
        book.raw_agreements, book.agreements
    )


def legacy_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose risk score differs between the current and legacy logic.

    Both results are returned so that differences can be explained to users of the legacy scores.
    """
    return reconciliation.legacy_score_reconciliation(
        Book(spark, data_dir).raw_agreements
    )


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned ledger rows and payments outside their agreement's term.

    Joins silently drop orphaned rows. Each result row gives one violated ``rule`` and the amount affected.
    """
    book = Book(spark, data_dir)
    return reconciliation.ledger_integrity_audit(
        book.customers, book.agreements, book.payments
    )
