"""Loan book tables and their declared schemas."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

AGREEMENT_COLUMNS = (
    "agreement_id",
    "customer_id",
    "asset_type",
    "start_date",
    "end_date",
    "monthly_payment",
    "currency",
    "status",
)
DATE_COLUMNS = ("start_date", "end_date")

_AGREEMENT = (
    "agreement_id string, customer_id string, asset_type string, start_date {date}, end_date {date}, "
    "monthly_payment decimal(12,2), currency string, status string"
)

CLEANED_SCHEMA = (
    f"{_AGREEMENT.format(date='timestamp_ntz')}, "
    "has_date_error boolean, has_date_logic_error boolean, has_payment_error boolean"
)

SCHEMAS = {
    "raw_agreements": _AGREEMENT.format(date="string"),
    "agreements": _AGREEMENT.format(date="date"),
    "agreement_changes": (
        f"change_id bigint, {_AGREEMENT.format(date='string')}, "
        "is_deleted boolean, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "agreement_export_lines": "file_name string, line_no bigint, line_text string",
    "customers": "customer_id string, country string, segment string",
    "customer_accounts": "customer_id string, customer_name string, balance string",
    "customer_links": "link_id bigint, customer_id string, linked_customer_id string, link_type string",
    "payments": "payment_id bigint, agreement_id string, payment_date date, amount_paid decimal(12,2), is_late boolean",
    "payment_feed": (
        "payment_id bigint, agreement_id string, paid_at timestamp_ntz, amount_paid decimal(12,2), "
        "is_late boolean, received_at timestamp_ntz"
    ),
    "exchange_rates": "rate_date date, currency string, eur_per_unit decimal(12,6)",
}


def _table(name: str, description: str) -> property:
    return property(lambda book: book.table(name), doc=description)


@dataclass(frozen=True)
class Book:
    """A folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    raw_agreements = _table(
        "raw_agreements", "The legacy system's export, unchecked and without a key."
    )
    agreements = _table("agreements", "The ledger: one row per agreement_id.")
    agreement_changes = _table(
        "agreement_changes", "The change log; rows with one change_id are copies."
    )
    agreement_export_lines = _table(
        "agreement_export_lines", "An archive of CSV export files, line by line."
    )
    customers = _table("customers", "One row per customer_id.")
    customer_accounts = _table(
        "customer_accounts", "Names and balance text, any number of rows per customer."
    )
    customer_links = _table(
        "customer_links", "Who owns or guarantees whom; one row per link_id."
    )
    payments = _table("payments", "One row per payment_id.")
    payment_feed = _table(
        "payment_feed", "Payment messages; rows with one payment_id are copies."
    )
    exchange_rates = _table("exchange_rates", "One row per currency and quoted day.")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema, avoiding schema inference from Parquet footers."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
