"""Ledger business rules, defined as expressions over agreement columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, datediff, lit, lower, upper

from tenorbook.functions.dates import month_index

UNKNOWN_CUSTOMER = "UNKNOWN"
BASE_CURRENCY = "EUR"
DORMANCY_DAYS = 90


def has_status(status: str) -> Column:
    """Check whether the agreement has the given status, ignoring case. Whitespace is not trimmed."""
    return lower("status") == status.lower()


def currency_code() -> Column:
    """Return the agreement's currency in upper case, aliased as ``currency``."""
    return upper("currency").alias("currency")


def customer_or_unknown() -> Column:
    """Return ``customer_id`` with null replaced by ``UNKNOWN``. Empty and blank ids are unchanged."""
    return coalesce("customer_id", lit(UNKNOWN_CUSTOMER)).alias("customer_id")


def due_date(instalment_no: Column) -> Column:
    """Return the due date: ``instalment_no`` months after ``start_date``, clamped to the last day of the month."""
    return add_months("start_date", instalment_no.cast("int"))


def instalments_due_by(as_of: Column) -> Column:
    """Count the due dates from ``start_date`` through ``as_of``, inclusive. The result is 0 or less if none is due."""
    months = month_index(as_of) - month_index("start_date")
    return months - (due_date(months) > as_of).cast("int")


def is_dormant(as_of: Column, days: int = DORMANCY_DAYS) -> Column:
    """Check whether ``last_payment_date`` is null or more than ``days`` before the as-of date."""
    return col("last_payment_date").isNull() | (
        datediff(as_of, "last_payment_date") > days
    )
