"""Payment activity, delinquency and outstanding balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenorbook.jobs.month_end import close_months
from tenorbook.operators import (
    currency,
    estimates,
    lateness,
    payment_states,
    payments,
    provision,
    schedule,
)
from tenorbook.operators.balances import AccountingPeriod
from tenorbook.plans import BOOK_CLOSE_DATE, BOOK_START_DATE
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder


def frequently_paid_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2023 agreements with status exactly ACTIVE and more than five payments, with payment counts.

    The exact match allows predicate pushdown; ``frequently_paid_any_case`` is the case-insensitive variant.
    """
    book = Book(spark, data_dir)
    return payments.frequently_paid_agreements(book.agreements, book.payments)


def frequently_paid_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active 2023 agreements with more than five payments, matching status case-insensitively.

    Use this variant when the ledger's statuses have not been normalised.
    """
    book = Book(spark, data_dir)
    return payments.frequently_paid_agreements(
        book.agreements, book.payments, any_case=True
    ).drop("payment_count")


def payment_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals over each agreement's payments in chronological order.

    Shows the amount paid and how often payments were late at any point in the agreement's history.
    """
    return payments.payment_running_totals(Book(spark, data_dir).payments)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments.

    Each is paired with its likely original so that it can be reviewed and reversed.
    """
    return payments.duplicate_payments(Book(spark, data_dir).payments)


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the payment it reverses.

    Each payment is matched at most once. An unmatched refund is an outflow with no corresponding receipt.
    """
    return payments.refund_matches(Book(spark, data_dir).payments)


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above or below their agreement's median payment.

    A misplaced decimal point is the usual cause. The median is the baseline because it is robust to such outliers.
    """
    return payments.payment_outliers(Book(spark, data_dir).payments)


def arrears_ageing(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Compute the amount and age of arrears for each active agreement.

    Payments are applied to the oldest instalments first. ``age_band`` determines collection priority.
    """
    book = Book(spark, data_dir)
    return schedule.arrears_ageing(book.agreements, book.payments, as_of)


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each payment to its agreement's open instalments, oldest first (FIFO).

    ``days_after_due`` shows how late each instalment was actually settled, regardless of ``is_late``.
    """
    book = Book(spark, data_dir)
    return schedule.payment_allocation(book.agreements, book.payments)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = BOOK_START_DATE,
    last_month: dt.date = BOOK_CLOSE_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write each agreement's month-end balances and reconcile them with monthly billing and collections.

    A balance is instalments due minus all payments, so it is negative for a prepaid agreement. Any date in a month
    identifies that month. The close fails if a month's movements do not reconcile with its stored balances.
    """
    book = Book(spark, data_dir)
    outputs = OutputFolder.given_or_fresh(spark, location)
    return close_months(
        book.agreements,
        book.payments,
        AccountingPeriod(first_month, last_month),
        outputs,
    )


def credit_loss_provision(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = BOOK_CLOSE_DATE,
    loss_given_default: float = provision.LOSS_GIVEN_DEFAULT,
    location: str | None = None,
) -> DataFrame:
    """Write and return the expected credit loss for every open agreement.

    The loss is outstanding amount * probability of default (over 90 days past due) * loss given default.
    The probability is based on the past year's outcomes for agreements with the same asset type and arrears age.
    """
    book = Book(spark, data_dir)
    outputs = OutputFolder.given_or_fresh(spark, location)
    losses = provision.credit_loss_provision(
        book.agreements, book.payments, as_of, loss_given_default
    )
    outputs.replace("provisions", losses)
    return outputs.read("provisions")


def collections_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly collections per country, converted to EUR at each payment date's exchange rate.

    Rates are forward-filled over days with no quote. Payments with no available rate are counted separately.
    """
    book = Book(spark, data_dir)
    return currency.collections_in_eur(
        book.payments, book.agreements, book.customers, book.exchange_rates
    )


def late_payment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of late payments for each asset type with more than 100 payments.

    Other asset types are excluded because their samples are too small for a reliable rate.
    """
    book = Book(spark, data_dir)
    return lateness.late_payment_rate(book.payments, book.agreements)


def late_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly late rate per asset type, with a rolling three-month rate and year-over-year change.

    The rolling rate smooths noise and the year-over-year change removes seasonality, exposing real deterioration.
    """
    book = Book(spark, data_dir)
    return lateness.late_rate_trend(book.payments, book.agreements)


def vintage_late_curves(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Compute the cumulative share of agreements with a late payment, by start month and months on book.

    Comparing vintages at the same age shows whether newer lending performs worse than older lending.
    """
    book = Book(spark, data_dir)
    return lateness.vintage_late_curves(book.agreements, book.payments, as_of)


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive late payments per agreement.

    A streak is a stronger risk signal than a single late payment; ``is_ongoing`` marks the streaks to act on.
    """
    return lateness.late_streaks(Book(spark, data_dir).payments)


def time_to_first_late(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Compute survival curves per asset type: the share of agreements with no late payment by each age.

    A simple share would understate risk for types with many new agreements, which have had no time to pay late.
    """
    book = Book(spark, data_dir)
    return lateness.time_to_first_late(book.agreements, book.payments, as_of)


def roll_rates(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Compute month-to-month transition rates between the on-time, late and unpaid states.

    The ``share`` of late payers who recover or stop paying is the basis for provisioning.
    """
    book = Book(spark, data_dir)
    return payment_states.roll_rates(
        book.agreements, book.payments, BOOK_START_DATE, as_of
    )


def payment_state_forecast(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Forecast the number of on-time, late and unpaid agreements for each of the next twelve months.

    Assumes that each asset type's historical ``roll_rates`` remain constant.
    """
    book = Book(spark, data_dir)
    return payment_states.payment_state_forecast(
        book.agreements, book.payments, BOOK_START_DATE, as_of
    )


def approx_paying_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write monthly sketches of paying customers and estimate distinct counts per month, per year and overall.

    Distinct counts are not additive across months, but sketches can be merged without rescanning the payments.
    """
    book = Book(spark, data_dir)
    outputs = OutputFolder.given_or_fresh(spark, location)
    outputs.replace(
        "monthly_payers",
        estimates.build_monthly_payer_sketches(book.payments, book.agreements),
    )
    return estimates.estimate_paying_customers(outputs.read("monthly_payers"))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of payment amount per asset type and currency.

    Percentiles describe typical payments even when data entry errors would distort the mean.
    """
    book = Book(spark, data_dir)
    return estimates.estimate_payment_quantiles(book.payments, book.agreements)


def approx_busiest_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 0.1% of all payments.

    Their payment runs drive the posting load, and they are the hot keys in most joins.
    """
    book = Book(spark, data_dir)
    return estimates.find_frequent_payers(book.payments, book.agreements)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of payments, with weights for estimating totals.

    Rare asset types and late payments are sampled as often as common ones to ensure audit coverage.
    """
    book = Book(spark, data_dir)
    return estimates.draw_audit_sample(book.payments, book.agreements)
