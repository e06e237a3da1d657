"""Portfolio exposure, pricing and cash flow projections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenorbook.operators import (
    cleaning,
    currency,
    exposure,
    pricing,
    relations,
    schedule,
)
from tenorbook.plans import BOOK_CLOSE_DATE
from tenorbook.sources import synthetic
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of active monthly payments per customer in the export.

    Amounts are summed without currency conversion; see ``exposure_in_eur`` for that. Every customer gets a row.
    """
    return exposure.risk_scores(
        cleaning.fill_customer_id(Book(spark, data_dir).raw_agreements)
    )


def annual_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the discounted annual cost to the raw agreements.

    Only active EUR agreements are priced: twelve monthly payments, less 5% for a car or 10% for a fleet.
    """
    return pricing.with_annual_cost(Book(spark, data_dir).raw_agreements)


def generate_agreements(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate priced synthetic agreements for load testing, matching the row count of the payments table.

    Output is deterministic for a given seed on any cluster, so benchmarks can be compared without sharing real data.
    """
    return pricing.with_annual_cost(
        synthetic.generate_agreements(
            spark, Book(spark, data_dir).payments.count(), seed
        )
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annual cost per asset type before and after cleaning.

    The difference between ``cost_after`` and ``cost_before`` comes solely from case normalisation.
    """
    return pricing.cleaning_impact(Book(spark, data_dir).raw_agreements)


def discount_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual cost per customer segment under the current discounts and two alternatives.

    Shows what changing the discounts would cost and which segments would benefit.
    """
    book = Book(spark, data_dir)
    return pricing.discount_scenarios(book.agreements, book.customers)


def corporate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corporate customers with at least two active EUR agreements, by descending exposure.

    Used to select accounts for review. The segment, status and currency filters require exact matches.
    """
    book = Book(spark, data_dir)
    return exposure.compute_segment_exposure(book.customers, book.agreements)


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active exposure per currency, with subtotals by country, segment and asset type.

    ``depth`` is the row's aggregation level, for drill-down. Amounts are never summed across currencies.
    """
    book = Book(spark, data_dir)
    return exposure.exposure_rollup(book.agreements, book.customers)


def top_exposures_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top customers by active EUR exposure in each country.

    ``country_share`` is the customer's share of the country's total exposure.
    """
    book = Book(spark, data_dir)
    return exposure.top_exposures_by_country(book.customers, book.agreements, top)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rank and cumulative share of active EUR exposure.

    Plot ``cumulative_share`` against ``customer_share`` to get the concentration curve.
    """
    return exposure.exposure_concentration(Book(spark, data_dir).agreements)


def exposure_in_eur(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Convert each customer's active monthly exposure to EUR.

    This makes customers comparable across currencies. Agreements with no exchange rate are counted separately.
    """
    book = Book(spark, data_dir)
    return currency.exposure_in_eur(book.agreements, book.exchange_rates, as_of)


def monthly_exposure_history(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Compute portfolio exposure at each month end.

    The ledger has no snapshots, so history is reconstructed from start and end dates.
    """
    return exposure.monthly_exposure_history(Book(spark, data_dir).agreements, as_of)


def peak_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's peak concurrent exposure and the date it is first reached.

    A credit limit must cover this peak, which may be in the future, not just current exposure.
    """
    return exposure.peak_customer_exposure(Book(spark, data_dir).agreements)


def cash_flow_runoff(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Project cash inflows per month and currency as the active portfolio runs off.

    Assumes no new agreements are signed, giving a baseline for funding.
    """
    return schedule.cash_flow_runoff(Book(spark, data_dir).agreements, as_of)


def instalment_schedule(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the monthly instalment schedule for every agreement.

    Instalments are due on the start date's day of the month, or on the last day of a shorter month.
    """
    outputs = OutputFolder.given_or_fresh(spark, location)
    outputs.replace(
        "instalment_schedule",
        schedule.instalment_schedule(Book(spark, data_dir).agreements),
    )
    return outputs.read("instalment_schedule")


def connected_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active EUR exposure per group of customers connected by ownership or guarantees.

    Connected customers tend to default together, so limits apply at group level.
    """
    book = Book(spark, data_dir)
    return relations.connected_group_exposure(
        book.customers, book.customer_links, book.agreements
    )


def ultimate_owner_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's ultimate owner and roll active EUR exposure up the ownership hierarchy.

    A holding company with no agreements of its own may indirectly account for much of the portfolio.
    """
    book = Book(spark, data_dir)
    return relations.ultimate_owner_exposure(
        book.customers, book.customer_links, book.agreements
    )


def guarantee_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guarantors directly or transitively liable for customers in default.

    ``hops`` is the number of guarantee links to the nearest defaulted customer, or 0 for the defaulter itself.
    """
    book = Book(spark, data_dir)
    return relations.guarantee_contagion(
        book.customers, book.customer_links, book.agreements
    )


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link agreements into renewal chains, tracing each back to the original agreement.

    The ledger does not record renewals, so they are inferred to distinguish new from retained business.
    """
    return relations.renewal_chains(Book(spark, data_dir).agreements)
