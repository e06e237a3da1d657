"""Models backtested on the portfolio's last quarter to compare predictions with actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenorbook.functions.terms import DORMANCY_DAYS
from tenorbook.models import clusters, forecast, imputation
from tenorbook.models.payment_risk import (
    PredictionPeriod,
    predict_dormancy,
    predict_late_payment,
)
from tenorbook.plans import BOOK_CLOSE_DATE, LAST_QUARTER_START_DATE
from tenorbook.sources.book import Book
from tenorbook.sources.outputs import OutputFolder


def late_payment_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train and save a model that predicts late payment next quarter, then score paying agreements.

    Scores help target payment reminders. ``paid_late`` is the actual outcome, for evaluation.
    """
    book = Book(spark, data_dir)
    period = PredictionPeriod(LAST_QUARTER_START_DATE, BOOK_CLOSE_DATE)
    outputs = OutputFolder.given_or_fresh(spark, location)
    return predict_late_payment(
        book.payments, book.agreements, book.customers, period, outputs
    )


def dormancy_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train and save a model that predicts dormancy, then score paying customers.

    Scores help collections staff prioritise calls. ``went_dormant`` is the actual outcome, for evaluation.
    """
    book = Book(spark, data_dir)
    period = PredictionPeriod(
        BOOK_CLOSE_DATE - dt.timedelta(DORMANCY_DAYS), BOOK_CLOSE_DATE
    )
    outputs = OutputFolder.given_or_fresh(spark, location)
    return predict_dormancy(
        book.payments, book.agreements, book.customers, period, outputs
    )


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: dt.date = BOOK_CLOSE_DATE
) -> DataFrame:
    """Assign customers to five clusters by payment frequency, lateness and recency.

    Each cluster can be given its own treatment. Cluster IDs are arbitrary labels.
    """
    book = Book(spark, data_dir)
    return clusters.cluster_by_payment_behaviour(
        book.payments, book.agreements, book.customers, as_of
    )


def impute_monthly_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly payment for every agreement with a model trained on the valid ones.

    Estimates are a starting point for fixing missing or invalid payments; the ledger is not modified.
    """
    book = Book(spark, data_dir)
    return imputation.impute_monthly_payment(book.agreements, book.customers)


def collections_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of collections per asset type and currency, alongside actuals.

    Unlike ``cash_flow_runoff``, this adjusts for the share of instalments that typically goes unpaid.
    """
    book = Book(spark, data_dir)
    return forecast.collections_forecast(
        book.payments, book.agreements, LAST_QUARTER_START_DATE
    )
