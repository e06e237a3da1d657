"""Detect dormant customers and historical gaps in payment activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_date,
    date_add,
    datediff,
    floor,
    isnotnull,
    lead,
    lit,
    unix_date,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.numbers import null_to_zero
from tenorbook.functions.terms import DORMANCY_DAYS, is_dormant
from tenorbook.operators.payments import payment_activity
from tenorbook.operators.skew import lookup_join


def get_last_payment_dates(
    customers: DataFrame, agreements: DataFrame, payments: DataFrame, is_active: Column
) -> DataFrame:
    """Return customers with an active agreement and their ``last_payment_date`` on any agreement, including closed ones."""
    per_customer = (
        agreements.join(payment_activity(payments), "agreement_id", "left")
        .groupBy("customer_id")
        .agg(
            bool_or(is_active).alias("is_active"),
            F.max("last_payment_date").alias("last_payment_date"),
        )
        .filter("is_active")
    )
    return customers.join(per_customer, "customer_id").select(
        "customer_id", "segment", "last_payment_date"
    )


def dormant_customers(
    customers: DataFrame,
    agreements: DataFrame,
    payments: DataFrame,
    as_of: dt.date | None = None,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Return customers with an active agreement who have never paid or have not paid within ``days`` of ``as_of``.

    The status must match ``active`` exactly. ``as_of`` defaults to the current date.
    """
    as_of_date = current_date() if as_of is None else lit(as_of)
    return get_last_payment_dates(
        customers, agreements, payments, col("status") == "active"
    ).filter(is_dormant(as_of_date, days))


def dormancy_spells(
    agreements: DataFrame,
    payments: DataFrame,
    as_of: dt.date,
    days: int = DORMANCY_DAYS,
) -> DataFrame:
    """Find gaps longer than ``days`` after a customer's payment and count the agreements in force when dormancy began.

    A gap still open on ``as_of`` has a null ``resumed_on``. Agreements are counted by unioning the gaps with the
    customer's agreement start and end events, which avoids a range join between gaps and agreements.
    """
    customer_agreements = agreements.filter(isnotnull("customer_id"))
    payment_dates = payments.filter(col("payment_date") <= as_of).select(
        "agreement_id", "payment_date"
    )
    # A qualifying gap cannot fit in a bucket of days + 1 days, so only each bucket's first and last payment matter.
    buckets = (
        lookup_join(
            payment_dates,
            customer_agreements.select("agreement_id", "customer_id"),
            ["agreement_id"],
            sample_from=payments,
        )
        .groupBy(
            "customer_id", floor(unix_date("payment_date") / (days + 1)).alias("period")
        )
        .agg(
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    gaps = (
        buckets.withColumn(
            "resumed_on",
            lead("first_payment_date").over(customer_window.orderBy("period")),
        )
        .withColumn(
            "gap_days",
            datediff(coalesce("resumed_on", lit(as_of)), "last_payment_date"),
        )
        .filter(col("gap_days") > days)
        .select("customer_id", "last_payment_date", "resumed_on", "gap_days")
    )
    start = col("start_date")
    end = col("end_date")
    agreement_deltas = (
        customer_agreements.filter(end > start)
        .select(
            "customer_id",
            explode_rows(
                {"day": start, "change": lit(1)}, {"day": end, "change": lit(-1)}
            ),
        )
        .filter(col("day") <= as_of)
        .groupBy("customer_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    return (
        gaps.withColumn("day", date_add("last_payment_date", days + 1))
        .unionByName(agreement_deltas, allowMissingColumns=True)
        .withColumn(
            "running_agreements",
            null_to_zero(F.sum("change").over(customer_window.orderBy("day"))),
        )
        .filter(isnotnull("gap_days"))
        .drop("day", "change")
    )
