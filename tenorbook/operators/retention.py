"""Data retention operators: find customers whose agreements have all ended and count rows per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnull, lit

from tenorbook.functions.numbers import null_to_zero
from tenorbook.functions.terms import has_status


def ended_customers(
    customers: DataFrame, agreements: DataFrame, payments: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return the ``customer_id`` of each known customer that has agreements, all of which have ended.

    An agreement has ended if it is closed and its end date and all its payment dates are before ``cutoff``.
    A null status, end date or payment date means it is treated as not ended.
    """
    recent_payments = payments.filter(
        isnull("payment_date") | (col("payment_date") >= cutoff)
    )
    recently_paid_ids = (
        recent_payments.select("agreement_id")
        .distinct()
        .withColumn("is_paying", lit(True))
    )
    has_ended = has_status("closed") & (col("end_date") < cutoff) & isnull("is_paying")
    return (
        agreements.join(recently_paid_ids, "agreement_id", "left")
        .groupBy("customer_id")
        .agg(bool_and(has_ended.eqNullSafe(True)).alias("has_ended"))
        .filter("has_ended")
        .join(customers, "customer_id", "left_semi")
        .select("customer_id")
    )


def count_customer_rows(
    customers: DataFrame,
    agreements: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Count agreement, payment and account rows per customer. Counts are aggregated before joining."""
    payment_counts = payments.groupBy("agreement_id").count()
    ledger_counts = (
        agreements.join(payment_counts, "agreement_id", "left")
        .groupBy("customer_id")
        .agg(count("*").alias("agreement_count"), F.sum("count").alias("payment_count"))
    )
    account_counts = accounts.groupBy("customer_id").agg(
        count("*").alias("account_count")
    )
    count_columns = [
        null_to_zero(name).alias(name)
        for name in ("agreement_count", "payment_count", "account_count")
    ]
    joined = customers.join(ledger_counts, "customer_id", "left").join(
        account_counts, "customer_id", "left"
    )
    return joined.select("customer_id", *count_columns)
