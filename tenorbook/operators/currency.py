"""Exposure and collections converted to euros. Amounts are summed exactly and rounded once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    last,
    lit,
    max_by,
    when,
)

from tenorbook.functions.dates import month_start
from tenorbook.functions.numbers import null_to_zero
from tenorbook.functions.terms import (
    BASE_CURRENCY,
    currency_code,
    customer_or_unknown,
    has_status,
)
from tenorbook.operators.skew import lookup_join


def _eur_rate() -> Column:
    return when(
        col("currency") == BASE_CURRENCY, lit(1).cast("decimal(1,0)")
    ).otherwise(col("eur_per_unit"))


def _sum_in_eur(amount: Column) -> Column:
    return F.round(null_to_zero(F.sum(amount * _eur_rate())), 2).cast("decimal(28,2)")


def exposure_in_eur(
    agreements: DataFrame, exchange_rates: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute each customer's active monthly exposure in EUR at the latest rates on or before ``as_of``.

    Agreements in a currency with no rate are excluded from the total and counted in ``unconverted_count``.
    """
    latest_rates = (
        exchange_rates.filter((col("rate_date") <= as_of) & isnotnull("eur_per_unit"))
        .groupBy("currency")
        .agg(max_by("eur_per_unit", "rate_date").alias("eur_per_unit"))
    )
    payment = col("payment")
    exposures = agreements.select(
        customer_or_unknown(),
        currency_code(),
        when(has_status("active"), col("monthly_payment")).alias("payment"),
    )
    return (
        lookup_join(exposures, latest_rates, ["currency"], "left")
        .groupBy("customer_id")
        .agg(
            _sum_in_eur(payment).alias("exposure_eur"),
            count_if(payment.isNotNull() & _eur_rate().isNotNull()).alias(
                "converted_count"
            ),
            count_if(payment.isNotNull() & _eur_rate().isNull()).alias(
                "unconverted_count"
            ),
        )
    )


def collections_in_eur(
    payments: DataFrame,
    agreements: DataFrame,
    customers: DataFrame,
    exchange_rates: DataFrame,
) -> DataFrame:
    """Compute monthly collections in EUR per customer country, using the latest rate as of each payment date.

    Payments are aggregated to daily totals before the rates are applied.
    """
    agreement_lookup = lookup_join(
        agreements.select("agreement_id", "customer_id", currency_code()),
        customers.select("customer_id", "country"),
        ["customer_id"],
        "left",
    )
    valid_payments = payments.select(
        "agreement_id", col("payment_date").alias("day"), "amount_paid"
    ).dropna()
    daily_totals = (
        lookup_join(
            valid_payments, agreement_lookup, ["agreement_id"], sample_from=payments
        )
        .groupBy("currency", "day", "country")
        .agg(
            count("*").alias("payment_count"), F.sum("amount_paid").alias("amount_paid")
        )
    )
    rates = exchange_rates.select(
        "currency", col("rate_date").alias("day"), "eur_per_unit"
    )
    currency_window = Window.partitionBy("currency").orderBy("day")
    with_rates = (
        daily_totals.unionByName(rates, allowMissingColumns=True)
        .withColumn(
            "eur_per_unit", last("eur_per_unit", ignorenulls=True).over(currency_window)
        )
        .filter(isnotnull("payment_count"))
    )
    return with_rates.groupBy(month_start("day").alias("payment_month"), "country").agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum(when(_eur_rate().isNull(), col("payment_count")).otherwise(0)).alias(
            "unconverted_count"
        ),
        _sum_in_eur(col("amount_paid")).alias("collected_eur"),
    )
