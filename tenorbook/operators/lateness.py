"""Late payment rates, trends, streaks and time to first late payment. A null ``is_late`` counts as on time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    struct,
    when,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.dates import (
    month_from_index,
    month_index,
    date_to_month_index,
    month_start,
)
from tenorbook.functions.numbers import percentage, ratio, sum_or_zero
from tenorbook.operators.ordered import lead_value, running_sum
from tenorbook.operators.payments import with_payment_measures, payment_activity
from tenorbook.operators.skew import lookup_join
from tenorbook.operators.timeline import monthly_running_totals


def late_payment_rate(
    payments: DataFrame, agreements: DataFrame, count_threshold: int = 100
) -> DataFrame:
    """Return the percentage of late payments for each asset type with more than ``count_threshold`` payments."""
    return (
        payment_activity(payments)
        .join(agreements.select("agreement_id", "asset_type"), "agreement_id")
        .groupBy("asset_type")
        .agg(F.sum("late_count").alias("late"), F.sum("payment_count").alias("all"))
        .filter(col("all") > count_threshold)
        .select(
            "asset_type", percentage(col("late"), col("all")).alias("late_payment_rate")
        )
    )


def late_rate_trend(payments: DataFrame, agreements: DataFrame) -> DataFrame:
    """Return each asset type's monthly late rate, rolling three-calendar-month rate and year-on-year change."""
    dated_payments = payments.filter(isnotnull("payment_date")).select(
        "agreement_id", "payment_date", "is_late"
    )
    monthly_rates = (
        lookup_join(
            dated_payments,
            agreements.select("agreement_id", "asset_type"),
            ["agreement_id"],
            sample_from=payments,
        )
        .groupBy("asset_type", month_start("payment_date").alias("payment_month"))
        .agg(
            F.count("*").alias("payment_count"), count_if("is_late").alias("late_count")
        )
        .withColumn("late_rate", percentage(col("late_count"), col("payment_count")))
    )
    month_window = Window.partitionBy("asset_type").orderBy(
        month_index("payment_month")
    )
    rolling_window = month_window.rangeBetween(-2, 0)
    prior_year_window = month_window.rangeBetween(-12, -12)
    return monthly_rates.withColumns(
        {
            "late_rate_3m": percentage(
                F.sum("late_count").over(rolling_window),
                F.sum("payment_count").over(rolling_window),
            ),
            "change_on_year": (
                col("late_rate") - F.max("late_rate").over(prior_year_window)
            ).cast("decimal(5,2)"),
        }
    )


def vintage_late_curves(
    agreements: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return the share of each start-month cohort that has ever paid late, by age in months, up to ``as_of``."""
    cutoff_month = lit(date_to_month_index(as_of) + 1)
    first_late = (
        payments.filter("is_late")
        .groupBy("agreement_id")
        .agg(F.min("payment_date").alias("first_late"))
    )
    vintage = month_index("start_date")
    first_late_month = least(
        greatest(coalesce(month_index("first_late"), cutoff_month), vintage),
        cutoff_month,
    )
    cohorts = (
        agreements.filter(vintage < cutoff_month)
        .join(first_late, "agreement_id", "left")
        .groupBy(vintage.alias("vintage"), first_late_month.alias("turns_late"))
        .count()
    )
    count, zero = col("count"), lit(0)
    deltas = cohorts.select(
        "vintage",
        explode_rows(
            {
                "month": col("vintage"),
                "agreement_count": count,
                "ever_late_count": zero,
            },
            {
                "month": col("turns_late"),
                "agreement_count": zero,
                "ever_late_count": count,
            },
            {
                "month": cutoff_month,
                "agreement_count": -count,
                "ever_late_count": -count,
            },
        ),
    )
    return monthly_running_totals(
        deltas, ["vintage"], ["agreement_count", "ever_late_count"], []
    ).select(
        month_from_index(col("vintage")).alias("start_month"),
        (col("month") - col("vintage")).alias("age_months"),
        "agreement_count",
        "ever_late_count",
        ratio("ever_late_count", "agreement_count").alias("ever_late_share"),
    )


def late_streaks(payments: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive late payments per agreement, flagging those that include its latest payment.

    Uses gaps and islands: late payments in the same streak share the same running count of on-time payments.
    """
    history = with_payment_measures(
        payments,
        timely_so_far=running_sum(when(col("is_late"), 0).otherwise(1)),
        next_payment_id=lead_value(col("payment_id")),
    )
    return (
        history.filter("is_late")
        .groupBy("agreement_id", "timely_so_far")
        .agg(
            F.min(struct("payment_date", "payment_id")).alias("first"),
            F.max("payment_date").alias("last_date"),
            F.count("*").alias("payment_count"),
            sum_or_zero("amount_paid").alias("amount_paid"),
            bool_or(isnull("next_payment_id")).alias("is_ongoing"),
        )
        .filter(col("payment_count") >= min_length)
        .select(
            col("first.payment_id").alias("first_payment_id"),
            "agreement_id",
            col("first.payment_date").alias("first_date"),
            "last_date",
            "payment_count",
            "amount_paid",
            "is_ongoing",
        )
    )


def time_to_first_late(
    agreements: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to first late payment for each asset type.

    Agreements are observed from their start and right-censored at the earlier of their end and ``as_of``.
    """
    start = col("start_date")
    end = col("end_date")
    observed = agreements.filter(
        (start <= as_of) & (end.isNull() | (end > start))
    ).select(
        "agreement_id",
        "asset_type",
        start,
        least(end, lit(as_of)).alias("watched_until"),
    )
    late_dates = (
        payments.filter("is_late").select("agreement_id", "payment_date").distinct()
    )
    in_observation_period = col("payment_date").between(start, col("watched_until"))
    outcomes = (
        observed.join(late_dates, "agreement_id", "left")
        .groupBy(*observed.columns)
        .agg(
            F.min(when(in_observation_period, col("payment_date"))).alias("first_late")
        )
        .groupBy(
            "asset_type",
            datediff(coalesce("first_late", "watched_until"), start).alias("age_days"),
        )
        .agg(F.count("*").alias("leaving"), F.count("first_late").alias("event_count"))
    )
    asset_type_window = Window.partitionBy("asset_type")
    conditional_survival = ratio(col("at_risk") - col("event_count"), "at_risk")
    return (
        outcomes.withColumn(
            "at_risk",
            F.sum("leaving").over(asset_type_window.orderBy(desc("age_days"))),
        )
        .filter(col("event_count") > 0)
        .select("asset_type", "age_days", "at_risk", "event_count")
        .withColumn(
            "survival",
            product(conditional_survival).over(asset_type_window.orderBy("age_days")),
        )
    )
