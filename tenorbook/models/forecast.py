"""Collections forecasting from scheduled instalments and historical collection rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
    when,
)

from tenorbook.functions.dates import (
    month_from_index,
    month_index,
    date_to_month_index,
    shift_month_start,
)
from tenorbook.functions.numbers import TOTAL_TYPE, null_to_zero, sum_or_zero
from tenorbook.operators.cleaning import normalise_currency
from tenorbook.operators.schedule import instalments_by_month
from tenorbook.operators.skew import lookup_join


def collections_forecast(
    payments: DataFrame,
    agreements: DataFrame,
    first_month: dt.date,
    horizon_months: int = 3,
    history_months: int = 6,
) -> DataFrame:
    """Return ``forecast_amount`` and ``actual_amount`` per asset type, currency and month from ``first_month``.

    The forecast is the month's instalments multiplied by the series' median collection rate (collected / due) over
    the previous ``history_months``. The median stops data entry errors from distorting the forecast. A series with
    nothing due in those months falls back to its median monthly collections.
    """
    series_keys = ["asset_type", "currency"]
    month = col("month")
    start_index = date_to_month_index(first_month)
    valid_agreements = normalise_currency(agreements).dropna(subset=series_keys)
    valid_payments = payments.select(
        "agreement_id", "payment_date", "amount_paid"
    ).dropna()
    collected = (
        lookup_join(
            valid_payments,
            valid_agreements.select("agreement_id", *series_keys),
            ["agreement_id"],
            sample_from=payments,
        )
        .groupBy(*series_keys, month_index("payment_date").alias("month"))
        .agg(F.sum("amount_paid").alias("collected"))
    )
    due = instalments_by_month(
        valid_agreements,
        series_keys,
        shift_month_start(first_month, -history_months) - dt.timedelta(1),
    )
    monthly_totals = (
        collected.unionByName(due, allowMissingColumns=True)
        .filter(month < start_index + horizon_months)
        .groupBy(*series_keys, month)
        .agg(
            bool_or(isnotnull("collected")).alias("has_payments"),
            sum_or_zero("collected").alias("collected"),
            F.sum("amount_due").alias("due"),
        )
    )
    in_lookback = month.between(start_index - history_months, start_index - 1)
    horizon_entry = when(
        month >= start_index, struct(month, struct("due", "collected"))
    )
    series_stats = (
        monthly_totals.groupBy(*series_keys)
        .agg(
            bool_or((month < start_index) & col("has_payments")).alias("has_history"),
            median(
                when(in_lookback, col("collected").cast("double") / col("due"))
            ).alias("collected_share"),
            median(when(in_lookback, col("collected"))).alias("usual_amount"),
            map_from_entries(collect_list(horizon_entry)).alias("ahead"),
        )
        .filter("has_history")
    )
    month_amounts = try_element_at("ahead", month)
    forecast = coalesce(
        col("collected_share") * null_to_zero(month_amounts["due"]), "usual_amount"
    )
    return series_stats.withColumn(
        "month",
        explode(sequence(lit(start_index), lit(start_index + horizon_months - 1))),
    ).select(
        *series_keys,
        month_from_index(month).alias("payment_month"),
        greatest(forecast, lit(0.0)).alias("forecast_amount"),
        null_to_zero(month_amounts["collected"])
        .cast(TOTAL_TYPE)
        .alias("actual_amount"),
    )
