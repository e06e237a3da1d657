"""Monthly exposure: what customers owe each month on their agreements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    grouping_id,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    row_number,
    when,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.dates import month_from_index, month_index, date_to_month_index
from tenorbook.functions.numbers import TOTAL_TYPE, nan_to_null, null_to_zero, ratio
from tenorbook.functions.terms import BASE_CURRENCY, currency_code, has_status
from tenorbook.operators.ordered import group_sum, running_sum, with_window_measures
from tenorbook.operators.timeline import monthly_running_totals
from tenorbook.sources.workspace import materialise


def risk_scores(agreements: DataFrame) -> DataFrame:
    """Compute the sum, count and mean of monthly payments on active agreements per customer.

    Flagged rows are included and currencies are summed without conversion. Customers with no qualifying payments
    get zeros, as do rows with a null customer id unless ``fill_customer_id`` has mapped them to ``UNKNOWN``.
    """
    exposure = when(
        has_status("active") & isnotnull("customer_id"),
        nan_to_null(agreements, "monthly_payment"),
    )
    return (
        agreements.groupBy("customer_id")
        .agg(
            null_to_zero(F.sum(exposure)).alias("total_exposure"),
            count(exposure).alias("agreement_count"),
        )
        .withColumn("avg_exposure", ratio("total_exposure", "agreement_count"))
    )


def compute_segment_exposure(
    customers: DataFrame,
    agreements: DataFrame,
    segment: str = "CORPORATE",
    status: str = "active",
    currency: str = BASE_CURRENCY,
    min_agreements: int = 2,
) -> DataFrame:
    """Return a segment's customers with at least ``min_agreements`` matching agreements, by descending exposure.

    Agreements must match ``status`` and ``currency`` exactly.
    """
    per_customer = (
        agreements.filter((col("status") == status) & (col("currency") == currency))
        .groupBy("customer_id")
        .agg(
            count("*").alias("agreement_count"),
            F.sum("monthly_payment").alias("total_monthly_exposure"),
        )
        .filter(col("agreement_count") >= min_agreements)
    )
    segment_customers = customers.filter(col("segment") == segment).select(
        "customer_id", "country"
    )
    return segment_customers.join(per_customer, "customer_id").orderBy(
        desc_nulls_last("total_monthly_exposure"), "customer_id"
    )


def compute_active_exposure(
    agreements: DataFrame, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Compute ``total_exposure`` per customer from active agreements in ``currency`` with a non-null monthly payment."""
    return (
        agreements.filter(has_status("active") & (currency_code() == currency))
        .dropna(subset=["customer_id", "monthly_payment"])
        .groupBy("customer_id")
        .agg(F.sum("monthly_payment").alias("total_exposure"))
    )


def exposure_rollup(agreements: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up active exposure by currency (``depth`` 0), then also by country, segment and asset type (1 to 3)."""
    levels = ["currency", "country", "segment", "asset_type"]
    per_customer = (
        agreements.filter(has_status("active") & isnotnull("monthly_payment"))
        .groupBy("customer_id", currency_code(), "asset_type")
        .agg(
            count("*").alias("agreement_count"),
            F.sum("monthly_payment").alias("total_exposure"),
        )
        .join(
            customers.select("customer_id", "country", "segment"), "customer_id", "left"
        )
    )
    return (
        per_customer.groupingSets(
            [levels[: depth + 1] for depth in range(len(levels))], *levels
        )
        .agg(
            (len(levels) - 1 - bit_count(grouping_id())).alias("depth"),
            F.sum("agreement_count").alias("agreement_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("total_exposure").cast(TOTAL_TYPE).alias("total_exposure"),
        )
        .select("depth", *levels, "agreement_count", "customer_count", "total_exposure")
    )


def top_exposures_by_country(
    customers: DataFrame, agreements: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's ``top_n`` customers by positive active EUR exposure, with their share of the country total.

    Spark keeps only each partition's top rows per country before the shuffle, so a large country costs no more
    than a small one. For ``top_n`` above 1,000, also raise ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    exposure = col("total_exposure")
    countries = customers.select("customer_id", "country")
    exposures = (
        compute_active_exposure(agreements)
        .filter(exposure > 0)
        .join(countries, "customer_id")
    )
    rank_window = Window.partitionBy("country").orderBy(exposure.desc(), "customer_id")
    top_customers = exposures.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    totals = exposures.groupBy(col("country").alias("whole_country")).agg(
        F.sum(exposure).alias("country_total")
    )
    return top_customers.join(
        totals, col("country").eqNullSafe(col("whole_country"))
    ).select(
        "country",
        "position",
        "customer_id",
        exposure,
        ratio(exposure, "country_total").alias("country_share"),
    )


def exposure_concentration(agreements: DataFrame) -> DataFrame:
    """Compute the concentration curve: customers ranked by positive active EUR exposure, with cumulative shares."""
    exposure = col("total_exposure")
    ranked = with_window_measures(
        materialise(
            compute_active_exposure(agreements).filter(exposure > 0)
        ).withColumn("largest_first", -exposure),
        keys=[],
        order=["largest_first", "customer_id"],
        position=running_sum(lit(1)),
        cumulative_exposure=running_sum(exposure),
        all_customers=group_sum(lit(1)),
        all_exposure=group_sum(exposure),
    )
    return ranked.select(
        "customer_id",
        "position",
        exposure,
        col("cumulative_exposure").cast(TOTAL_TYPE),
        ratio("cumulative_exposure", "all_exposure").alias("cumulative_share"),
        ratio("position", "all_customers").alias("customer_share"),
    )


def monthly_exposure_history(agreements: DataFrame, as_of: dt.date) -> DataFrame:
    """Aggregate the agreements in force at each month end up to ``as_of``, by asset type and currency.

    An agreement is in force from its start date (inclusive) to its end date (exclusive), regardless of current status.
    """
    keys = ["asset_type", "currency"]
    first_open_month = date_to_month_index(as_of + dt.timedelta(days=1))
    start_month = month_index("start_date")
    end_month = least(month_index("end_date"), lit(first_open_month))
    payment = null_to_zero("monthly_payment")
    deltas = agreements.filter(
        isnotnull("end_date") & (start_month < end_month)
    ).select(
        "asset_type",
        currency_code(),
        "customer_id",
        explode_rows(
            {
                "month": start_month,
                "agreement_count": lit(1),
                "new_count": lit(1),
                "total_exposure": payment,
            },
            {
                "month": end_month,
                "agreement_count": lit(-1),
                "new_count": lit(0),
                "total_exposure": -payment,
            },
        ),
    )
    per_customer = deltas.groupBy(*keys, "customer_id", "month").agg(
        *[
            F.sum(name).alias(name)
            for name in ("agreement_count", "new_count", "total_exposure")
        ]
    )
    # The customer count changes by +1 when a customer's agreement count rises from zero, and by -1 when it drops to zero.
    running_count = F.sum("agreement_count").over(
        Window.partitionBy(*keys, "customer_id").orderBy("month")
    )
    customer_delta = (running_count > 0).cast("int") - (
        running_count > col("agreement_count")
    ).cast("int")
    monthly_deltas = per_customer.withColumn(
        "customer_count", when(isnull("customer_id"), 0).otherwise(customer_delta)
    )
    return monthly_running_totals(
        monthly_deltas,
        keys,
        ["agreement_count", "customer_count", "total_exposure"],
        ["new_count"],
    ).select(
        last_day(month_from_index(col("month"))).alias("month_end"),
        *keys,
        "agreement_count",
        "new_count",
        "customer_count",
        col("total_exposure").cast(TOTAL_TYPE),
    )


def peak_customer_exposure(agreements: DataFrame) -> DataFrame:
    """Return the peak daily exposure per customer and currency, and the first date it was reached."""
    keys = ["customer_id", "currency"]
    payment = col("monthly_payment")
    valid_agreements = agreements.dropna(subset=keys).filter(
        (payment > 0) & (col("end_date") > col("start_date"))
    )
    deltas = valid_agreements.select(
        "customer_id",
        currency_code(),
        explode_rows(
            {"day": col("start_date"), "exposure": payment, "agreements": lit(1)},
            {"day": col("end_date"), "exposure": -payment, "agreements": lit(-1)},
        ),
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    running_totals = (
        deltas.groupBy(*keys, "day")
        .agg(
            F.sum("exposure").alias("exposure"), F.sum("agreements").alias("agreements")
        )
        .select(
            *keys,
            F.sum("exposure")
            .over(running_window)
            .cast(TOTAL_TYPE)
            .alias("peak_exposure"),
            col("day").alias("peak_date"),
            F.sum("agreements").over(running_window).alias("agreements_at_peak"),
        )
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("peak_exposure"), "peak_date")
    return (
        running_totals.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .drop("rank")
    )
