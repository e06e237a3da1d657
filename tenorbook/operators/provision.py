"""Expected credit losses, estimated from the past year's default rates for agreements with similar arrears."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tenorbook.functions.numbers import TOTAL_TYPE, null_to_zero
from tenorbook.functions.terms import currency_code
from tenorbook.operators.schedule import (
    OLDEST_BAND,
    age_band,
    days_past_due,
    with_instalment_count,
)
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.workspace import materialise

LOSS_GIVEN_DEFAULT = 0.45


def credit_loss_provision(
    agreements: DataFrame,
    payments: DataFrame,
    as_of: dt.date,
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute the probability of default and expected loss for each agreement open on ``as_of``.

    An agreement is open if it has started and its payments total less than all its instalments, including future
    ones. It is in default when over 90 days past due, and its ``default_rate`` is then 1. Otherwise the rate is the
    fraction of its cohort now in default: agreements open a year earlier with the same age band and asset type. An
    empty cohort falls back to the band's rate across all asset types; if that is also empty, rate and loss are null.
    """
    if not 0 <= loss_given_default <= 1:
        raise ValueError("loss_given_default is a share between 0 and 1.")
    positions = materialise(_compute_age_bands(agreements, payments, as_of))
    in_default = col("age_band") == OLDEST_BAND
    cohorts = materialise(
        positions.filter(isnotnull("earlier_band"))
        .groupBy(_cohort_key("earlier_band"))
        .agg(count("*").alias("members"), count_if(in_default).alias("defaults"))
    )
    # One row per age band, so this is safe to broadcast. Asset type cardinality is unbounded, so cohorts may not be.
    band_rates = cohorts.groupBy(col("cohort.band").alias("age_band")).agg(
        (F.sum("defaults") / F.sum("members")).alias("band_rate")
    )
    open_positions = positions.filter(isnotnull("age_band")).select(
        "*", _cohort_key("age_band")
    )
    default_rate = when(in_default, 1.0).otherwise(
        coalesce(col("defaults") / col("members"), "band_rate")
    )
    return (
        lookup_join(
            open_positions, cohorts, ["cohort"], "left", spread_by=["agreement_id"]
        )
        .join(broadcast(band_rates), "age_band", "left")
        .select(
            "agreement_id",
            "currency",
            "age_band",
            "outstanding",
            default_rate.alias("default_rate"),
            (
                col("outstanding").cast("double") * default_rate * loss_given_default
            ).alias("expected_loss"),
        )
    )


def _cohort_key(band_column: str) -> Column:
    """Build a composite join key from asset type and age band. The struct makes the join null-safe."""
    return struct("asset_type", col(band_column).alias("band")).alias("cohort")


def _compute_age_bands(
    agreements: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute each agreement's ``age_band`` on ``as_of`` and ``earlier_band`` a year before; null if not open then.

    Payments are aggregated for both dates in a single pass, leaving one row per agreement before the join.
    """
    as_of_date = lit(as_of)
    prior_date = add_months(lit(as_of), -12)
    amount = col("amount_paid")
    payment_date = col("payment_date")
    payment_totals = (
        payments.filter(payment_date <= as_of_date)
        .groupBy("agreement_id")
        .agg(
            F.sum(amount).alias("paid"),
            F.sum(when(payment_date <= prior_date, amount)).alias("paid_earlier"),
        )
    )

    def outstanding_balance(paid: Column) -> Column:
        return (col("monthly_payment") * col("instalments") - paid).cast(TOTAL_TYPE)

    def age_band_if_open(paid: Column, date: Column) -> Column:
        return when(
            (col("start_date") <= date) & (outstanding_balance(paid) > 0),
            age_band(days_past_due(paid, date)),
        )

    return (
        with_instalment_count(agreements)
        .join(payment_totals, "agreement_id", "left")
        .select(
            "agreement_id",
            currency_code(),
            "asset_type",
            outstanding_balance(null_to_zero("paid")).alias("outstanding"),
            age_band_if_open(null_to_zero("paid"), as_of_date).alias("age_band"),
            age_band_if_open(null_to_zero("paid_earlier"), prior_date).alias(
                "earlier_band"
            ),
        )
    )
