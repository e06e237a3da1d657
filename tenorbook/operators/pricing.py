"""Discounted annual cost calculations for agreements."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.numbers import sum_or_zero
from tenorbook.functions.terms import BASE_CURRENCY
from tenorbook.operators.cleaning import normalise_case

Factors = Mapping[str, Decimal | float]

COST_TOTAL = "decimal(28,4)"

# Fraction of the list price charged per asset type. Unlisted types get no discount.
CURRENT_FACTORS: Factors = {"CAR": Decimal("0.95"), "FLEET": Decimal("0.90")}

SCENARIOS: Mapping[str, Factors] = {
    "current": CURRENT_FACTORS,
    "doubled": {"CAR": Decimal("0.90"), "FLEET": Decimal("0.80")},
    "fleet_only": {"FLEET": Decimal("0.90")},
}


def is_priced(currency: str = BASE_CURRENCY) -> Column:
    """Return a predicate for ``active`` agreements in ``currency``. Both values must match exactly."""
    return (col("status") == "active") & (col("currency") == currency)


def months_charged(factors: Factors) -> Column:
    """Return 12 times the asset type's factor, precomputed on the driver so each row needs one multiplication."""
    months = lit(Decimal("12.00"))
    for asset_type, factor in factors.items():
        months = when(
            col("asset_type") == asset_type, 12 * Decimal(str(factor))
        ).otherwise(months)
    return months


def annual_cost(
    currency: str = BASE_CURRENCY, factors: Factors = CURRENT_FACTORS
) -> Column:
    """Return the unrounded discounted annual cost: 0 for ineligible agreements, else null if the payment is null."""
    cost = col("monthly_payment") * months_charged(factors)
    return when(is_priced(currency), cost).otherwise(lit(0).cast("decimal(18,4)"))


def with_annual_cost(
    agreements: DataFrame,
    currency: str = BASE_CURRENCY,
    factors: Factors = CURRENT_FACTORS,
) -> DataFrame:
    """Add ``annual_cost``. Status and currency are not normalised here, so clean the agreements first."""
    return agreements.withColumn("annual_cost", annual_cost(currency, factors))


def cleaning_impact(raw_agreements: DataFrame) -> DataFrame:
    """Compare the count and cost of priced agreements before and after cleaning, per asset type."""
    before = raw_agreements.withColumns(
        {"priced_before": is_priced(), "cost_before": annual_cost()}
    )
    comparison = normalise_case(before).withColumns(
        {"priced_after": is_priced(), "cost_after": annual_cost()}
    )
    return comparison.groupBy("asset_type").agg(
        count("*").alias("record_count"),
        count_if("priced_before").alias("eligible_before"),
        count_if("priced_after").alias("eligible_after"),
        sum_or_zero("cost_before", COST_TOTAL).alias("cost_before"),
        sum_or_zero("cost_after", COST_TOTAL).alias("cost_after"),
        count_if(isnull("cost_after")).alias("unpriced_after"),
    )


def discount_scenarios(
    agreements: DataFrame,
    customers: DataFrame,
    scenarios: Mapping[str, Factors] = SCENARIOS,
) -> DataFrame:
    """Compute the annual cost, discount and change from ``current`` for each scenario and customer segment.

    Cost is linear in the payment, so scenarios are applied after aggregation and add no work to the scan or join.
    """
    totals = (
        normalise_case(agreements)
        .filter(is_priced() & isnotnull("monthly_payment"))
        .groupBy("customer_id", "asset_type")
        .agg(
            count("*").alias("agreement_count"),
            F.sum("monthly_payment").alias("monthly_total"),
        )
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("segment", "asset_type")
        .agg(
            F.sum("agreement_count").alias("agreement_count"),
            sum_or_zero("monthly_total").alias("monthly_total"),
        )
    )

    def sum_annual_cost(factors: Factors) -> Column:
        return sum_or_zero(col("monthly_total") * months_charged(factors), COST_TOTAL)

    per_segment = totals.groupBy("segment").agg(
        F.sum("agreement_count").alias("agreement_count"),
        sum_annual_cost({}).alias("list_price"),
        sum_annual_cost(scenarios.get("current", CURRENT_FACTORS)).alias(
            "current_cost"
        ),
        array(*map(sum_annual_cost, scenarios.values())).alias("costs"),
    )
    scenario_rows = [
        {"scenario": lit(name), "annual_cost": col("costs")[index]}
        for index, name in enumerate(scenarios)
    ]
    return per_segment.select("*", explode_rows(*scenario_rows)).select(
        "scenario",
        "segment",
        "agreement_count",
        "annual_cost",
        (col("list_price") - col("annual_cost"))
        .cast(COST_TOTAL)
        .alias("discount_given"),
        (col("annual_cost") - col("current_cost"))
        .cast(COST_TOTAL)
        .alias("change_from_current"),
    )
