"""Approximate aggregates from bounded-size sketches, and stratified sampling for audit estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    rank,
    row_number,
    sha2,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.dates import month_start
from tenorbook.functions.terms import currency_code
from tenorbook.operators.payments import payment_activity
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.workspace import materialise


def build_monthly_payer_sketches(
    payments: DataFrame, agreements: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Compute the payment count and a HyperLogLog sketch of paying customers per asset type and month.

    With the default size a sketch takes at most 16 KB and has a standard error under 1%.
    """
    dated_payments = payments.select("agreement_id", "payment_date").filter(
        isnotnull("payment_date")
    )
    # Hash the ids first: sketches ignore the empty string, which is a valid id.
    payers = agreements.filter(isnotnull("customer_id")).select(
        "agreement_id", "asset_type", xxhash64("customer_id").alias("payer")
    )
    return (
        lookup_join(dated_payments, payers, ["agreement_id"], sample_from=payments)
        .groupBy("asset_type", month_start("payment_date").alias("payment_month"))
        .agg(
            count("*").alias("payment_count"),
            hll_sketch_agg("payer", log2_buckets).alias("payers"),
        )
    )


def estimate_paying_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per month, per year and for ``all`` time, using only ``build_monthly_payer_sketches`` output."""
    month = substring_index(col("payment_month").cast("string"), "-", 2)
    return (
        sketches.withColumn(
            "period", explode(array(month, substring_index(month, "-", 1), lit("all")))
        )
        .groupBy("asset_type", "period")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            hll_sketch_estimate(hll_union_agg("payers")).alias("paying_customers"),
        )
    )


def estimate_payment_quantiles(
    payments: DataFrame,
    agreements: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate percentiles of positive payments per asset type and currency.

    Each result is an observed amount with a rank error of at most the group size divided by ``accuracy``.
    """
    positive_payments = payments.filter(col("amount_paid") > 0).select(
        "agreement_id", "amount_paid"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_rows = [
        {
            "percentile": lit(percentile),
            "payment_count": col("size"),
            "amount": col("amounts")[index],
        }
        for index, percentile in enumerate(percentiles)
    ]
    agreement_lookup = agreements.select("agreement_id", "asset_type", currency_code())
    return (
        lookup_join(
            positive_payments, agreement_lookup, ["agreement_id"], sample_from=payments
        )
        .groupBy("asset_type", "currency")
        .agg(
            count("*").alias("size"),
            percentile_approx("amount_paid", fractions, accuracy).alias("amounts"),
        )
        .select("asset_type", "currency", explode_rows(*percentile_rows))
    )


def find_frequent_payers(
    payments: DataFrame, agreements: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the customers that account for at least ``min_share`` of all payments linked to a customer.

    Callers should tolerate an error of half that share. Counts are currently exact: finding the customers
    requires a count per agreement anyway, and summing those counts costs no more than sketching them.
    """
    per_customer = (
        payment_activity(payments)
        .join(agreements.filter(isnotnull("customer_id")), "agreement_id")
        .groupBy("customer_id")
        .agg(F.sum("payment_count").alias("estimated_payments"))
    )
    payment_counts = materialise(per_customer)
    total_payments = payment_counts.agg(F.sum("estimated_payments")).first()[0] or 0
    return payment_counts.filter(
        col("estimated_payments") >= math.ceil(total_payments * Decimal(str(min_share)))
    ).withColumn("total_payments", lit(total_payments).cast("bigint"))


def draw_audit_sample(
    payments: DataFrame,
    agreements: DataFrame,
    per_stratum: int = 50,
    prefix: str = "audit:",
) -> DataFrame:
    """Draw a payment sample stratified by asset type and lateness, with weights that sum to the total payment count.

    Selects the payments with the smallest SHA-256 hash of the prefix and payment id, so auditors can reproduce
    the sample with any tool. Only the agreements with the lowest minimum hashes in a stratum can contain these
    payments. They are found from per-agreement aggregates, so the full payments table is never sorted or shuffled.
    """
    sample_hash = sha2(concat(lit(prefix), col("payment_id").cast("string")), 256)
    # The first 60 bits of the hash, as a bigint, can be aggregated without a sort. All ties on these bits are kept.
    truncated_hash = conv(substring(sample_hash, 1, 15), 16, 10).cast("bigint")
    with_late_flag = payments.withColumn("was_late", col("is_late").eqNullSafe(True))
    per_agreement = (
        with_late_flag.groupBy("agreement_id", "was_late")
        .agg(count("*").alias("size"), F.min(truncated_hash).alias("best_lot"))
        .join(agreements.select("agreement_id", "asset_type"), "agreement_id", "left")
    )
    # Wrap the join keys in structs to make the joins null-safe.
    group_key = struct("agreement_id", "was_late")
    stratum_key = struct("asset_type", "was_late")
    groups = materialise(per_agreement).withColumns(
        {"source": group_key, "stratum": stratum_key}
    )
    stratum_window = Window.partitionBy("stratum")
    candidate_count = count("*").over(stratum_window)
    candidates = materialise(
        groups.withColumn("place", rank().over(stratum_window.orderBy("best_lot")))
        .filter(col("place") <= per_stratum)
        .select(
            "source",
            "stratum",
            when(
                candidate_count >= per_stratum, F.max("best_lot").over(stratum_window)
            ).alias("bar"),
        )
        .join(groups.groupBy("stratum").agg(F.sum("size").alias("size")), "stratum")
    )
    weight = col("size") / least("size", lit(per_stratum))
    return (
        lookup_join(
            with_late_flag.select(
                "payment_id", "amount_paid", group_key.alias("source")
            ),
            candidates,
            ["source"],
        )
        .filter(isnull("bar") | (truncated_hash <= col("bar")))
        .withColumn(
            "draw_no",
            row_number().over(stratum_window.orderBy(sample_hash, "payment_id")),
        )
        .filter(col("draw_no") <= per_stratum)
        .select(
            "payment_id", "stratum.*", "draw_no", "amount_paid", weight.alias("weight")
        )
    )
