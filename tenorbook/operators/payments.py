"""Operators for posted payments: counts, running totals, refund matching and anomaly detection."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    struct,
    upper,
    when,
)

from tenorbook.functions.numbers import TOTAL_TYPE
from tenorbook.operators.ordered import (
    WindowMeasure,
    group_sum,
    lag_value,
    running_sum,
    with_window_measures,
)
from tenorbook.operators.skew import (
    repartition_for_grouping,
    lookup_join,
    estimate_task_count,
)
from tenorbook.sources.workspace import materialise


def payment_activity(payments: DataFrame) -> DataFrame:
    """Aggregate payments per agreement id into ``payment_count``, ``late_count`` and ``last_payment_date``.

    Joining this aggregate instead of the raw payments shuffles only one row per agreement.
    """
    return payments.groupBy("agreement_id").agg(
        count("*").alias("payment_count"),
        count_if("is_late").alias("late_count"),
        F.max("payment_date").alias("last_payment_date"),
    )


def with_payment_measures(payments: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Add window measures partitioned by agreement and ordered by payment date, then payment id.

    Payments with a null agreement id or date are dropped.
    """
    dated_payments = payments.filter(
        isnotnull("agreement_id") & isnotnull("payment_date")
    )
    return with_window_measures(
        dated_payments,
        ["agreement_id"],
        ["payment_date", "payment_id"],
        sample_from=payments,
        **measures,
    )


def frequently_paid_agreements(
    agreements: DataFrame,
    payments: DataFrame,
    status: str = "ACTIVE",
    year: int = 2023,
    count_threshold: int = 5,
    any_case: bool = False,
) -> DataFrame:
    """Return agreements with ``status`` that started in ``year`` and have more than ``count_threshold`` payments.

    Adds ``payment_count``. The year filter is a date range and the case-sensitive status filter is a plain
    equality, so both predicates can be pushed down to the scan.
    """
    has_status = (
        upper("status") == status.upper() if any_case else col("status") == status
    )
    started_in_year = col("start_date").between(
        dt.date(year, 1, 1), dt.date(year, 12, 31)
    )
    counts = payment_activity(payments).select("agreement_id", "payment_count")
    return agreements.filter(has_status & started_in_year).join(
        counts.filter(col("payment_count") > count_threshold), "agreement_id"
    )


def payment_running_totals(payments: DataFrame) -> DataFrame:
    """Number each agreement's payments and compute running totals and the days since the previous payment."""
    history = with_payment_measures(
        payments,
        payment_no=running_sum(lit(1)),
        paid_to_date=running_sum(col("amount_paid")),
        late_to_date=running_sum(col("is_late").cast("int")),
        previous_date=lag_value(col("payment_date")),
    )
    return history.select(
        "payment_id",
        "agreement_id",
        "payment_date",
        "payment_no",
        col("paid_to_date").cast(TOTAL_TYPE),
        "late_to_date",
        datediff("payment_date", "previous_date").alias("days_since_previous"),
    )


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return positive payments with the same agreement, date and amount as a payment with a lower id.

    Most keys are unique, so aggregation happens only after the shuffle, in fixed-size partitions. The duplicate
    groups are materialised before the join so that Spark knows their size and can avoid a second shuffle.
    """
    keys = ["agreement_id", "payment_date", "amount_paid"]

    def merge_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("original_payment_id").alias("original_payment_id"),
            F.sum("group_size").alias("group_size"),
        )

    candidates = (
        payments.select("payment_id", *keys).filter(col("amount_paid") > 0).dropna()
    )
    initial_groups = candidates.select(
        *keys,
        col("payment_id").alias("original_payment_id"),
        lit(1).alias("group_size"),
    )
    repartitioned = repartition_for_grouping(
        initial_groups,
        keys,
        estimate_task_count(payments),
        merge_groups,
        sample_from=payments,
    )
    duplicate_groups = materialise(
        merge_groups(repartitioned).filter(col("group_size") > 1)
    )
    return (
        lookup_join(candidates, duplicate_groups, keys, sample_from=payments)
        .filter(col("payment_id") != col("original_payment_id"))
        .select("payment_id", *keys, "original_payment_id", "group_size")
    )


def refund_matches(payments: DataFrame) -> DataFrame:
    """Match each refund to the latest preceding unrefunded payment with the same agreement and amount, if any.

    Matching is LIFO: payments push onto a stack and refunds pop from it. The stack height is a running sum, and
    a refund matches the previous row at the same height, which avoids a many-to-many join of refunds to payments.
    """
    keys = ["agreement_id", "amount"]
    order_by = ["payment_date", "is_refund", "payment_id"]
    is_refund = col("is_refund")
    can_match = isnotnull("agreement_id") & isnotnull("payment_date")
    transactions = payments.withColumns(
        {"amount": F.abs("amount_paid"), "is_refund": col("amount_paid") < 0}
    )
    matchable = transactions.filter(can_match).select(*keys, *order_by)
    refund_keys = materialise(matchable.filter(is_refund).select(*keys).distinct())
    candidates = materialise(
        lookup_join(matchable, refund_keys, keys, "left_semi", sample_from=transactions)
    )
    with_height = with_window_measures(
        candidates, keys, order_by, height=running_sum(when(is_refund, -1).otherwise(1))
    )
    matched = with_window_measures(
        materialise(
            with_height.withColumn("height", col("height") + is_refund.cast("int"))
        ),
        [*keys, "height"],
        order_by,
        refunded=lag_value(struct("payment_id", "payment_date")),
    )
    refunds = matched.unionByName(
        transactions.filter(~can_match), allowMissingColumns=True
    ).filter(is_refund)
    return refunds.select(
        col("payment_id").alias("refund_id"),
        "agreement_id",
        col("payment_date").alias("refund_date"),
        "amount",
        col("refunded.payment_id").alias("refunded_payment_id"),
        datediff("payment_date", "refunded.payment_date").alias("days_after_payment"),
    )


def payment_outliers(
    payments: DataFrame, factor: float = 10, min_payments: int = 5
) -> DataFrame:
    """Return positive payments more than ``factor`` times above or below their agreement's lower median.

    These are likely data entry errors. The exact median is computed from cumulative counts over each agreement's
    distinct amounts. Only agreements whose minimum or maximum is out of range are joined back to the payments.
    """
    amount = col("amount_paid")
    median = col("median_amount")
    multiplier = lit(Decimal(str(factor)))

    def classify_outlier(value: Column) -> Column:
        return when(value > median * multiplier, "high").when(
            value * multiplier < median, "low"
        )

    positive_payments = payments.select("payment_id", "agreement_id", amount).filter(
        (amount > 0) & isnotnull("agreement_id")
    )
    cumulative_counts = with_window_measures(
        materialise(positive_payments.groupBy("agreement_id", amount).count()),
        keys=["agreement_id"],
        order=["amount_paid"],
        up_to_here=running_sum(col("count")),
        in_all=group_sum(col("count")),
    )
    outlier_agreements = materialise(
        cumulative_counts.filter(col("in_all") >= min_payments)
        .groupBy("agreement_id")
        .agg(
            F.min(when(col("up_to_here") * 2 >= col("in_all"), amount)).alias(
                "median_amount"
            ),
            F.min(amount).alias("lowest"),
            F.max(amount).alias("highest"),
        )
        .filter(
            classify_outlier(col("lowest")).isNotNull()
            | classify_outlier(col("highest")).isNotNull()
        )
        .select("agreement_id", median)
    )
    return (
        lookup_join(
            positive_payments,
            outlier_agreements,
            ["agreement_id"],
            sample_from=payments,
        )
        .select(
            "payment_id",
            "agreement_id",
            amount,
            median,
            classify_outlier(amount).alias("direction"),
        )
        .filter(isnotnull("direction"))
    )
