"""Month-end balances (billed minus paid) per agreement, and the monthly roll-forward of their totals."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tenorbook.functions.dates import month_from_index, month_index
from tenorbook.functions.numbers import TOTAL_TYPE, null_to_zero, sum_or_zero
from tenorbook.functions.terms import currency_code
from tenorbook.operators.schedule import instalments_by_month, with_instalment_count
from tenorbook.operators.skew import repartition_for_grouping, estimate_task_count

LEDGER_TOTAL_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class AccountingPeriod:
    """An inclusive range of whole calendar months, from the month of ``first_day`` to the month of ``last_day``."""

    first_day: dt.date
    last_day: dt.date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day.replace(day=1):
            raise ValueError(
                f"The period ends on {self.last_day}, before the month of {self.first_day}."
            )

    @property
    def first(self) -> Column:
        """The index of the first month."""
        return month_index(lit(self.first_day))

    @property
    def last(self) -> Column:
        """The index of the last month."""
        return month_index(lit(self.last_day))

    def booking_month(self, month: Column) -> Column:
        """Clamp the month index so that all activity before the period is booked in the month just before it."""
        return greatest(month, self.first - 1).alias("month")


def _month_end(month: Column) -> Column:
    return F.last_day(month_from_index(month)).alias("month_end")


def _sum_by_month(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("agreement_id", "month").agg(
        F.sum("collected").cast(TOTAL_TYPE).alias("collected")
    )


def aggregate_monthly_receipts(
    agreements: DataFrame, payments: DataFrame, period: AccountingPeriod
) -> DataFrame:
    """Return the terms, amount ``collected`` and cumulative ``paid`` per billable agreement and payment ``month``.

    An agreement without payments has one row with a null month. Each agreement's ``since`` to ``until`` ranges
    cover the period without overlap. Payments are aggregated by month before the join, so an agreement has at
    most one row per month of the period, plus one. Most agreements pay once a month, so partial aggregation
    would save little; the sums are computed after the shuffle, in fixed-size partitions.
    """
    month = col("month")
    agreement_window = Window.partitionBy("agreement_id").orderBy(month)
    num_partitions = estimate_task_count(payments, agreements)
    booked = payments.filter(
        (col("payment_date") <= F.last_day(lit(period.last_day)))
        & isnotnull("amount_paid")
    )
    amounts = booked.select(
        "agreement_id",
        period.booking_month(month_index("payment_date")),
        col("amount_paid").alias("collected"),
    )
    receipts = _sum_by_month(
        repartition_for_grouping(
            amounts,
            ["agreement_id"],
            num_partitions,
            _sum_by_month,
            sample_from=payments,
        )
    ).select(
        "*",
        F.sum("collected").over(agreement_window).alias("paid"),
        when(lag(month).over(agreement_window).isNotNull(), month).alias("since"),
        (lead(month).over(agreement_window) - 1).alias("until"),
    )
    terms = with_instalment_count(
        agreements.repartition(num_partitions, "agreement_id")
    ).select(
        "agreement_id",
        currency_code(),
        month_index("start_date").alias("start"),
        "instalments",
        "monthly_payment",
    )
    return terms.join(receipts, "agreement_id", "left").withColumns(
        {
            "since": coalesce("since", period.first),
            "until": coalesce("until", period.last),
        }
    )


def month_end_balances(receipts: DataFrame) -> DataFrame:
    """Compute each agreement's non-zero month-end balances from ``aggregate_monthly_receipts``, without a shuffle."""
    closed_month = col("closed_month")
    instalments_due = least(
        greatest(closed_month - col("start"), lit(0)), "instalments"
    )
    balance = col("monthly_payment") * instalments_due - null_to_zero(
        when(closed_month >= col("month"), col("paid"))
    )
    return (
        receipts.filter(col("since") <= col("until"))
        .withColumn("closed_month", explode(sequence("since", "until")))
        .select(
            "agreement_id",
            _month_end(closed_month),
            "currency",
            balance.cast(TOTAL_TYPE).alias("balance"),
        )
        .filter(col("balance") != 0)
    )


def roll_forward(
    agreements: DataFrame,
    receipts: DataFrame,
    balances: DataFrame,
    period: AccountingPeriod,
) -> DataFrame:
    """Roll the opening balance forward to the closing balance per month and currency, with arrears and prepayments.

    The roll-forward uses only instalments and receipts, while arrears and prepayments use only ``balances``,
    so ``is_reconciled`` compares two independent calculations.
    """
    month, balance = col("month"), col("balance")
    billable = with_instalment_count(agreements).withColumn("currency", currency_code())
    parts = [
        billable.select("currency")
        .distinct()
        .withColumn("month", explode(sequence(period.first, period.last))),
        instalments_by_month(billable, ["currency"])
        .filter(month <= period.last)
        .select(
            "currency", period.booking_month(month), col("amount_due").alias("billed")
        ),
        receipts.filter(month.isNotNull()).select("currency", month, "collected"),
        balances.select("currency", month_index("month_end").alias("month"), balance),
    ]
    movement = col("billed") - col("collected")
    closing_balance = F.sum(movement).over(
        Window.partitionBy("currency").orderBy(month)
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
        .groupBy("currency", month)
        .agg(
            sum_or_zero("billed", LEDGER_TOTAL_TYPE).alias("billed"),
            sum_or_zero("collected", LEDGER_TOTAL_TYPE).alias("collected"),
            sum_or_zero(when(balance > 0, balance), LEDGER_TOTAL_TYPE).alias("arrears"),
            count_if(balance > 0).alias("arrears_count"),
            sum_or_zero(when(balance < 0, -balance), LEDGER_TOTAL_TYPE).alias(
                "prepaid"
            ),
        )
        .withColumn("closing_balance", closing_balance.cast(LEDGER_TOTAL_TYPE))
        .filter(month >= period.first)
        .select(
            _month_end(month),
            "currency",
            (col("closing_balance") - movement)
            .cast(LEDGER_TOTAL_TYPE)
            .alias("opening_balance"),
            "billed",
            "collected",
            "closing_balance",
            "arrears",
            "arrears_count",
            "prepaid",
        )
    )


def is_reconciled() -> Column:
    """Return true for ``roll_forward`` rows whose closing balance equals the sum of the agreement balances."""
    return col("closing_balance") == col("arrears") - col("prepaid")
