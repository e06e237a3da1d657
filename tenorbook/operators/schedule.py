"""Monthly instalment schedules, cash flow runoff, arrears ageing and payment allocation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.dates import month_from_index, month_index
from tenorbook.functions.numbers import (
    TOTAL_TYPE,
    from_cents,
    null_to_zero,
    integer_divide,
    to_cents,
)
from tenorbook.functions.terms import (
    currency_code,
    due_date,
    has_status,
    instalments_due_by,
)
from tenorbook.operators.ordered import last_non_null, running_sum, with_window_measures
from tenorbook.operators.timeline import monthly_running_totals

# Maximum days past due (inclusive) for each arrears age band.
AGE_BANDS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "over_90"


def with_instalment_count(agreements: DataFrame) -> DataFrame:
    """Add an ``instalments`` count, keeping only agreements with a positive payment and at least one instalment."""
    with_counts = agreements.withColumn(
        "instalments", instalments_due_by(col("end_date"))
    )
    return with_counts.filter((col("monthly_payment") > 0) & (col("instalments") > 0))


def instalment_schedule(agreements: DataFrame) -> DataFrame:
    """Return one row per agreement and instalment, with its due date and remaining balance. Does not shuffle."""
    instalment_no = col("instalment_no")
    payment = col("monthly_payment")
    return (
        with_instalment_count(agreements)
        .withColumn("instalment_no", explode(sequence(lit(1), "instalments")))
        .select(
            "agreement_id",
            instalment_no,
            due_date(instalment_no).alias("due_date"),
            payment.alias("amount_due"),
            (payment * (col("instalments") - instalment_no))
            .cast(TOTAL_TYPE)
            .alias("amount_after"),
        )
    )


def instalments_by_month(
    agreements: DataFrame, keys: Sequence[str], due_after: dt.date | None = None
) -> DataFrame:
    """Aggregate instalments by key and ``month`` index without exploding individual schedules.

    If ``due_after`` is set, only instalments due after that date are included. ``instalment_count`` and
    ``amount_due`` cover all included instalments; ``ending_count`` counts final instalments only.
    """
    start_month = month_index("start_date")
    skipped_count = (
        greatest(instalments_due_by(lit(due_after)), lit(0)) if due_after else lit(0)
    )
    first_month = col("first_month")
    last_month = col("last_month")
    month_ranges = (
        with_instalment_count(agreements)
        .groupBy(
            *keys,
            (start_month + skipped_count + 1).alias("first_month"),
            (start_month + col("instalments")).alias("last_month"),
        )
        .agg(F.count("*").alias("agreements"), F.sum("monthly_payment").alias("amount"))
        .filter(first_month <= last_month)
    )
    count = col("agreements")
    amount = col("amount")
    zero = lit(0)
    deltas = month_ranges.select(
        *keys,
        explode_rows(
            {
                "month": first_month,
                "instalment_count": count,
                "amount_due": amount,
                "ending_count": zero,
            },
            {
                "month": last_month,
                "instalment_count": zero,
                "amount_due": zero,
                "ending_count": count,
            },
            {
                "month": last_month + 1,
                "instalment_count": -count,
                "amount_due": -amount,
                "ending_count": zero,
            },
        ),
    )
    return monthly_running_totals(
        deltas, keys, ["instalment_count", "amount_due"], ["ending_count"]
    )


def cash_flow_runoff(agreements: DataFrame, as_of: dt.date) -> DataFrame:
    """Return income due from active agreements after ``as_of`` and the remaining balance, by month and currency."""
    active = agreements.filter(has_status("active")).withColumn(
        "currency", currency_code()
    )
    later_months = (
        Window.partitionBy("currency")
        .orderBy(desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return instalments_by_month(active, ["currency"], as_of).select(
        month_from_index(col("month")).alias("due_month"),
        "currency",
        "instalment_count",
        col("amount_due").cast(TOTAL_TYPE),
        "ending_count",
        null_to_zero(F.sum("amount_due").over(later_months))
        .cast(TOTAL_TYPE)
        .alias("amount_after"),
    )


def days_past_due(amount_paid: Column, as_of: Column) -> Column:
    """Return the days past due on ``as_of`` of the oldest instalment not fully paid, or 0 if none is overdue."""
    oldest_unpaid_no = (
        integer_divide(greatest(amount_paid, lit(0)), col("monthly_payment")) + 1
    )
    days_overdue = when(
        oldest_unpaid_no <= col("instalments"),
        datediff(as_of, due_date(oldest_unpaid_no)),
    )
    return greatest(days_overdue, lit(0))


def age_band(days_overdue: Column) -> Column:
    """Map days past due to an arrears age band."""
    bands = [
        when(days_overdue <= max_days, band) for band, max_days in AGE_BANDS.items()
    ]
    return coalesce(*bands, lit(OLDEST_BAND))


def arrears_ageing(
    agreements: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return the arrears, days past due and age band of each active agreement on ``as_of``."""
    payment_totals = (
        payments.filter(col("payment_date") <= as_of)
        .groupBy("agreement_id")
        .agg(F.sum("amount_paid").alias("amount_paid"))
    )
    instalments_due = least("instalments", instalments_due_by(lit(as_of)))
    days_overdue = days_past_due(col("amount_paid"), lit(as_of))
    return (
        with_instalment_count(agreements.filter(has_status("active")))
        .filter(instalments_due > 0)
        .join(payment_totals, "agreement_id", "left")
        .withColumn(
            "amount_due", (col("monthly_payment") * instalments_due).cast(TOTAL_TYPE)
        )
        .withColumn("amount_paid", null_to_zero("amount_paid"))
        .withColumn(
            "arrears",
            greatest(col("amount_due") - col("amount_paid"), lit(0)).cast(TOTAL_TYPE),
        )
        .select(
            "agreement_id",
            "amount_due",
            "amount_paid",
            "arrears",
            days_overdue.alias("days_past_due"),
        )
        .withColumn("age_band", age_band(col("days_past_due")))
    )


def payment_allocation(agreements: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each positive payment to its agreement's oldest open instalments; any surplus goes to instalment 0.

    Each payment covers a range of the agreement's running total, and instalments divide that total into equal
    ranges, so the split is computed without joining a schedule. The terms are unioned in as the first row of
    each agreement's payments and forward-filled, so the lookup and the running total share one shuffle.
    """
    terms = with_instalment_count(agreements).select(
        "agreement_id",
        struct("start_date", "monthly_payment", "instalments").alias("terms"),
    )
    receipts = payments.filter(col("amount_paid") > 0).select(
        "agreement_id", "payment_date", "payment_id", "amount_paid"
    )
    running_totals = with_window_measures(
        receipts.dropna().unionByName(terms, allowMissingColumns=True),
        keys=["agreement_id"],
        order=["payment_date", "payment_id"],
        sample_from=payments,
        agreed=last_non_null(col("terms")),
        paid_after=running_sum(col("amount_paid")),
    )
    amount = col("amount_paid")
    monthly_payment = col("agreed.monthly_payment")
    # Cap the running total at the total due so it fits in integer cents; the excess does not affect allocation.
    paid_before = least(
        col("paid_after") - amount, monthly_payment * col("agreed.instalments")
    )
    payment_ranges = running_totals.filter(
        isnotnull("payment_id") & isnotnull("agreed")
    ).select(
        "payment_id",
        "agreement_id",
        "payment_date",
        "agreed.start_date",
        (col("agreed.instalments") + 1).alias("surplus_no"),
        to_cents(monthly_payment).alias("instalment"),
        to_cents(paid_before).alias("before"),
        to_cents(amount).alias("amount"),
    )
    return _split_at_instalments(payment_ranges)


def _split_at_instalments(payment_ranges: DataFrame) -> DataFrame:
    """Split each range of ``amount`` cents, starting at ``before``, at multiples of ``instalment``."""
    instalment_no = col("number")
    instalment_cents = col("instalment")
    surplus_no = col("surplus_no")
    range_start = col("before")
    range_end = col("before") + col("amount")

    def get_instalment_no(offset_cents: Column) -> Column:
        return least(
            integer_divide(offset_cents, instalment_cents) + 1, surplus_no
        ).cast("int")

    is_instalment = instalment_no < surplus_no
    upper_bound = least(
        range_end, when(is_instalment, instalment_cents * instalment_no)
    )
    lower_bound = greatest(range_start, instalment_cents * (instalment_no - 1))
    instalment_numbers = sequence(
        get_instalment_no(range_start), get_instalment_no(range_end - 1)
    )
    return payment_ranges.withColumn("number", explode(instalment_numbers)).select(
        "payment_id",
        when(is_instalment, instalment_no).otherwise(0).alias("instalment_no"),
        "agreement_id",
        from_cents(upper_bound - lower_bound).alias("allocated"),
        when(is_instalment, datediff("payment_date", due_date(instalment_no))).alias(
            "days_after_due"
        ),
    )
