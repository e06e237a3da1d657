"""Customer balances and a consolidated per-customer overview."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from tenorbook.functions.numbers import (
    TOTAL_TYPE,
    nan_to_null,
    null_to_zero,
    parse_cents_half_even,
    parse_number,
    integer_divide,
)
from tenorbook.functions.terms import is_dormant
from tenorbook.operators.cleaning import normalise_case
from tenorbook.operators.ordered import running_sum, with_window_measures
from tenorbook.operators.payments import payment_activity
from tenorbook.operators.pricing import COST_TOTAL, annual_cost
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.workspace import materialise

_RECORDS_SCHEMA = "array<struct<id:string,name:string,balance:double>>"


def customer_balances(accounts: DataFrame) -> DataFrame:
    """Return ``id``, ``name`` and ``balance`` for every account row. Missing or unparseable balances become 0."""
    if isinstance(accounts.schema["balance"].dataType, NumericType):
        balance = nan_to_null(accounts, "balance").cast("double")
    else:
        balance = parse_number(col("balance"))
    return accounts.select("customer_id", "customer_name", null_to_zero(balance)).toDF(
        "id", "name", "balance"
    )


def get_rounded_balances(accounts: DataFrame) -> DataFrame:
    """Return ``customer_balances`` for reporting, with balances as exact decimals rounded half-even to cents."""
    balance = parse_cents_half_even(col("balance").cast("string"))
    return accounts.select("customer_id", "customer_name", null_to_zero(balance)).toDF(
        "id", "name", "balance"
    )


def customer_lookup(accounts: DataFrame, customer_id: str | None) -> DataFrame:
    """Return one customer's ``customer_balances`` rows. The id is a literal in a pushed-down filter, never SQL text."""
    return customer_balances(
        accounts.filter(col("customer_id") == lit(customer_id).cast("string"))
    )


def paginate_records(accounts: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Return up to ``page_size`` balance ``records`` per id and ``page_no``, sorted by name and balance.

    Use this when a customer may have too many records to fit in a single row.
    """
    duplicate_count = col("count")
    end_offset = col("records_so_far")
    record_counts = materialise(
        customer_balances(accounts)
        .filter(isnotnull("id"))
        .groupBy("id", "name", "balance")
        .count()
    )
    with_offsets = with_window_measures(
        record_counts,
        ["id"],
        ["name", "balance"],
        records_so_far=running_sum(duplicate_count),
    )

    def get_page_number(offset: Column) -> Column:
        return integer_divide(offset, lit(page_size)) + 1

    page_end = col("page_no") * page_size
    count_on_page = least(end_offset, page_end) - greatest(
        end_offset - duplicate_count, page_end - page_size
    )
    repeated_records = array_repeat(
        struct("id", "name", "balance"), count_on_page.cast("int")
    )
    return (
        with_offsets.withColumn(
            "page_no",
            explode(
                sequence(
                    get_page_number(end_offset - duplicate_count),
                    get_page_number(end_offset - 1),
                )
            ),
        )
        .groupBy("id", "page_no")
        .agg(sort_array(flatten(collect_list(repeated_records))).alias("records"))
    )


def customer_records_by_id(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Collect each customer's balance records into an array sorted by name and balance, empty if there are none.

    Duplicates are shuffled as one row with a count, and unknown ids are filtered out before collecting. Each
    array must still fit in one row; use ``paginate_records`` for customers with too many records.
    """
    ids = customers.select(col("customer_id").alias("id"))
    matched = lookup_join(customer_balances(accounts), ids, ["id"], "left_semi")
    record_counts = matched.groupBy(
        "id", struct("id", "name", "balance").alias("record")
    ).count()
    runs = sort_array(
        collect_list(struct("record", col("count").cast("int").alias("copies")))
    )
    record_arrays = record_counts.groupBy("id").agg(
        flatten(
            transform(runs, lambda run: array_repeat(run["record"], run["copies"]))
        ).alias("records")
    )
    return ids.join(record_arrays, "id", "left").withColumn(
        "records", coalesce("records", array().cast(_RECORDS_SCHEMA))
    )


def customer_record_rows(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per ``customer_records_by_id`` record, without collecting a customer's records in one task.

    A customer without records has one row with a null name and balance.
    """
    ids = customers.select(col("customer_id").alias("id"))
    balances = customer_balances(accounts)
    without_records = ids.join(balances.select("id").distinct(), "id", "left_anti")
    return lookup_join(balances, ids, ["id"], "left_semi").unionByName(
        without_records, allowMissingColumns=True
    )


def _net_balance(balance: Column) -> Column:
    """Sum the balances in a group. Values that overflow a double are infinite; opposite infinities cancel pairwise."""
    is_infinite = F.abs(balance) == math.inf
    net_infinity_count = F.sum(when(is_infinite, signum(balance)))
    return when(net_infinity_count != 0, net_infinity_count * math.inf).otherwise(
        F.sum(when(~is_infinite, balance))
    )


def customer_overview(
    customers: DataFrame,
    agreements: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Return one row per customer with exposure, annual cost, payment behaviour, dormancy on ``as_of`` and balance.

    Each table is scanned once and aggregated to one row per join key before it is joined.
    """
    is_active = col("status") == "active"
    exposure = when(is_active, col("monthly_payment"))
    ledger_metrics = (
        normalise_case(agreements)
        .join(payment_activity(payments), "agreement_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum(exposure).alias("total_exposure"),
            count(exposure).alias("agreement_count"),
            F.sum(annual_cost()).alias("annual_cost"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("late_count").alias("late_count"),
            F.max("last_payment_date").alias("last_payment_date"),
            bool_or(is_active).alias("is_active"),
        )
    )
    balances = (
        customer_balances(accounts)
        .groupBy("id")
        .agg(_net_balance(col("balance")))
        .toDF("customer_id", "balance")
    )
    return (
        customers.select("customer_id", "country", "segment")
        .join(ledger_metrics, "customer_id", "left")
        .join(balances, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "segment",
            null_to_zero("total_exposure").cast(TOTAL_TYPE).alias("total_exposure"),
            null_to_zero("agreement_count").alias("agreement_count"),
            null_to_zero("annual_cost").cast(COST_TOTAL).alias("annual_cost"),
            null_to_zero("payment_count").alias("payment_count"),
            null_to_zero("late_count").alias("late_count"),
            "last_payment_date",
            (col("is_active") & is_dormant(lit(as_of)))
            .eqNullSafe(True)
            .alias("is_dormant"),
            null_to_zero("balance").alias("balance"),
        )
    )
