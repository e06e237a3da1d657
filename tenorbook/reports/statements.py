"""Annual payment statements for customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lpad,
    posexplode,
    row_number,
    when,
)

from tenorbook.functions.numbers import sum_or_zero
from tenorbook.functions.terms import currency_code
from tenorbook.functions.text import MISSING_TEXT
from tenorbook.operators.skew import lookup_join
from tenorbook.sources.outputs import OutputFolder
from tenorbook.sources.workspace import checkpoint


def statement_lines(
    customers: DataFrame, agreements: DataFrame, payments: DataFrame, year: int
) -> DataFrame:
    """Return statement lines (``customer_id``, ``line_no``, ``line``) for each customer who paid in ``year``.

    A statement has a title, the total and late payment counts, and one line per month and currency.
    """
    year_payments = payments.filter(
        col("payment_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    )
    agreement_lookup = agreements.select("agreement_id", "customer_id", currency_code())
    monthly_totals = (
        lookup_join(
            year_payments.select(
                "agreement_id", "payment_date", "amount_paid", "is_late"
            ),
            agreement_lookup,
            ["agreement_id"],
        )
        .groupBy("customer_id", F.month("payment_date").alias("month"), "currency")
        .agg(
            count("*").alias("payments"),
            count_if("is_late").alias("late"),
            sum_or_zero("amount_paid").alias("amount"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month", "currency")
    full_year_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_entries = monthly_totals.withColumns(
        {
            "entry_no": row_number().over(customer_window),
            "all_payments": F.sum("payments").over(full_year_window),
            "all_late": F.sum("late").over(full_year_window),
        }
    )
    header_lines = [
        concat_ws(" ", lit(f"Statement {year}"), "customer_id"),
        concat_ws(" ", lit("payments:"), "all_payments", lit("late:"), "all_late"),
    ]
    month = concat(lit(f"{year:04d}-"), lpad("month", 2, "0"))
    entry = concat_ws(
        " ", month, coalesce("currency", lit(MISSING_TEXT)), "payments", "amount"
    )
    is_first = col("entry_no") == 1
    lines = when(is_first, array(*header_lines, entry)).otherwise(array(entry))
    line_no = when(is_first, col("offset") + 1).otherwise(
        col("entry_no") + len(header_lines)
    )
    return numbered_entries.select(
        "customer_id", "entry_no", posexplode(lines).alias("offset", "line")
    ).select("customer_id", line_no.alias("line_no"), "line")


def write_statements(
    lines: DataFrame, outputs: OutputFolder, name: str = "statements"
) -> DataFrame:
    """Write ``statement_lines`` as text, grouped by customer in line order, and return the written rows."""
    sorted_lines = checkpoint(
        lines.repartition("customer_id").sortWithinPartitions("customer_id", "line_no")
    )
    outputs.replace_text(name, sorted_lines.select("line"))
    return sorted_lines
