"""Monthly time series built from sparse deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, posexplode, sequence, when


def monthly_running_totals(
    deltas: DataFrame,
    keys: Sequence[str],
    balance_cols: Sequence[str],
    flow_cols: Sequence[str],
) -> DataFrame:
    """Return running totals for each key and ``month`` index in which the first balance is positive.

    ``balance_cols`` hold deltas that accumulate over time and must sum to 0; ``flow_cols`` apply only to their
    own month. An agreement therefore needs two deltas regardless of its term, instead of one row per month.
    """
    month = col("month")
    month_window = Window.partitionBy(*keys).orderBy(month)
    month_ranges = (
        deltas.groupBy(*keys, month)
        .agg(*[F.sum(name).alias(name) for name in (*balance_cols, *flow_cols)])
        .withColumns({name: F.sum(name).over(month_window) for name in balance_cols})
        .withColumn("last_month", lead(month).over(month_window) - 1)
        .filter(col(balance_cols[0]) > 0)
    )
    months = posexplode(sequence(month, "last_month")).alias(
        "months_since_change", "month"
    )
    return (
        month_ranges.select(*keys, months, *balance_cols, *flow_cols)
        .withColumns(
            {
                name: when(col("months_since_change") == 0, col(name)).otherwise(0)
                for name in flow_cols
            }
        )
        .drop("months_since_change")
    )
