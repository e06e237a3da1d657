"""Report summary metrics: the row count, then the mean and sum of each numeric column."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bround, col, count, lit
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from tenorbook.functions.columns import explode_rows
from tenorbook.functions.numbers import rounded_mean, nan_to_null, null_to_zero

_METRIC_TYPE = "decimal(38,2)"


def _mean_and_sum(df: DataFrame, col_name: str) -> tuple[Column, Column]:
    values = nan_to_null(df, col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, IntegralType):
        exact_sum = F.sum(values.cast("decimal(20,0)"))
    elif isinstance(data_type, DecimalType):
        exact_sum = F.sum(values)
    else:
        return bround(avg(values), 2), bround(F.sum(values), 2)
    return rounded_mean(exact_sum, count(values)), bround(exact_sum, 2)


def summary_metrics(df: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions by metric name. Numeric columns are detected by type; nulls and NaN are ignored.

    Integers and decimals are summed exactly, even beyond 64 bits, and rounded half to even to two decimal places.
    """
    metrics = {"total_rows": count("*")}
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            mean, total = _mean_and_sum(df, field.name)
            metrics[f"{field.name}_mean"] = mean.try_cast(_METRIC_TYPE)
            metrics[f"{field.name}_sum"] = null_to_zero(total).try_cast(_METRIC_TYPE)
    return metrics


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return the summary metrics as rows of ``position``, ``metric`` and ``value``, computed in a single pass."""
    metrics = summary_metrics(df)
    aggregated_df = df.agg(
        array(*[expr.cast(_METRIC_TYPE) for expr in metrics.values()]).alias("values")
    )
    rows = [
        {
            "position": lit(index + 1),
            "metric": lit(metric),
            "value": col("values")[index],
        }
        for index, metric in enumerate(metrics)
    ]
    return aggregated_df.select(explode_rows(*rows))


def summarise(df: DataFrame) -> dict[str, int | Decimal | None]:
    """Collect the summary metrics into a dictionary."""
    metrics = summary_metrics(df)
    return dict(zip(metrics, df.agg(*metrics.values()).first()))
