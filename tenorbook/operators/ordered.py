"""Running totals, lag/lead values and row numbers over groups that may be too large for one task.

A standard window sends all rows of a key to one task. ``with_window_measures`` splits hot keys into range buckets,
evaluates the window within each bucket, and adjusts the result with values carried over from the other buckets.
Other keys are not split, so the table is still shuffled only once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tenorbook.functions.numbers import null_to_zero
from tenorbook.operators.skew import sample_range_boundaries, hash_is_in, key_hash
from tenorbook.sources.workspace import checkpoint

_BUCKET = "_piece"
_POSITION = "_position"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function split into three steps so that it can be evaluated per bucket."""

    summarise: Callable[[Column], Column]
    """Given the row position column, return the partial aggregate that other buckets need from this one."""
    carry: Callable[[Column, WindowSpec], Column]
    """Given the partial aggregates and a window over a key's buckets, return each bucket's carry-in value."""
    finish: Callable[[WindowSpec, Column], Column]
    """Given a window over a bucket's rows and its carry-in value, return each row's result."""


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        lambda position: F.sum(value),
        lambda summary, buckets: F.sum(summary).over(_frame_up_to(buckets, -1)),
        lambda rows, carry_in: null_to_zero(F.sum(value).over(_frame_up_to(rows, 0)))
        + null_to_zero(carry_in),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Compute the sum over all rows with the same key, treating nulls as 0."""
    return WindowMeasure(
        lambda position: F.sum(value),
        lambda summary, buckets: F.sum(summary).over(
            _frame_up_to(buckets, Window.unboundedFollowing)
        ),
        lambda rows, carry_in: null_to_zero(
            coalesce(
                carry_in,
                F.sum(value).over(_frame_up_to(rows, Window.unboundedFollowing)),
            )
        ),
    )


def lag_value(value: Column) -> WindowMeasure:
    """Get the previous row's value, or null for the first row. Wrap nullable values in a struct."""
    return WindowMeasure(
        lambda position: max_by(value, position),
        lambda summary, buckets: lag(summary).over(buckets),
        lambda rows, carry_in: coalesce(lag(value).over(rows), carry_in),
    )


def lead_value(value: Column) -> WindowMeasure:
    """Get the next row's value, or null for the last row. Wrap nullable values in a struct."""
    return WindowMeasure(
        lambda position: min_by(value, position),
        lambda summary, buckets: lead(summary).over(buckets),
        lambda rows, carry_in: coalesce(lead(value).over(rows), carry_in),
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Forward-fill with the last non-null value up to and including the current row."""
    return WindowMeasure(
        lambda position: max_by(value, when(value.isNotNull(), position)),
        lambda summary, buckets: last(summary, ignorenulls=True).over(
            _frame_up_to(buckets, -1)
        ),
        lambda rows, carry_in: coalesce(
            last(value, ignorenulls=True).over(_frame_up_to(rows, 0)), carry_in
        ),
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Without keys, the window spans the whole table. The order columns should be unique within a key, since
    tied rows cannot be split across buckets. The input is scanned more than once, so ``materialise``
    it first if it is expensive to compute. See ``lookup_join`` for ``sample_from``.
    """
    position = struct(
        key_hash(keys).alias("key"), *[col(name).alias(f"by_{name}") for name in order]
    )
    boundaries = sample_range_boundaries(
        rows if sample_from is None else sample_from,
        position,
        min_piece_rows=None if keys else 1,
    )
    if not boundaries:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: measure.finish(key_window, lit(None))
                for name, measure in measures.items()
            }
        )

    is_hot = hash_is_in(key_hash(keys), (boundary.key for boundary in boundaries))
    bucketed = _with_range_bucket(
        rows.withColumn(_POSITION, when(is_hot, position)), boundaries
    )
    summaries = (
        bucketed.filter(is_hot)
        .groupBy(*keys, _BUCKET)
        .agg(
            F.min(col(_POSITION)["key"]).alias("_key_hash"),
            *[
                measure.summarise(col(_POSITION)).alias(name)
                for name, measure in measures.items()
            ],
        )
    )
    cross_bucket_window = Window.partitionBy("_key_hash", *keys).orderBy(_BUCKET)
    carry_ins = summaries.select(
        struct(*keys, _BUCKET).alias("_into"),
        struct(
            *[
                measure.carry(col(name), cross_bucket_window).alias(name)
                for name, measure in measures.items()
            ]
        ).alias("_in"),
    )
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    join_condition = [
        col(name).eqNullSafe(col("_into")[name]) for name in (*keys, _BUCKET)
    ]
    return (
        # Safe to broadcast: one row per hot-key bucket, so at most twice skew.MAX_BUCKETS rows for any table size.
        bucketed.join(broadcast(carry_ins), join_condition, "left")
        .withColumns(
            {
                name: measure.finish(bucket_window, col("_in")[name])
                for name, measure in measures.items()
            }
        )
        .drop(_BUCKET, _POSITION, "_into", "_in")
    )


def _with_range_bucket(rows: DataFrame, boundaries: Sequence[Row]) -> DataFrame:
    """Assign each row a bucket id by binary search over the boundaries; rows with a null position get bucket 0.

    Each step computes one bit of the id and embeds only the boundaries it needs, so each appears once in the plan.
    """
    bucket = col(_BUCKET)
    boundaries_schema = ArrayType(rows.schema[_POSITION].dataType)
    rows = rows.withColumn(_BUCKET, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        boundaries_json = (
            "["
            + ",".join(
                boundary.json for boundary in boundaries[stride - 1 :: 2 * stride]
            )
            + "]"
        )
        in_upper_half = col(_POSITION) >= get(
            from_json(lit(boundaries_json), boundaries_schema), bucket
        )
        rows = rows.withColumn(
            _BUCKET, bucket * 2 + when(in_upper_half, 1).otherwise(0)
        )
    return rows


def sort_skewed(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition id so that a hot sort key stays spread across partitions."""
    return (
        rows.withColumn(_BUCKET, spark_partition_id())
        .orderBy(*order, _BUCKET)
        .drop(_BUCKET)
    )


def with_row_number(sorted_rows: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame, preserving its order without another shuffle.

    Rows are numbered within each partition, then shifted by a per-partition offset. The checkpoint fixes
    each row's partition and position, so the numbers stay stable if an executor is lost.
    """
    id_columns = {
        _BUCKET: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    checkpointed = checkpoint(sorted_rows.withColumns(id_columns))
    partition_stats = sorted(
        checkpointed.groupBy(_BUCKET).agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col(_BUCKET))
    return checkpointed.withColumn(output_col, col(output_col) + offset).drop(_BUCKET)
