"""Remove spans of lines or words from documents. A span is a zero-based, half-open interval ``[start, end)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tenorbook.llm.corpus import let

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per document with its sorted ``spans``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn(
            "opening",
            when(col("start") > coalesce(prev_max_end, lit(-1)), col("start")),
        )
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("start", "end")))
            .cast(SPANS_SCHEMA)
            .alias("spans")
        )
    )


def spans_or_empty(spans: Column) -> Column:
    """Return the spans, replacing null with an empty array."""
    return coalesce(spans, F.array().cast(SPANS_SCHEMA))


def total_span_length(spans: Column) -> Column:
    """Count the items covered by the spans, which must already be merged."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array items covered by the spans, which must already be merged."""

    def concat_gaps(array: Column) -> Column:
        gap_starts = concat(F.array(lit(0)), spans["end"])
        gap_ends = concat(spans["start"], F.array(size(array)))
        return flatten(
            zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(array, start + 1, end - start),
            )
        )

    return let(items, concat_gaps)
