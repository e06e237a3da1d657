"""Shared helpers for corpus operators: table I/O, word tokenisation and input column pass-through."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

from tenorbook.functions.columns import column
from tenorbook.session import temporary_settings
from tenorbook.sources.workspace import materialise

# In Spark regexes, whitespace means the space and the five control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# Settings for steps that transfer full texts: small Arrow batches, zstd compression and shuffle file cleanup.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from a folder of Parquet tables."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def text_or_empty(name: str) -> Column:
    """Cast the named column to a string, replacing nulls with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def words_of(text: Column) -> Column:
    """Split text into an array of whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def nulls_last_key(identifier: Column, *tie_breakers: Column) -> Column:
    """Build a sort key that orders by ``identifier`` with nulls last, then by ``tie_breakers``."""
    return struct(
        identifier.isNull().alias("is_unnamed"), identifier.alias("id"), *tie_breakers
    )


def pack(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside temporary columns to avoid name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_columns.items()],
    )


def unpack(packed: DataFrame, results: Mapping[str, Column] | None = None) -> DataFrame:
    """Restore the input columns from the ``row`` struct and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in (results or {}).items()}
    )
    return packed.select(*columns.values())


def store(rows: DataFrame) -> DataFrame:
    """Materialise rows to shared storage so that they survive executor loss, and read them back."""
    with temporary_settings(rows.sparkSession, STEP_SETTINGS):
        return materialise(rows)


def store_and_aggregate(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the rows materialised by ``store`` and an aggregate observed during the same write (0 if null)."""
    observation = Observation()
    stored = store(rows.observe(observation, metric.alias("measure")))
    return stored, observation.get["measure"] or 0
