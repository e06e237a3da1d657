"""Test helpers for building small tables, comparing results and injecting job failures."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenorbook.operators.skew import MIN_BUCKET_ROWS_SETTING
from tenorbook.sources import files
from tenorbook.sources.book import SCHEMAS

# Simulate large tables on small data: hot keys of any size are salted, and automatic broadcast joins are disabled.
LARGE_DATA_SETTINGS = {
    MIN_BUCKET_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DEFAULTS = {
    "customer_id": "C1",
    "asset_type": "CAR",
    "start_date": "2023-01-15",
    "end_date": "2026-01-15",
    "monthly_payment": "100",
    "currency": "EUR",
    "status": "active",
    "country": "DEU",
    "segment": "CORPORATE",
    "payment_date": "2025-03-01",
    "amount_paid": "100",
    "is_late": False,
    "is_deleted": False,
    "changed_at": "2025-07-01",
    "paid_at": "2025-07-01",
    "received_at": "2025-07-02",
    "link_type": "OWNER",
}


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that shares the SparkContext but has its own settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def _coerce_to_arrow_type(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_date(arrow_type) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if pa.types.is_timestamp(arrow_type) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from records. Dates, timestamps and decimals may be passed as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    typed_records = [
        {
            field.name: _coerce_to_arrow_type(value, field.type)
            for field, value in zip(arrow_schema, record)
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def table(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, records), schema)


def book_records(table_name: str, overrides: Iterable[dict]) -> list[list]:
    """Build one row of a book table per override dict, using valid defaults for the other columns."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    records = []
    for row_number, override in enumerate(overrides, start=1):
        agreement_id = f"A{row_number}" if table_name.endswith("agreements") else "A1"
        ids = {
            "agreement_id": agreement_id,
            "payment_id": row_number,
            "change_id": row_number,
            "link_id": row_number,
        }
        assert set(override) <= set(columns)
        records.append(
            [{**DEFAULTS, **ids, **override}.get(column) for column in columns]
        )
    return records


def book_table(spark: SparkSession, table_name: str, *overrides: dict) -> DataFrame:
    """Build a DataFrame for a book table from override dicts, as in ``book_records``."""
    return table(spark, SCHEMAS[table_name], book_records(table_name, overrides))


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _sort_records(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(record):
        non_floats = [repr(value) for value in record if not isinstance(value, float)]
        return non_floats, [value for value in record if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by their values."""
    return _sort_records(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def values(df: DataFrame, column) -> list:
    """Collect one column's values, preserving row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each text and return a mapping from input to output."""
    input_df = table(spark, "text string", [[text] for text in texts])
    return dict(
        rows(input_df.select("text", function(input_df["text"]).alias("result")))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = _sort_records(actual)
    expected = _sort_records(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def count_shuffled_rows(df: DataFrame, carrying: str | None = None) -> int:
    """Execute the plan and count shuffled rows, optionally only in exchanges with the column named by ``carrying``."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_matching_exchange = node.nodeName() == "Exchange" and carrying in (
            None,
            *node.schema().names(),
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the book tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that the column names, column types and rows match the result of the reference SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_list(
            actual_field.type
        ), f"{actual_field} instead of {expected_field}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def read_text_parts(directory: Path | str) -> str:
    """Concatenate the text part files in a directory in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    )


@contextmanager
def stop_at_marker(part_of_path: str) -> Iterator[None]:
    """Fail just before writing a progress marker whose path contains ``part_of_path``; expect the block to raise."""
    write_marker = files.write_marker

    def write_marker_or_fail(spark, location, content=""):
        if part_of_path in location:
            raise InterruptedError("stopped by the test")
        write_marker(spark, location, content)

    with mock.patch.object(files, "write_marker", write_marker_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
