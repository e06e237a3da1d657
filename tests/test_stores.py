"""Tests for reading and writing named tables in the configured store."""

import math
from functools import reduce
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import expr

from tenorbook.plans import customer_care
from tenorbook.session import temporary_settings
from tenorbook.sources.databases import (
    CONNECTION_SETTINGS,
    LOCATION_SETTING,
    configured_store,
    key_range_predicates,
)
from tenorbook.sources.outputs import UnknownColumnError, UnknownTableError
from tests.helpers import rows, table, values

# Dummy URL and credentials; the tests never open a connection.
URL = "jdbc:postgresql://db.invalid/book"
LOGIN = {"user": "test-user", "password": "test-password"}


def make_store(spark, location):
    settings = {
        LOCATION_SETTING: location,
        **{CONNECTION_SETTINGS[name]: value for name, value in LOGIN.items()},
    }
    with temporary_settings(spark, settings):
        return configured_store(spark)


@pytest.mark.parametrize("location", ["{folder}", "catalog:default"])
def test_store_overwrites_and_reads_table_by_name(spark, tmp_path, location):
    location = location.format(folder=tmp_path)
    pairs = table(spark, "a string, b int", [("", 1), (None, 2), (None, 2)])
    make_store(spark, location).replace("pairs", spark.range(9))
    make_store(spark, location).replace("pairs", pairs)
    store = make_store(spark, location)
    assert rows(store.read("pairs", ["b", "a"])) == rows(pairs, "b", "a")
    with pytest.raises(UnknownColumnError):
        store.read("pairs", ["c"])
    with pytest.raises(UnknownTableError):
        store.read("triples")


def test_jdbc_store_uses_configured_credentials_and_omits_them_from_repr(spark):
    database = make_store(spark, URL)
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_write:
        database.replace("numbers", spark.range(3))
    mock_write.assert_called_once_with(
        URL, "numbers", mode="overwrite", properties=LOGIN
    )
    assert LOGIN["password"] not in repr(database) and URL not in repr(database)


def simulate_partitioned_read(source_df, columns=None, split_by=None):
    """Simulate a JDBC read of `source_df` with Spark SQL, returning the result and the row count per partition."""
    spark = source_df.sparkSession
    source_df.createOrReplaceTempView("ledger")
    partition_sizes = []

    def fake_jdbc_read(reader, url, relation, predicates, properties):
        assert (url, properties) == (URL, LOGIN)
        partitions = [
            spark.sql(f"SELECT * FROM {relation} WHERE {predicate}")
            for predicate in predicates or ["true"]
        ]
        partition_sizes[:] = [partition.count() for partition in partitions]
        return reduce(DataFrame.union, partitions)

    ansi_quoting = temporary_settings(
        spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}
    )
    with ansi_quoting, mock.patch.object(DataFrameReader, "jdbc", fake_jdbc_read):
        return make_store(spark, URL).read("ledger", columns, split_by), partition_sizes


@pytest.mark.parametrize("split_by", [None, "amount", "day"])
def test_partitioned_jdbc_read_returns_each_row_once(spark, split_by):
    ids = [
        None,
        None,
        "",
        "o'neil",
        "o'neil",
        "z\\",
        "z\\",
        "z\\",
        *(f"A{i % 30}" for i in range(40)),
    ]
    records = [(key, i, f"2025-01-{i % 28 + 1:02d}") for i, key in enumerate(ids)]
    source_df = table(spark, "id string, amount decimal(12,2), day date", records)
    extracted_df, partition_sizes = simulate_partitioned_read(
        source_df, ["amount", "id"], split_by
    )
    assert rows(extracted_df) == rows(source_df, "amount", "id")
    assert max(partition_sizes) <= len(records) / 6


def test_partitioned_jdbc_read_splits_hot_and_null_keys_by_secondary_columns(spark):
    records = [((None, "HOT", f"A{i}")[i % 3], True, 2025, i) for i in range(240)]
    source_df = table(
        spark, "id string, is_late boolean, year int, `Line No` int", records
    )
    extracted_df, partition_sizes = simulate_partitioned_read(source_df)
    assert rows(extracted_df) == rows(source_df)
    assert max(partition_sizes) <= len(records) / 8


def test_jdbc_store_reports_unknown_table_and_rejects_overwriting_source_table(spark):
    database = make_store(spark, URL)
    with mock.patch.object(
        DataFrameReader,
        "jdbc",
        lambda reader, url, relation, **_: spark.table(relation),
    ):
        with pytest.raises(UnknownTableError, match="no table 'nowhere'"):
            database.read("nowhere")
    mock_ledger_df = mock.Mock()
    mock_ledger_df._jdf.queryExecution().analyzed().toString.return_value = (
        "Relation [id#1] JDBCRelation(ledger)"
    )
    with pytest.raises(ValueError, match="read from it"):
        database.replace("ledger", mock_ledger_df)


def test_customer_extracts_read_named_table_from_store(spark, tmp_path):
    accounts = [("C1", "Ann", 5.5), ("C2", "Bo", math.nan)]
    with temporary_settings(spark, {LOCATION_SETTING: str(tmp_path)}):
        schema = "customer_id string, customer_name string, balance double"
        configured_store(spark).replace("clients", table(spark, schema, accounts))
        assert rows(customer_care.customer_balances(spark, "", "clients")) == [
            ("C1", "Ann", 5.5),
            ("C2", "Bo", 0),
        ]
        assert rows(customer_care.customer_lookup(spark, "", "C2", "clients")) == [
            ("C2", "Bo", 0)
        ]


def test_subquery_is_rejected_as_table_name(spark):
    with pytest.raises(ValueError, match="not a valid name"):
        make_store(spark, URL).read("(SELECT 1) one")


@pytest.mark.parametrize("boundaries", [[], ["m"], ["", "b", "o'neil"]])
def test_each_row_falls_into_exactly_one_key_range(spark, boundaries):
    keys = table(
        spark, "id string", [[key] for key in (None, "", "a", "b", "m", "o'neil", "z")]
    )
    match_count = sum(
        expr(predicate).eqNullSafe(True).cast("int")
        for predicate in key_range_predicates("id", boundaries)
    )
    assert set(values(keys, match_count)) == {1}
