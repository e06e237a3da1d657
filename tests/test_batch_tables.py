"""Tests for tables with idempotent batch writes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenorbook.sources.batch_tables import (
    AppendTable,
    PeriodTable,
    ReusedBatchError,
    StaticLookup,
    UpsertTable,
)
from tests.helpers import rows, stop_at_marker, table

SCHEMA = "key string, amount bigint"


def make_amounts_df(spark, mapping):
    return table(spark, SCHEMA, mapping.items())


def make_upsert_table(outputs, **options):
    return UpsertTable(outputs, "amounts", SCHEMA, ["key"], **options)


def test_append_is_idempotent_per_batch(spark, outputs):
    log = AppendTable(outputs, "log", SCHEMA)
    assert rows(log.read()) == []
    for batch_id in ("007", "8", "007"):
        log.append(batch_id, make_amounts_df(spark, {"a": 1}))
    assert rows(log.read()) == [("a", 1, "007"), ("a", 1, "8")]


def test_append_rejects_path_as_batch_name(spark, outputs):
    with pytest.raises(ValueError, match="not a valid batch name"):
        AppendTable(outputs, "log", SCHEMA).append("../1", make_amounts_df(spark, {}))


def test_upserts_keep_latest_value_per_key_across_compactions(spark, outputs):
    rng = random.Random(5)
    expected = {"kept": 0, None: 0}
    make_upsert_table(outputs).create(make_amounts_df(spark, expected))
    for batch_id in range(1, 6):
        changes = dict.fromkeys(rng.sample([None, "", "a", "b", "c"], 2), batch_id)
        make_upsert_table(outputs, compact_after=2).upsert(
            str(batch_id), make_amounts_df(spark, changes)
        )
        expected |= changes
        assert rows(make_upsert_table(outputs).read()) == rows(
            make_amounts_df(spark, expected)
        )
    assert make_upsert_table(outputs).applied_batches == ["1", "2", "3", "4", "5"]


def test_increments_are_added_once_per_batch(spark, outputs, as_if_large):
    totals = make_upsert_table(outputs)
    totals.create(make_amounts_df(spark, {"a": 1, "b": 2, None: 3}))
    for _ in range(2):
        totals.add(
            "1",
            table(
                spark,
                SCHEMA,
                [("a", 5), ("a", 5), ("b", 1), ("b", -1), (None, 1), ("c", 7)],
            ),
        )
    assert rows(totals.read()) == [("a", 11), ("b", 2), ("c", 7), (None, 4)]
    assert rows(totals.rows_of_batch("1")) == [("a", 11), ("c", 7), (None, 4)]


def test_uncommitted_batch_is_not_visible(spark, outputs):
    make_upsert_table(outputs).create(make_amounts_df(spark, {"a": 1}))
    with stop_at_marker("_applied"):
        make_upsert_table(outputs).add("1", make_amounts_df(spark, {"a": 1, "b": 1}))
    assert rows(make_upsert_table(outputs).read()) == [("a", 1)]
    make_upsert_table(outputs).add("1", make_amounts_df(spark, {"a": 1, "b": 1}))
    assert rows(make_upsert_table(outputs).read()) == [("a", 2), ("b", 1)]


def test_reused_batch_name_with_new_rows_is_merged_by_upsert_and_rejected_by_add(
    spark, outputs
):
    make_upsert_table(outputs).upsert("july", make_amounts_df(spark, {"a": 1}))
    make_upsert_table(outputs).upsert("july", make_amounts_df(spark, {"a": 1, "b": 2}))
    make_upsert_table(outputs).add("august", make_amounts_df(spark, {"a": 1}))
    with pytest.raises(ReusedBatchError):
        make_upsert_table(outputs).add(
            "august", make_amounts_df(spark, {"a": 1, "c": 3})
        )
    assert rows(make_upsert_table(outputs).read()) == [("a", 2), ("b", 2)]


def write_large_table(spark, outputs) -> list[Path]:
    make_upsert_table(outputs).create(
        spark.range(100_000).selectExpr("string(id) AS key", "id AS amount")
    )
    return sorted(Path(outputs.path("amounts")).rglob("*.parquet"))


def test_single_key_batch_reads_one_partition(spark, outputs):
    part_files = write_large_table(spark, outputs)
    assert len(part_files) == 8
    for part_file in part_files:
        if "7" not in pq.ParquetFile(part_file).read()["key"].to_pylist():
            # Corrupt the file so that any attempt to read it fails.
            part_file.write_bytes(b"not to be read")
    make_upsert_table(outputs).add("1", make_amounts_df(spark, {"7": 1}))
    assert rows(make_upsert_table(outputs).rows_of_batch("1")) == [("7", 8)]


def test_small_batches_are_compacted_without_rewriting_table(spark, outputs):
    initial_files = write_large_table(spark, outputs)
    for batch_id in range(16):
        make_upsert_table(outputs).upsert(
            str(batch_id), make_amounts_df(spark, {str(batch_id): -1})
        )
    new_files = set(Path(outputs.path("amounts")).rglob("*.parquet")) - set(
        initial_files
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2 * 16
    current_df = make_upsert_table(outputs).read()
    assert {Path(file).parts[-3] for file in current_df.inputFiles()} == {
        "version=0",
        "version=17",
    }
    assert (current_df.count(), current_df.filter("amount = -1").count()) == (
        100_000,
        16,
    )


def test_static_lookup_prunes_partitions_from_second_batch(spark):
    lookup = StaticLookup(
        spark.range(100_000).selectExpr("string(id) AS key", "id AS amount"), ["key"]
    )
    first_df, second_df = (
        lookup.likely_matches(make_amounts_df(spark, {"7": 0})) for _ in range(2)
    )
    assert (
        rows(first_df.filter("key = '7'"))
        == rows(second_df.filter("key = '7'"))
        == [("7", 7)]
    )
    assert second_df.count() < 100_000 / 7


def test_period_table_filters_by_period_and_appends_idempotently(spark, outputs):
    log = PeriodTable(outputs, "log", SCHEMA)
    assert rows(log.read()) == []
    for batch_id in ("1", "2", "2"):
        log.append(
            batch_id,
            table(spark, f"{SCHEMA}, period bigint", [("a", 1, -5), ("b", 2, 6)]),
        )
    assert rows(log.read([-5, 7])) == [("a", 1, -5, "1"), ("a", 1, -5, "2")]
    assert log.read().count() == 4
