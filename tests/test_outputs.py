"""Test named output tables, exports partitioned by asset type and the shared workspace folder."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tenorbook.sources import workspace
from tenorbook.sources.asset_folders import AssetTypeExport
from tenorbook.sources.outputs import (
    OutputFolder,
    UnknownColumnError,
    UnknownTableError,
)
from tests.helpers import book_table, rows, table, values

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NA",
    "null",
    '"',
    '""',
    "\\",
    "\\N",
    "a,b",
    "#1",
    "x\ny",
    "x\r\ny\r",
    "😀" * 5_000,
]


def make_agreements_with_asset_types(spark, *asset_types):
    return book_table(
        spark, "agreements", *[{"asset_type": asset_type} for asset_type in asset_types]
    )


def test_replace_overwrites_rows_and_schema(spark, outputs):
    assert outputs.replace("numbers", spark.range(5)) == 5
    assert outputs.replace("numbers", table(spark, "a int, b string", [(1, "x")])) == 1
    assert rows(outputs.read("numbers", ["b", "a"])) == [("x", 1)]


def test_read_error_names_unknown_table_or_column(spark, outputs):
    outputs.replace("numbers", spark.range(1))
    with pytest.raises(UnknownTableError, match="letters"):
        outputs.read("letters")
    with pytest.raises(UnknownColumnError, match="size"):
        outputs.read("numbers", ["size"])


@pytest.mark.parametrize("name", ["", ".", "..", "a/../b", "/a", "a b", "_outputs"])
def test_replace_rejects_invalid_output_names(spark, outputs, name):
    with pytest.raises(ValueError, match="not a valid name"):
        outputs.replace(name, spark.range(1))


def test_replace_does_not_overwrite_unmanaged_folder(spark, outputs):
    unmanaged_file = Path(outputs.path("numbers"), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        outputs.replace("numbers", spark.range(1))
    assert unmanaged_file.read_text() == "keep"


@pytest.mark.parametrize("folder", ["plain", "with space, % and ü"])
def test_replace_does_not_overwrite_its_own_input(spark, tmp_path, folder):
    outputs = OutputFolder(spark, str(tmp_path / folder))
    outputs.replace("numbers", spark.range(3))
    with pytest.raises(ValueError, match="read from it"):
        outputs.replace("numbers", outputs.read("numbers").filter("id > 0"))
    assert outputs.read("numbers").count() == 3


def test_failed_write_is_not_visible_to_readers(spark, outputs):
    outputs.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        outputs.replace(
            "numbers", spark.range(3).select((1 / col("id")).alias("inverse"))
        )
    assert not outputs.has("numbers")
    assert outputs.replace("numbers", spark.range(2)) == 2


@pytest.mark.parametrize("columns", [["a"], ["a", "b"]])
def test_csv_round_trip_preserves_values(spark, outputs, columns):
    df = table(
        spark,
        "a string, b string",
        [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS],
    ).select(*columns)
    outputs.replace_csv("texts", df)
    assert rows(outputs.read("texts")) == rows(df)


def test_each_csv_file_has_header_and_respects_row_limit(spark, outputs):
    outputs.replace_csv("numbers", spark.range(0, 7, 1, 1), rows_per_file=3)
    files = [
        path.read_text().split()
        for path in sorted(Path(outputs.path("numbers")).glob("*.csv"))
    ]
    assert files == [["id", "0", "1", "2"], ["id", "3", "4", "5"], ["id", "6"]]


def test_export_partitions_by_exact_asset_type(spark, outputs):
    asset_types = ["CAR", "car", "CAR ", "A/B", "A%B", "007", "unassigned", "Ü" * 400]
    export = AssetTypeExport(outputs)
    export.replace(make_agreements_with_asset_types(spark, *asset_types, None, ""))
    folders = {
        path.name.lower()
        for path in Path(outputs.path(export.name)).iterdir()
        if path.is_dir()
    }
    assert len(folders) == len(asset_types) + 1
    assert sorted(values(export.read(), "asset_type")) == sorted(asset_types)
    assert values(export.read("car"), "asset_type") == ["car"]
    assert rows(export.kept_aside(), "asset_type") == [("",), (None,)]


def test_export_removes_stale_partitions(spark, outputs):
    export = AssetTypeExport(outputs)
    export.replace(make_agreements_with_asset_types(spark, "CAR", "FLEET"))
    export.replace(make_agreements_with_asset_types(spark, "CAR"), as_csv=True)
    (file,) = Path(outputs.path(export.name)).glob("*/part-*")
    assert [
        record["asset_type"] for record in csv.DictReader(file.read_text().splitlines())
    ] == ["CAR"]


def test_intermediate_tables_are_materialised_in_shared_folder(spark):
    df, even_count = workspace.materialise_and_count(spark.range(5), col("id") % 2 == 0)
    assert (df.count(), even_count) == (5, 3)
    assert all(
        workspace.shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
