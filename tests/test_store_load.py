"""Tests for the agreement load and its CSV export with folder and catalog stores. The input data is synthetic."""

import csv
import datetime as dt
from pathlib import Path

import pytest

from tenorbook.jobs.agreement_load import EXPORT, SCORES, AgreementLoad
from tenorbook.sources.databases import CatalogNamespace, Store
from tenorbook.sources.export_files import HEADER
from tenorbook.sources.outputs import OutputFolder
from tests.helpers import book_table, rows

EXPORT_CSV = f"""\
{HEADER}
A1," C,""1"" ",Vélo/2,2024-02-01 10:15:00.000250,2027-02-01,310,€,Active
A2,NA,VAN,0001-01-01,,5,,active
A2,NA,VAN,0001-01-01,,5,,active
A3,,,2024-02-01,2027-02-01,80,EUR,active
"""


@pytest.fixture(params=["folder", "catalog"])
def store(request, spark, tmp_path) -> Store:
    if request.param == "folder":
        return OutputFolder(spark, str(tmp_path / "store"))
    spark.sql("CREATE NAMESPACE sheet_load")
    return CatalogNamespace(spark, "sheet_load")


def test_values_round_trip_through_store_and_csv_without_affecting_other_tables(
    spark, store, outputs, tmp_path
):
    (tmp_path / "export.csv").write_text(EXPORT_CSV, "utf-8")
    store.replace("bystander", spark.range(2))
    load = AgreementLoad(spark, outputs.location, export_csv=True, store=store)
    load.run(book_table(spark, "raw_agreements", {"asset_type": "BOAT"}))
    load.run(str(tmp_path / "export.csv"))

    start = dt.datetime(2024, 2, 1, 10, 15, 0, 250)
    end = dt.datetime(2027, 2, 1)
    assert rows(load.exported_with_exposure()) == [
        (
            "A1",
            ' C,"1" ',
            "Vélo/2",
            start,
            end,
            310,
            "€",
            "active",
            False,
            False,
            False,
            310,
        ),
        *[
            (
                "A2",
                "UNKNOWN",
                "VAN",
                dt.datetime.min,
                None,
                5,
                None,
                "active",
                True,
                False,
                False,
                90,
            )
        ]
        * 2,
    ]
    assert rows(store.read(SCORES), "total_exposure") == [(310,), (90,)]
    assert rows(store.read("bystander")) == [(0,), (1,)]
    csv_paths = Path(outputs.path(EXPORT)).glob("*/*.csv")
    headers = {
        ",".join(next(csv.reader(path.read_text("utf-8").splitlines())))
        for path in csv_paths
    }
    assert headers == {
        f"{HEADER},has_date_error,has_date_logic_error,has_payment_error"
    }
