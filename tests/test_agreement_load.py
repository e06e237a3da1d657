"""End-to-end tests for the CSV agreement load, including reruns and resuming. The export data is synthetic."""

import logging
from pathlib import Path

import pytest

from tenorbook.jobs import agreement_load
from tenorbook.jobs.agreement_load import (
    AgreementLoad,
    StageOrderError,
    run_agreement_load,
)
from tenorbook.session import temporary_settings
from tenorbook.sources.databases import LOCATION_SETTING
from tenorbook.sources.export_files import HEADER
from tests.helpers import book_table, rows, read_text_parts

EXPORT_CSV = f"""\
{HEADER}
A1,C7,VAN,2024-02-01,2027-02-01,310.25,eur,Active
A2,C7,BOAT,someday,2027-02-01,100,EUR,active
A3,NA,,2024-02-01,2023-02-01,-8,GBP,active

A4,"C8,VAN
A5,C1000,VAN,2024-02-01,2027-02-01,75,EUR,closed
"""
EXPECTED_SUMMARY = """\
=== Pipeline Run Summary ===
Total records processed: 4

Error flag counts:
  has_date_error: 1
  has_date_logic_error: 1
  has_payment_error: 1

Risk-score aggregates:
customer_id total_exposure agreement_count avg_exposure
      C1000           0.00               0         0.00
         C7         410.25               2       205.12
    UNKNOWN          -8.00               1        -8.00
"""


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "export.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "incoming")


def test_load_writes_all_outputs_and_is_idempotent(spark, source, outputs, caplog):
    caplog.set_level(logging.INFO, "tenorbook")
    for _ in range(2):
        load = run_agreement_load(spark, source, outputs.location)
        assert read_text_parts(outputs.path(agreement_load.SUMMARY)) == EXPECTED_SUMMARY
        assert rows(outputs.read(agreement_load.QUARANTINE)) == [
            ("export.csv", 'A4,"C8,VAN')
        ]
        assert rows(
            load.customer_totals(),
            "customer_id",
            "record_count",
            "flagged_count",
            "exported_count",
        ) == [
            ("C1000", 1, 0, 1),
            ("C7", 2, 1, 2),
            ("UNKNOWN", 1, 1, 0),
        ]
    assert {
        "seed: loaded 4 rows and quarantined 1 lines.",
        "score: scored 3 customers.",
    } <= set(caplog.messages)


@pytest.mark.parametrize(
    ("stage", "needed"),
    [
        ("process", "seed"),
        ("score", "process"),
        ("export", "process"),
        ("summarise", "process"),
    ],
)
def test_stage_order_error_names_prerequisite_stage(spark, outputs, stage, needed):
    with pytest.raises(StageOrderError, match=rf"run {needed}\(\) first"):
        getattr(AgreementLoad(spark, outputs.location), stage)()


def test_interrupted_load_ignores_stale_outputs_and_resume_replaces_them(
    spark, source, outputs
):
    run_agreement_load(spark, source, outputs.location)
    interrupted_load = AgreementLoad(spark, outputs.location)
    interrupted_load.seed(book_table(spark, "raw_agreements", {}))
    interrupted_load.process()
    with pytest.raises(StageOrderError, match=r"run score\(\) first"):
        interrupted_load.summarise()

    resumed_load = AgreementLoad(spark, outputs.location)
    resumed_load.resume()
    assert rows(resumed_load.control_totals()) == [
        ("export", "CAR", 1, 100),
        ("processed", "CAR", 1, 100),
        ("scores", None, 1, 100),
        ("summary", None, 1, None),
    ]
    assert not list(Path(outputs.location).rglob("*VAN*"))


def test_load_rejects_overlapping_input_and_output(spark, source, outputs):
    with pytest.raises(ValueError, match="would be read as part of"):
        run_agreement_load(spark, source, f"{source}/outputs")
    load = AgreementLoad(spark, outputs.location)
    load.seed(source)
    with pytest.raises(ValueError, match="read from it"):
        load.seed(load.extract())
    assert load.extract().count() == 4


def test_catalog_load_is_idempotent_and_exports_csv(spark, source, outputs):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS loads")
    results = []
    with temporary_settings(spark, {LOCATION_SETTING: "catalog:loads"}):
        for _ in range(2):
            load = run_agreement_load(spark, source, outputs.location, export_csv=True)
            results.append(
                [
                    rows(spark.table("loads.processed_agreements")),
                    rows(load.customer_totals()),
                ]
            )
            assert (
                read_text_parts(outputs.path(agreement_load.SUMMARY))
                == EXPECTED_SUMMARY
            )
    assert results[0] == results[1] and len(results[0][0]) == 4
    assert not Path(outputs.path(agreement_load.PROCESSED)).exists()
    (boat_csv,) = Path(outputs.path(agreement_load.EXPORT)).glob("*=BOAT/*.csv")
    assert boat_csv.read_text().startswith(HEADER)
