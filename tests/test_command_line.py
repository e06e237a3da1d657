"""Tests for the CLI and the README's plan listing and examples."""

import re
import shutil
from pathlib import Path

import pytest

from tenorbook.__main__ import main
from tenorbook.jobs.change_merge import AgreementTable, RiskScoreTable
from tenorbook.jobs.payment_merge import PaymentTable
from tenorbook.plans.catalogue import (
    discover_plans,
    get_plan_parameters,
    parse_parameters,
    load_reference_sql,
)
from tenorbook.sources.book import Book
from tenorbook.sources.export_files import HEADER
from tenorbook.streaming.agreements import ExportCleaner
from tests.helpers import assert_matches_sql, rows, values, read_text_parts

README = (Path(__file__).parents[1] / "README.md").read_text("utf-8")


@pytest.fixture
def incoming(tmp_path) -> str:
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "export.csv").write_text(
        f"{HEADER}\nA1,C1,CAR,2024-02-01,2027-02-01,80,EUR,active\n"
    )
    return str(tmp_path / "incoming")


def test_list_prints_all_plans_and_matches_readme(capsys):
    main(["list"])
    listed_plans = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_plans] == list(discover_plans())
    assert [
        name
        for name, summary in listed_plans
        if f"| `{name}` | {summary} |" not in README
    ] == []


def test_describe_includes_runnable_sql(capsys):
    main(["describe", "arrears_ageing"])
    description = capsys.readouterr().out
    assert (
        "oldest instalments" in description
        and "SELECT" in description
        and "${" not in description
    )


def test_run_applies_parameter_and_writes_result(odd_book, outputs):
    plan_name = "monthly_exposure_history"
    main(
        [
            "run",
            plan_name,
            "--data",
            odd_book,
            "--set",
            "as_of=2023-03-31",
            "--output",
            outputs.location,
        ]
    )
    assert max(values(outputs.read(plan_name), "month_end")).isoformat() == "2023-03-31"
    with pytest.raises(SystemExit, match="no parameter 'as_of'"):
        main(["run", "risk_scores", "--data", odd_book, "--set", "as_of=2023-03-31"])


def test_all_plan_parameters_can_be_set():
    for plan in discover_plans().values():
        for key, parameter in get_plan_parameters(plan).items():
            value = "text" if parameter.default is None else parameter.default
            text = ",".join(value) if isinstance(value, tuple) else value
            assert parse_parameters(plan, [f"{key}={text}"])[key] in (
                value,
                str(text).split(","),
            )


def test_plan_writes_files_to_configured_location(odd_book, outputs):
    main(
        [
            "run",
            "customer_statements",
            "--data",
            odd_book,
            "--set=year=2023",
            f"--set=location={outputs.location}",
        ]
    )
    assert read_text_parts(outputs.path("statements")).startswith("Statement 2023")


def test_batches_are_merged_into_stored_tables(spark, odd_book, outputs):
    book = Book(spark, odd_book)
    common_args = ["--data", odd_book, "--batch", "all", "--output", outputs.location]
    main(["merge-changes", "--source", book.path("agreement_changes"), *common_args])
    main(["merge-payments", "--source", book.path("payment_feed"), *common_args])
    assert_matches_sql(
        AgreementTable(outputs).read(),
        odd_book,
        load_reference_sql("upsert_agreement_changes"),
    )
    assert_matches_sql(
        RiskScoreTable(outputs).read(),
        odd_book,
        load_reference_sql("stream_risk_scores"),
    )
    assert_matches_sql(
        PaymentTable(outputs).monthly_totals(),
        odd_book,
        load_reference_sql("merge_payment_feed"),
    )


def test_stream_resumes_from_checkpoint(incoming, outputs):
    for _ in range(2):
        main(
            [
                "stream",
                "clean-exports",
                "--source",
                incoming,
                "--output",
                outputs.location,
            ]
        )
    assert values(ExportCleaner(outputs).result(), "agreement_id") == ["A1"]


@pytest.mark.parametrize(
    ("job", "missing"), [("closure-alerts", "--source"), ("dormancy", "--data")]
)
def test_stream_reports_missing_input(tmp_path, job, missing):
    with pytest.raises(SystemExit, match=missing):
        main(["stream", job, "--source", str(tmp_path), "--output", str(tmp_path)])


def test_report_renders_risk_scores_from_load(incoming, outputs, tmp_path):
    main(["load", "--source", incoming, "--output", outputs.location])
    assert rows(outputs.read("risk_scores")) == [("C1", 80, 1, 80)]
    template = tmp_path / "page.html"
    template.write_text(
        "{{ title }}{% for row in rows %}\n{{ row.customer_id }}{% endfor %}\nend"
    )
    main(
        [
            "report",
            "--table",
            outputs.path("risk_scores"),
            "--output",
            outputs.location,
            "--template",
            str(template),
        ]
    )
    assert read_text_parts(outputs.path("report_html")) == "Report\nC1\nend\n"


def test_readme_examples_run(incoming, odd_book, tmp_path):
    shutil.copytree(odd_book, tmp_path / "book")
    examples = "".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    namespace = {}
    exec(examples.replace("/data/", f"{tmp_path}/"), namespace)
    assert values(namespace["outputs"].read("priced_agreements"), "annual_cost") == [
        912
    ]
    assert not namespace["job"].result().isEmpty()
