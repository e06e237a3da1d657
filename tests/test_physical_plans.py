"""Test physical plans for shuffle counts, column pruning, predicate pushdown and absence of Python UDFs."""

import re

import pytest

from tenorbook.plans.catalogue import discover_plans
from tests.helpers import LARGE_DATA_SETTINGS, new_session_with_settings

# Maximum number of shuffles allowed per plan when no table is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "clean_agreements": 0,
    "free_form_date_parsing": 0,
    "annual_cost": 0,
    "generate_agreements": 0,
    "customer_balances": 0,
    "customer_lookup": 0,
    "risk_scores": 1,
    "cleaning_impact": 1,
    "export_file_audit": 1,
    "legacy_score_reconciliation": 1,
    "arrears_ageing": 2,
    "export_ledger_reconciliation": 2,
    "frequently_paid_agreements": 2,
    "peak_customer_exposure": 2,
    "corporate_exposure": 3,
    "exposure_concentration": 3,
    "late_payment_rate": 3,
    "payment_allocation": 3,
    "payment_running_totals": 3,
    "dormant_customers": 4,
    "roll_rates": 4,
}


@pytest.fixture
def explain(spark, sample_book, capsys):
    def get_physical_plan(name: str) -> str:
        discover_plans()[name](
            new_session_with_settings(spark, LARGE_DATA_SETTINGS), sample_book
        ).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_avoids_unscalable_operators_and_python_udfs(
    explain, name
):
    plan = explain(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLE_COUNTS[name]
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas",
        plan,
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("customer_lookup", ["EqualTo(customer_id,CU-000000001)"]),
        (
            "corporate_exposure",
            [
                "EqualTo(segment,CORPORATE)",
                "EqualTo(status,active)",
                "EqualTo(currency,EUR)",
            ],
        ),
        (
            "frequently_paid_agreements",
            ["EqualTo(status,ACTIVE)", "GreaterThanOrEqual(start_date,2023-01-01)"],
        ),
    ],
)
def test_filters_are_pushed_down(explain, name, pushed):
    filters = " ".join(re.findall(r"PushedFilters: .*", explain(name)))
    assert [condition for condition in pushed if condition not in filters] == []


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("risk_scores", {"customer_id", "monthly_payment", "status"}),
        ("late_payment_rate", {"agreement_id", "is_late", "asset_type"}),
        (
            "dormant_customers",
            {"customer_id", "segment", "agreement_id", "status", "payment_date"},
        ),
    ],
)
def test_unused_columns_are_pruned(explain, name, columns):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", explain(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns
