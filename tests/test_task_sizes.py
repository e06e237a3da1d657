"""Tests that high-cardinality aggregations keep task sizes bounded as data grows and never run in the scan stage."""

from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tenorbook.models import payment_risk
from tenorbook.operators import balances, payments
from tenorbook.operators.skew import ROWS_PER_TASK_SETTING
from tenorbook.plans import BOOK_CLOSE_DATE, LAST_QUARTER_START_DATE
from tenorbook.sources.workspace import materialise
from tests.helpers import book_table, rows, new_session_with_settings

ROWS_PER_TASK = 200


@pytest.fixture(scope="module", params=[400, 1_600])
def size(request) -> int:
    return request.param


@pytest.fixture(scope="module")
def book(spark, size):
    """Return `size` agreements and two identical payments for each, in a session with a low rows-per-task target."""
    session = new_session_with_settings(
        spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}
    )
    ids = [{"agreement_id": f"A{i}"} for i in range(size)]
    return materialise(book_table(session, "agreements", *ids)), materialise(
        book_table(session, "payments", *ids * 2)
    )


def assert_runs_in_small_tasks(df, row_count, capsys) -> None:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().column("task").to_pandas()
    )
    assert len(partition_ids) == row_count
    assert partition_ids.value_counts().max() <= ROWS_PER_TASK
    df.explain()
    scan_stages = [
        plan_fragment.split("Exchange")[-1]
        for plan_fragment in capsys.readouterr().out.split("FileScan")[:-1]
    ]
    assert scan_stages and not any("Aggregate" in stage for stage in scan_stages)


def test_payment_risk_snapshots_are_built_in_small_tasks(book, size, capsys):
    agreements, payments_df = book
    snapshots = payment_risk._build_snapshots(
        payments_df,
        agreements,
        payment_risk.PredictionPeriod(LAST_QUARTER_START_DATE, BOOK_CLOSE_DATE),
        history=0,
    )
    assert_runs_in_small_tasks(snapshots, size, capsys)


def test_duplicate_payments_are_grouped_in_small_tasks(book, size, capsys):
    _, payments_df = book
    with mock.patch.object(
        payments, "materialise", wraps=materialise
    ) as materialise_spy:
        duplicates = rows(
            payments.duplicate_payments(payments_df),
            "payment_id",
            "original_payment_id",
            "group_size",
        )
    assert sorted(duplicates) == [
        (size + original_id, original_id, 2) for original_id in range(1, size + 1)
    ]
    assert_runs_in_small_tasks(materialise_spy.call_args.args[0], size, capsys)


def test_heavily_duplicated_payment_reports_full_group_size(spark, as_if_large):
    payments_df = book_table(
        spark, "payments", *[{}] * 300, *[{"amount_paid": 7}] * 2, {"amount_paid": 8}
    )
    duplicates = rows(
        payments.duplicate_payments(payments_df),
        "payment_id",
        "original_payment_id",
        "group_size",
    )
    assert sorted(duplicates) == [
        *[(duplicate_id, 1, 300) for duplicate_id in range(2, 301)],
        (302, 301, 2),
    ]


def test_monthly_receipts_are_summed_in_small_tasks(book, size, capsys):
    receipts = balances.aggregate_monthly_receipts(
        *book, balances.AccountingPeriod(LAST_QUARTER_START_DATE, BOOK_CLOSE_DATE)
    )
    assert rows(receipts, "collected", "paid") == [(200, 200)] * size
    assert_runs_in_small_tasks(receipts, size, capsys)
