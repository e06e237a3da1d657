"""Test the integrity audit on a ledger that is too large to broadcast. All test data is synthetic."""

from unittest import mock

import pytest

from tenorbook.operators import reconciliation
from tenorbook.operators.skew import ROWS_PER_TASK_SETTING
from tenorbook.sources import pruning
from tenorbook.sources.workspace import materialise
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    book_table,
    rows,
    new_session_with_settings,
    count_shuffled_rows,
)


def run_ledger_audit(spark, agreements, payments):
    tables = {"customers": [{}], "agreements": agreements, "payments": payments}
    return reconciliation.ledger_integrity_audit(
        *[book_table(spark, name, *data) for name, data in tables.items()]
    )


def test_full_rows_of_valid_payments_are_not_shuffled_when_agreement_has_invalid_payment(
    spark, as_if_large
):
    violations = run_ledger_audit(
        spark, [{}], [{"payment_date": "2026-01-16"}, *[{}] * 300]
    )
    assert count_shuffled_rows(violations, carrying="payment_id") == 1
    assert rows(violations) == [("after_end", "A1", 1, 100)]


@pytest.mark.parametrize("size", [100, 400])
def test_payment_prefilter_avoids_sort_and_scales_partitions_with_ledger_size(
    spark, size
):
    session = new_session_with_settings(
        spark, {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: "20"}
    )
    steps = []

    def materialise_spy(df):
        steps.append(
            (
                df.rdd.getNumPartitions(),
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return materialise(df)

    original_settings = session.conf.getAll
    with mock.patch.object(reconciliation, "materialise", materialise_spy):
        assert rows(run_ledger_audit(session, [{}] * size, [{}] * 100)) == []
    num_partitions, plan = steps[0]
    assert num_partitions == size / 20
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
    assert session.conf.getAll == original_settings


@pytest.mark.parametrize("bitmap_words", [pruning.MAX_WORDS, 1])
def test_handles_nulls_and_duplicate_ids_regardless_of_bitmap_false_positives(
    spark, as_if_large, bitmap_words
):
    reversed_term = {
        "agreement_id": "A2",
        "start_date": "2026-01-01",
        "end_date": "2024-01-01",
    }
    agreements = [
        {},
        reversed_term,
        reversed_term,
        {"start_date": None, "end_date": None},
        {"agreement_id": None},
    ]
    payments = [
        {"agreement_id": "A2"},
        {"agreement_id": None, "payment_date": None},
        {"agreement_id": None},
        *[
            {
                "payment_id": 4,
                "agreement_id": "A9",
                "payment_date": None,
                "amount_paid": None,
            }
        ]
        * 2,
        {"agreement_id": "A2", "payment_date": None},
        {"agreement_id": "A4"},
        *[
            {"payment_date": f"2024-{month:02}-{day}"}
            for month in range(1, 13)
            for day in range(10, 29)
        ],
    ]
    expected = [
        *[
            ("before_start", "A2", 1, 100),
            ("after_end", "A2", 1, 100),
            ("unknown_agreement", "A9", 4, None),
        ]
        * 2,
        ("no_agreement", None, 2, 100),
        ("no_agreement", None, 3, 100),
    ]
    with mock.patch.object(pruning, "MAX_WORDS", bitmap_words):
        assert_same_rows(rows(run_ledger_audit(spark, agreements, payments)), expected)


def test_handles_empty_ledger_or_payments(spark, as_if_large):
    assert rows(run_ledger_audit(spark, [], [{}])) == [
        ("unknown_agreement", "A1", 1, 100)
    ]
    assert rows(run_ledger_audit(spark, [{}], [])) == []
