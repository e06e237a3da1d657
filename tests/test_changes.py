"""Tests for history and point-in-time queries on the change log, with hand-calculated expected results."""

import datetime as dt
from collections import Counter

import pytest

from tenorbook.operators import changes, snapshots
from tenorbook.plans.updates import exposure_bridge, ledger_as_of, restated_risk_scores
from tests.helpers import book_table, rows


def make_changes_df(spark, *overrides):
    return book_table(spark, "agreement_changes", *overrides)


def july_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2025, 7, day)


def test_version_is_valid_until_terms_change_or_agreement_is_deleted(spark):
    history_df = changes.build_agreement_history(
        make_changes_df(
            spark,
            {"changed_at": july_timestamp(1)},
            {"changed_at": july_timestamp(2), "status": "ACTIVE", "asset_type": "VAN"},
            {"changed_at": july_timestamp(3), "monthly_payment": "5"},
            {"changed_at": july_timestamp(3), "is_deleted": True},
            {"changed_at": july_timestamp(9)},
        )
    )
    assert rows(history_df, "version_no", "valid_from", "valid_to") == [
        (1, july_timestamp(1), july_timestamp(3)),
        (2, july_timestamp(9), None),
    ]


def test_as_of_join_includes_changes_at_payment_timestamp(spark):
    feed_df = book_table(
        spark,
        "payment_feed",
        *[{"paid_at": july_timestamp(day)} for day in (1, 2, 3)],
        {"agreement_id": "stray"}
    )
    changes_df = make_changes_df(
        spark,
        {"changed_at": july_timestamp(2), "monthly_payment": "120"},
        {"changed_at": july_timestamp(3), "is_deleted": True},
    )
    terms_df = changes.join_payment_terms_as_of(
        feed_df, changes_df, book_table(spark, "agreements", {})
    )
    assert rows(terms_df, "payment_id", "terms_source", "shortfall") == [
        (1, "ledger", 0),
        (2, "change", 20),
        (3, "deleted", None),
        (4, "unknown", None),
    ]


def test_late_arriving_change_restates_old_and_new_customer_scores(spark):
    ledger_df = book_table(spark, "agreements", {}, {})
    changes_df = make_changes_df(
        spark,
        {
            "customer_id": "C2",
            "changed_at": "2025-07-01 23:59",
            "received_at": july_timestamp(5),
        },
    )

    def query_as_of(snapshot_fn, day):
        return snapshot_fn(ledger_df, changes_df, day, ledger_day=dt.date(2025, 6, 30))

    assert rows(
        query_as_of(snapshots.ledger_as_of, dt.date(2025, 6, 30)), "customer_id"
    ) == [("C1",), ("C1",)]
    assert rows(
        query_as_of(snapshots.ledger_as_of, dt.date(2025, 7, 1)), "customer_id"
    ) == [("C1",), ("C2",)]
    assert rows(query_as_of(snapshots.restated_risk_scores, dt.date(2025, 7, 4))) == [
        ("C1", 200, 100, -100),
        ("C2", 0, 100, 100),
    ]
    assert rows(query_as_of(snapshots.restated_risk_scores, dt.date(2025, 7, 5))) == []


def test_exposure_bridge_reconciles_opening_and_closing_totals(spark, odd_book):
    residuals = Counter()
    for currency, movement, agreement_count, exposure in rows(
        exposure_bridge(spark, odd_book)
    ):
        sign = -1 if movement == "closing" else 1
        residuals.update(
            {
                (currency, "agreements"): sign * agreement_count,
                (currency, "exposure"): sign * exposure,
            }
        )
    assert set(residuals.values()) == {0}


@pytest.mark.parametrize("plan", [ledger_as_of, restated_risk_scores, exposure_bridge])
@pytest.mark.parametrize("day", [dt.date(2022, 6, 30), dt.date(2025, 6, 29)])
def test_rejects_dates_before_change_log_start(spark, odd_book, plan, day):
    with pytest.raises(ValueError, match="cannot take it back"):
        plan(spark, odd_book, day)
