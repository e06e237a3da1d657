"""Tests for the month-end close and credit loss provision, with hand-calculated expected results."""

import datetime as dt
from unittest import mock

import pytest

from tenorbook.jobs import month_end
from tenorbook.operators.balances import AccountingPeriod, month_end_balances
from tenorbook.operators.provision import credit_loss_provision
from tests.helpers import assert_same_rows, book_table, rows

FEBRUARY = dt.date(2024, 2, 29)
MARCH = dt.date(2024, 3, 31)
APRIL = dt.date(2024, 4, 30)
SPRING_PERIOD = AccountingPeriod(dt.date(2024, 2, 10), dt.date(2024, 4, 1))
YEAR_END = dt.date(2025, 12, 31)


def make_payments_df(spark, *payments):
    columns = ("agreement_id", "payment_date", "amount_paid")
    return book_table(
        spark, "payments", *[dict(zip(columns, payment)) for payment in payments]
    )


@pytest.fixture(scope="module")
def ledger(spark):
    agreements_df = book_table(
        spark,
        "agreements",
        {"start_date": "2023-12-31", "end_date": "2024-04-29"},
        {"start_date": "2024-02-15", "currency": "eur", "status": "closed"},
        {"start_date": "2024-06-01", "currency": None},
        {"monthly_payment": "0", "currency": "GBP"},
    )
    payments_df = make_payments_df(
        spark,
        ("A1", "2024-03-31", "150"),
        ("A1", "2024-03-31", "150"),
        ("A1", "2024-04-30", "-20"),
        ("A1", "2024-05-01", "20"),
        ("A1", None, "7"),
        ("A1", "2024-02-02", None),
        ("A2", "2019-01-01", "130"),
        ("A4", "2024-03-01", "9"),
        ("unknown", "2024-03-01", "9"),
    )
    return agreements_df, payments_df


def test_balances_roll_forward_each_month(ledger, outputs):
    month_end.close_months(
        *ledger, AccountingPeriod(dt.date(2023, 1, 1), YEAR_END), outputs
    )
    assert rows(month_end.close_months(*ledger, SPRING_PERIOD, outputs)) == [
        (FEBRUARY, "EUR", -30, 100, 0, 70, 200, 1, 130),
        (FEBRUARY, None, 0, 0, 0, 0, 0, 0, 0),
        (MARCH, "EUR", 70, 200, 300, -30, 0, 0, 30),
        (MARCH, None, 0, 0, 0, 0, 0, 0, 0),
        (APRIL, "EUR", -30, 100, -20, 90, 90, 2, 0),
        (APRIL, None, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(
        outputs.read(month_end.BALANCES), "agreement_id", "month_end", "balance"
    ) == [
        ("A1", FEBRUARY, 200),
        ("A1", APRIL, 20),
        ("A2", FEBRUARY, -130),
        ("A2", MARCH, -30),
        ("A2", APRIL, 70),
    ]


def test_reconciliation_failure_raises_and_leaves_no_monthly_totals(ledger, outputs):
    def compute_incomplete_balances(receipts):
        return month_end_balances(receipts).filter("agreement_id != 'A1'")

    month_end.close_months(*ledger, SPRING_PERIOD, outputs)
    with mock.patch.object(
        month_end, "month_end_balances", compute_incomplete_balances
    ):
        with pytest.raises(
            month_end.ReconciliationError,
            match=r"2 monthly .*'EUR' on 2024-02-29.*70.00.*-130.00",
        ):
            month_end.close_months(*ledger, SPRING_PERIOD, outputs)
    assert not outputs.has(month_end.MONTHLY_TOTALS)


def test_accounting_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the month"):
        AccountingPeriod(MARCH, FEBRUARY)


def test_default_rates_use_asset_type_with_portfolio_fallback(spark, as_if_large):
    old_terms = {"start_date": "2024-12-31", "end_date": "2026-12-31"}
    new_terms = {"end_date": "2026-06-30"}
    agreements_df = book_table(
        spark,
        "agreements",
        {**old_terms, "agreement_id": "never pays"},
        {**old_terms, "agreement_id": "keeps up", "currency": "gbp"},
        {**old_terms, "agreement_id": "paid off", "asset_type": None},
        {**old_terms, "agreement_id": "overpaid", "asset_type": None},
        {
            **new_terms,
            "agreement_id": "untyped",
            "start_date": "2025-12-31",
            "asset_type": None,
        },
        {
            **new_terms,
            "agreement_id": "new type",
            "start_date": "2025-12-31",
            "asset_type": "BOAT",
        },
        {**new_terms, "agreement_id": "90 days", "start_date": "2025-09-02"},
        {
            **new_terms,
            "agreement_id": "91 days",
            "start_date": "2025-09-01",
            "status": "closed",
        },
        {**new_terms, "agreement_id": "not begun", "start_date": "2026-01-01"},
    )
    payments_df = make_payments_df(
        spark,
        ("keeps up", "2025-12-31", "1200"),
        ("never pays", "2026-01-01", "2400"),
        ("paid off", "2025-01-01", "2400"),
        ("overpaid", "2025-01-01", "9999999999"),
        ("untyped", "2025-12-31", "-50"),
    )
    expected = [
        ("never pays", "EUR", "over_90", 2400, 1.0, 1200.0),
        ("keeps up", "GBP", "current", 1200, 0.5, 300.0),
        ("untyped", "EUR", "current", 650, 0.0, 0.0),
        ("new type", "EUR", "current", 600, 0.25, 75.0),
        ("90 days", "EUR", "61-90", 900, None, None),
        ("91 days", "EUR", "over_90", 900, 1.0, 450.0),
    ]
    assert_same_rows(
        rows(credit_loss_provision(agreements_df, payments_df, YEAR_END, 0.5)), expected
    )


def test_loss_given_default_must_be_between_zero_and_one(ledger):
    with pytest.raises(ValueError, match="between 0 and 1"):
        credit_loss_provision(*ledger, YEAR_END, 45)
