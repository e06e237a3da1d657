"""Boundary tests for payment, instalment and dormancy rules, with hand-calculated expected values."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tenorbook.operators import dormancy, lateness, payment_states, payments, schedule
from tests.helpers import assert_same_rows, book_table, rows, values

YEAR_END = dt.date(2025, 12, 31)


def make_agreements_df(spark, *overrides):
    return book_table(spark, "agreements", *overrides)


def make_payments_df(spark, *overrides):
    return book_table(spark, "payments", *overrides)


def test_late_rate_requires_over_100_payments_and_treats_null_as_on_time(spark):
    agreements = make_agreements_df(
        spark, {"asset_type": None}, {"asset_type": "FLEET"}
    )
    payments_df = make_payments_df(
        spark,
        {"is_late": True},
        {"is_late": None},
        *[{}] * 99,
        *[{"agreement_id": "A2"}] * 100,
    )
    assert rows(lateness.late_payment_rate(payments_df, agreements)) == [
        (None, Decimal("0.99"))
    ]


@pytest.mark.parametrize(
    ("payment", "is_dormant"),
    [
        ({"payment_date": "2025-10-02"}, False),
        ({"payment_date": "2025-10-01"}, True),
        ({"payment_date": None}, True),
        ({"payment_date": "2026-02-01"}, False),
        ({"payment_date": "2025-12-30", "agreement_id": "A2"}, False),
        ({"payment_date": "2025-12-30", "agreement_id": "stray"}, True),
    ],
)
def test_dormancy_starts_after_ninety_days_without_a_payment_on_any_agreement(
    spark, payment, is_dormant
):
    customers = book_table(spark, "customers", {}, {"customer_id": "C2"})
    agreements = make_agreements_df(
        spark, {}, {"status": "closed"}, {"customer_id": "C2", "status": "ACTIVE"}
    )
    dormant = dormancy.dormant_customers(
        customers, agreements, make_payments_df(spark, payment), YEAR_END
    )
    assert values(dormant, "customer_id") == ["C1"] * is_dormant


def test_dormancy_as_of_date_defaults_to_today(spark):
    customers = book_table(spark, "customers", {}, {"customer_id": "C2"})
    agreements = make_agreements_df(spark, {}, {"customer_id": "C2"})
    recent_date, old_date = (dt.date.today() - dt.timedelta(days) for days in (85, 95))
    payments_df = make_payments_df(
        spark,
        {"payment_date": recent_date},
        {"agreement_id": "A2", "payment_date": old_date},
    )
    assert values(
        dormancy.dormant_customers(customers, agreements, payments_df), "customer_id"
    ) == ["C2"]


def test_frequently_paid_agreements_require_six_payments_and_a_start_within_the_year(
    spark,
):
    agreements = make_agreements_df(
        spark,
        {"status": "ACTIVE", "start_date": "2023-12-31"},
        {"status": "ACTIVE", "start_date": "2024-01-01"},
        {"status": "Active", "start_date": "2023-01-01"},
        {"status": "ACTIVE"},
    )
    payments_df = make_payments_df(
        spark,
        *[
            {"agreement_id": agreement_id}
            for agreement_id in ["A1", "A2", "A3"] * 6 + ["A4"] * 5
        ],
    )
    assert rows(
        payments.frequently_paid_agreements(agreements, payments_df),
        "agreement_id",
        "payment_count",
    ) == [("A1", 6)]
    case_insensitive_df = payments.frequently_paid_agreements(
        agreements, payments_df, any_case=True
    )
    assert rows(case_insensitive_df, "agreement_id", "status") == [
        ("A1", "ACTIVE"),
        ("A3", "Active"),
    ]


def test_exactly_ten_times_the_median_is_not_an_outlier(spark):
    amounts = ["9.99", "10", "100", "500", "1000", "1000.01", "-5000"]
    outliers = payments.payment_outliers(
        make_payments_df(spark, *[{"amount_paid": amount} for amount in amounts])
    )
    assert rows(outliers, "payment_id", "median_amount", "direction") == [
        (1, 100, "low"),
        (6, 100, "high"),
    ]


def test_refunds_are_matched_in_lifo_order(spark, as_if_large):
    rng = random.Random(6)
    amounts = rng.choices([100, -100, 100, -100, 7, -7, 0, None], k=600)
    days = [dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(200)) for _ in amounts]
    stacks, expected = defaultdict(list), {}
    transactions = [
        (day, amount < 0, payment_id, amount)
        for payment_id, (day, amount) in enumerate(zip(days, amounts), 1)
        if amount
    ]
    for _, is_refund, payment_id, amount in sorted(transactions):
        if is_refund:
            expected[payment_id] = stacks[-amount].pop() if stacks[-amount] else None
        else:
            stacks[amount].append(payment_id)
    payments_df = make_payments_df(
        spark,
        *[
            {"payment_date": day, "amount_paid": amount}
            for day, amount in zip(days, amounts)
        ],
    )
    assert (
        dict(
            rows(
                payments.refund_matches(payments_df), "refund_id", "refunded_payment_id"
            )
        )
        == expected
    )
    assert None in expected.values()


def test_instalment_due_day_is_restored_after_a_short_month(spark):
    agreements = make_agreements_df(
        spark, {"start_date": "2024-01-31", "end_date": "2024-04-29"}
    )
    assert rows(
        schedule.instalment_schedule(agreements),
        "instalment_no",
        "due_date",
        "amount_after",
    ) == [
        (1, dt.date(2024, 2, 29), 100),
        (2, dt.date(2024, 3, 31), 0),
    ]


def test_payments_are_allocated_across_instalments_and_overpayments_are_retained(spark):
    agreements = make_agreements_df(
        spark, {"start_date": "2025-01-01", "end_date": "2025-03-01"}
    )
    payments_df = make_payments_df(
        spark, *[{"amount_paid": amount} for amount in ("60", "-60", "150.50", "7")]
    )
    allocation = schedule.payment_allocation(agreements, payments_df)
    assert rows(
        allocation, "payment_id", "instalment_no", "allocated", "days_after_due"
    ) == [
        (1, 1, 60, 28),
        (3, 0, Decimal("10.50"), None),
        (3, 1, 40, 28),
        (3, 2, 100, 0),
        (4, 0, 7, None),
    ]


@pytest.mark.parametrize(
    ("amount", "ageing"),
    [
        ("400", (0, 0, "current")),
        ("300", (100, 30, "1-30")),
        ("299", (101, 60, "31-60")),
        ("-5", (405, 121, "over_90")),
    ],
)
def test_arrears_age_from_the_oldest_outstanding_instalment(spark, amount, ageing):
    agreements = make_agreements_df(spark, {"start_date": "2025-08-01"})
    arrears = schedule.arrears_ageing(
        agreements, make_payments_df(spark, {"amount_paid": amount}), YEAR_END
    )
    assert rows(arrears, "arrears", "days_past_due", "age_band") == [ageing]


def test_roll_rates_count_each_transition_once_over_many_years(spark):
    agreements = make_agreements_df(
        spark, {"start_date": "2009-12-15", "end_date": "2030-01-01"}
    )
    january_payments = make_payments_df(
        spark,
        *[
            {"payment_date": f"{year}-01-20", "is_late": True}
            for year in range(2010, 2026)
        ],
    )
    transitions = payment_states.roll_rates(
        agreements, january_payments, dt.date(2010, 1, 1), YEAR_END
    )
    assert_same_rows(
        rows(transitions, "from_state", "to_state", "move_count", "share"),
        [
            ("late", "unpaid", 16, 1.0),
            ("unpaid", "late", 15, 15 / 175),
            ("unpaid", "unpaid", 160, 160 / 175),
        ],
    )
