"""Test exposure, pricing and balances against hand-calculated results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tenorbook.operators import currency, customers, exposure, pricing
from tests.helpers import book_table, rows, table, values


def make_agreements_df(spark, *overrides):
    return book_table(spark, "agreements", *overrides)


def test_risk_scores_match_active_status_case_insensitively_across_currencies(spark):
    agreements = make_agreements_df(
        spark,
        {"monthly_payment": "130"},
        {"monthly_payment": "-40", "currency": "USD", "status": "ACTIVE"},
        {"monthly_payment": None},
        {"status": "active "},
        {"customer_id": "C2", "status": "closed"},
        {"customer_id": None},
    )
    assert rows(exposure.risk_scores(agreements)) == [
        ("C1", 90, 2, 45),
        ("C2", 0, 0, 0),
        (None, 0, 0, 0),
    ]


def test_risk_scores_skip_nan(spark):
    payments = [("C1", "active", 1.5), ("C1", "active", float("nan"))]
    agreements = table(
        spark, "customer_id string, status string, monthly_payment double", payments
    )
    assert rows(exposure.risk_scores(agreements)) == [("C1", 1.5, 1, 1.5)]


def test_corporate_exposure_requires_two_exact_matches_and_sorts_descending(spark):
    pairs = {
        "unpriced": [{"monthly_payment": None}] * 2,
        "small": [{}, {"monthly_payment": None}],
        "large": [{}, {}],
        "mixed": [{}, {"currency": "eur"}],
        "retail": [{}, {}],
    }
    agreements = make_agreements_df(
        spark,
        *[{"customer_id": name, **row} for name, pair in pairs.items() for row in pair]
    )
    segments = [
        {"customer_id": name, "segment": "RETAIL" if name == "retail" else "CORPORATE"}
        for name in pairs
    ]
    result = exposure.compute_segment_exposure(
        book_table(spark, "customers", *segments), agreements
    )
    assert result.collect() == [
        ("large", "DEU", 2, 200),
        ("small", "DEU", 2, 100),
        ("unpriced", "DEU", 2, None),
    ]


def test_peak_exposure_treats_end_date_as_exclusive(spark):
    agreements = make_agreements_df(
        spark,
        {
            "start_date": "2023-01-01",
            "end_date": "2024-01-01",
            "monthly_payment": "100",
        },
        {"start_date": "2024-01-01", "end_date": "2025-01-01", "monthly_payment": "70"},
        {"start_date": "2024-06-01", "end_date": "2024-07-01", "monthly_payment": "30"},
    )
    assert rows(exposure.peak_customer_exposure(agreements)) == [
        ("C1", "EUR", 100, dt.date(2023, 1, 1), 1)
    ]


def test_exposure_history_ends_at_last_complete_month(spark):
    agreements = make_agreements_df(
        spark,
        {"start_date": "2024-01-31"},
        {"start_date": "2024-01-10", "end_date": "2024-02-29"},
    )
    history = exposure.monthly_exposure_history(agreements, as_of=dt.date(2024, 3, 30))
    assert rows(
        history, "month_end", "agreement_count", "new_count", "customer_count"
    ) == [
        (dt.date(2024, 1, 31), 2, 2, 1),
        (dt.date(2024, 2, 29), 1, 0, 1),
    ]


def test_currency_conversion_uses_last_known_rate_and_rounds_once(spark):
    quotes = [("2020-01-01", "0.5"), ("2024-12-31", None), ("2025-01-01", "9")]
    rates = book_table(
        spark,
        "exchange_rates",
        *[
            {"currency": "GBP", "rate_date": day, "eur_per_unit": rate}
            for day, rate in quotes
        ]
    )
    agreements = make_agreements_df(
        spark,
        *[{"currency": "gbp", "monthly_payment": "0.01"}] * 3,
        {},
        {"currency": "CZK"}
    )
    assert rows(currency.exposure_in_eur(agreements, rates, dt.date(2024, 12, 31))) == [
        ("C1", Decimal("100.02"), 4, 1)
    ]


@pytest.mark.parametrize(
    ("agreement", "cost"),
    [
        ({"asset_type": "CAR", "monthly_payment": "33.33"}, Decimal("379.962")),
        ({"asset_type": "FLEET"}, 1080),
        ({"asset_type": "car"}, 1200),
        ({"asset_type": None, "monthly_payment": "-1"}, -12),
        ({"monthly_payment": None}, None),
        ({"monthly_payment": None, "status": "closed"}, 0),
        ({"status": "ACTIVE"}, 0),
        ({"currency": None}, 0),
    ],
)
def test_annual_cost(spark, agreement, cost):
    assert values(
        pricing.with_annual_cost(make_agreements_df(spark, agreement)), "annual_cost"
    ) == [cost]


def test_annual_cost_supports_custom_currency_and_factors_and_float_payments(spark):
    agreements = make_agreements_df(
        spark, {"currency": "SEK", "asset_type": "BOAT"}, {"currency": "SEK"}, {}
    )
    for payment_type in ("decimal(12,2)", "double"):
        typed_df = agreements.withColumn(
            "monthly_payment", col("monthly_payment").cast(payment_type)
        )
        assert values(
            pricing.with_annual_cost(typed_df, "SEK", {"BOAT": 0.625}), "annual_cost"
        ) == [750, 1200, 0]


@pytest.fixture
def accounts(spark):
    records = [
        ("C1", "b", "2"),
        ("C1", None, "n/a"),
        ("C1", "b", "-1e1"),
        ("C1", "b", "2"),
        ("x' OR 'a'='a", "c", "3"),
    ]
    return table(
        spark, "customer_id string, customer_name string, balance string", records
    )


# The IDs resembling SQL wildcards and injection strings are synthetic test data.
@pytest.mark.parametrize(
    ("wanted", "found"),
    [("C1", 4), ("c1", 0), ("C%", 0), (None, 0), ("x' OR 'a'='a", 1)],
)
def test_customer_lookup_matches_exact_id_only(accounts, wanted, found):
    assert values(customers.customer_lookup(accounts, wanted), "id") == [wanted] * found


def test_customer_balances_accepts_numeric_column(spark):
    records = [("C1", "a", 1.25), ("C1", "a", float("nan")), ("C1", "a", None)]
    numeric_df = table(
        spark, "customer_id string, customer_name string, balance double", records
    )
    assert values(customers.customer_balances(numeric_df), "balance") == [1.25, 0, 0]


def test_customer_records_are_sorted_and_pagination_preserves_them(spark, accounts):
    customers_df = book_table(
        spark, "customers", {"customer_id": "C1"}, {"customer_id": "C2"}
    )
    records_by_id = dict(rows(customers.customer_records_by_id(customers_df, accounts)))
    actual = [(record["name"], record["balance"]) for record in records_by_id["C1"]]
    assert actual == [(None, 0), ("b", -10), ("b", 2), ("b", 2)]
    assert records_by_id.keys() == {"C1", "C2"} and records_by_id["C2"] == []
    pages = (
        customers.paginate_records(accounts, page_size=3)
        .filter("id = 'C1'")
        .orderBy("page_no")
    )
    assert values(pages, "records") == [
        records_by_id["C1"][:3],
        records_by_id["C1"][3:],
    ]
