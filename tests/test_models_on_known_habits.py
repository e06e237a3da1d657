"""Test the models on a small book with known payment patterns. All test data is synthetic."""

import datetime as dt

import pytest

from tenorbook.functions.dates import shift_month_start
from tenorbook.plans import predictions
from tests.helpers import rows
from tests.odd_book import write_book

START, MONTHS = dt.date(2023, 12, 1), 24


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> str:
    """Write a book where car customers pay monthly, van customers stop in staggered months and half always pay late."""
    customers, agreements, payments = [], [], []
    for number in range(96):
        is_van = number >= 48
        asset_type, amount = ("VAN", 900) if is_van else ("CAR", 300)
        customers.append([f"C{number}", None, "SME"])
        agreements.append(
            [
                f"A{number}",
                f"C{number}",
                asset_type,
                START,
                "2028-12-01",
                amount,
                "EUR",
                "active",
            ]
        )
        for month in range(1, 1 + (number % 22 if is_van else MONTHS)):
            payments.append(
                [
                    len(payments),
                    f"A{number}",
                    shift_month_start(START, month),
                    amount,
                    number % 2 == 1,
                ]
            )
    agreements += [
        ["blank", *[None] * 7],
        ["typo", "nobody", " van", START, "2028-12-01", -1, "eur", None],
    ]
    payments += [
        [-1, *[None] * 4],
        [-2, "A2", None, 300, True],
        [-3, "A2", "2025-08-02", 300_000, None],
    ]
    tables = {"customers": customers, "agreements": agreements, "payments": payments}
    return write_book(tmp_path_factory.mktemp("habits"), tables)


def group_probabilities_by_label(scored) -> tuple[list[float], list[float]]:
    results = rows(scored)
    return tuple(
        [probability for _, probability, outcome in results if outcome is label]
        for label in (False, True)
    )


def test_late_payment_model_separates_late_and_on_time_payers(spark, book):
    on_time, late = group_probabilities_by_label(
        predictions.late_payment_model(spark, book)
    )
    assert max(on_time) < 0.2 and min(late) > 0.8


def test_missed_month_predicts_dormancy(spark, book):
    active, dormant = group_probabilities_by_label(
        predictions.dormancy_model(spark, book)
    )
    assert max(active) < 0.2 and min(dormant) > 0.8


def test_models_score_book_with_no_late_payments(spark, tmp_path):
    payments = [
        [month, "A1", shift_month_start(START, month), 300, False]
        for month in range(MONTHS)
    ]
    folder = write_book(
        tmp_path,
        {"agreements": [["A1", *[None] * 4, 300, None, None]], "payments": payments},
    )
    assert rows(predictions.late_payment_model(spark, folder)) == [("A1", 0, False)]
    assert rows(
        predictions.impute_monthly_payment(spark, folder), "suggested_payment"
    ) == [(pytest.approx(300),)]


def test_invalid_payment_is_imputed_from_same_asset_type(spark, book):
    imputed = dict(
        rows(
            predictions.impute_monthly_payment(spark, book),
            "agreement_id",
            "suggested_payment",
        )
    )
    assert [imputed["typo"], imputed["A10"]] == pytest.approx([900, 300], rel=0.01)
    assert imputed["blank"] > 0


def test_forecast_is_robust_to_outlier_payment(spark, book):
    car_forecast = predictions.collections_forecast(spark, book).filter(
        "asset_type = 'CAR'"
    )
    assert (
        rows(car_forecast, "forecast_amount", "actual_amount")
        == [(48 * 300, 48 * 300)] * 3
    )


def test_imputation_handles_rare_currencies_with_high_cardinality_asset_types(
    spark, tmp_path
):
    specs = [(f"TYPE{number % 4_200}", "EUR", 2_000) for number in range(42_000)]
    specs += [
        (f"TYPE{number}", *rare)
        for number in range(5)
        for rare in (("GBP", 430), ("CZK", 12_500))
    ]
    agreements = [
        [
            f"{currency}-{number}x",
            "C1",
            asset_type,
            START,
            "2028-12-01",
            amount,
            currency,
            "active",
        ]
        for number, (asset_type, currency, amount) in enumerate(specs)
    ]
    agreements += [
        [code, "C1", "TYPE99", START, "2028-12-01", None, code, "active"]
        for code in ("GBP", "CZK")
    ]
    imputed = predictions.impute_monthly_payment(
        spark, write_book(tmp_path, {"agreements": agreements})
    )
    repaired = dict(
        rows(imputed.filter("row_role = 'repair'"), "agreement_id", "suggested_payment")
    )
    assert repaired == pytest.approx({"GBP": 430, "CZK": 12_500}, rel=0.3)
