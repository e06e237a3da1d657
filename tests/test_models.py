"""Test the models for holdout accuracy, data leakage and handling of edge-case or empty books."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tenorbook.models.clusters import cluster_by_payment_behaviour
from tenorbook.models.payment_risk import (
    LATE_PAYMENT_MODEL,
    PredictionPeriod,
    predict_late_payment,
)
from tenorbook.plans import BOOK_CLOSE_DATE, LAST_QUARTER_START_DATE, predictions
from tenorbook.sources.book import Book
from tests.helpers import assert_same_rows, book_table, rows, run_sql, sql_rows

PAYMENTS_JOIN_SQL = "payments JOIN agreements USING (agreement_id)"

# Plan name -> (prediction column, valid range, reference SQL for the remaining columns).
OUTCOMES = {
    "late_payment_model": (
        "late_probability",
        (0, 1),
        f"""
        SELECT agreement_id, bool_or(is_late IS TRUE) FILTER (payment_date BETWEEN '2025-10-01' AND '2025-12-31')
        FROM {PAYMENTS_JOIN_SQL} GROUP BY 1 HAVING bool_or(payment_date BETWEEN '2025-07-01' AND '2025-09-30')""",
    ),
    "dormancy_model": (
        "dormancy_probability",
        (0, 1),
        """
        SELECT customer_id, count(*) FILTER (payment_date BETWEEN '2025-10-02' AND '2025-12-31') = 0
        FROM customers JOIN agreements USING (customer_id) LEFT JOIN payments USING (agreement_id) GROUP BY 1
        HAVING bool_or(payment_date BETWEEN '2025-07-03' AND '2025-10-01')
           AND bool_or(start_date <= '2025-10-01' AND end_date > '2025-12-31')""",
    ),
    "customer_behaviour_clusters": (
        "cluster_id",
        (0, 4),
        f"""
        SELECT customer_id, count(*), count(*) FILTER (is_late) / count(*), DATE '2025-12-31' - max(payment_date)
        FROM {PAYMENTS_JOIN_SQL} JOIN customers USING (customer_id) WHERE payment_date <= '2025-12-31' GROUP BY 1""",
    ),
    "impute_monthly_payment": (
        "suggested_payment",
        (1e-6, 1e15),
        """
        SELECT agreement_id, if(monthly_payment > 0, if(agreement_id LIKE '%0', 'holdout', 'training'), 'repair'),
               monthly_payment
        FROM agreements""",
    ),
    "collections_forecast": (
        "forecast_amount",
        (0, 1e20),
        f"""
        SELECT asset_type, upper(currency), month,
               coalesce(sum(amount_paid) FILTER (date_trunc('month', payment_date) = month), 0)
        FROM (SELECT *, make_date(2025, unnest([10, 11, 12]), 1) AS month FROM {PAYMENTS_JOIN_SQL})
        WHERE asset_type IS NOT NULL AND currency IS NOT NULL AND amount_paid IS NOT NULL
        GROUP BY 1, 2, 3 HAVING min(payment_date) < '2025-10-01'""",
    ),
}

# To detect leakage, perturb only the data that must be excluded from training.
PERTURBED_FUTURE_SQL = {
    "agreements": "SELECT * REPLACE ('closed' AS status) FROM agreements",
    "payments": """
        FROM payments WHERE payment_date <= '2025-10-01'
        UNION ALL SELECT * REPLACE (NOT is_late AS is_late) FROM payments
        WHERE payment_date > '2025-10-01' AND payment_id % 2 = 0""",
}
PERTURBED_HOLDOUT_SQL = {
    "agreements": """
        SELECT * REPLACE (if(agreement_id LIKE '%0', 77, monthly_payment)::DECIMAL(12, 2) AS monthly_payment)
        FROM agreements""",
}


@pytest.fixture(scope="module")
def larger_book(data_root) -> str:
    return str(data_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_late_payment_model_meets_auc_and_calibration_thresholds(spark, larger_book):
    scored = to_pandas(predictions.late_payment_model(spark, larger_book)).dropna()
    assert area_under_roc(scored.late_probability, scored.paid_late) >= 0.62
    assert scored.late_probability.mean() == pytest.approx(
        scored.paid_late.mean(), abs=0.05
    )


def test_saved_model_reproduces_scores_without_retraining(spark, odd_book, outputs):
    book = Book(spark, odd_book)
    args = (
        book.payments,
        book.agreements,
        book.customers,
        PredictionPeriod(LAST_QUARTER_START_DATE, BOOK_CLOSE_DATE),
        outputs,
    )
    initial_scores = rows(predict_late_payment(*args))
    model_files = set(Path(outputs.path(LATE_PAYMENT_MODEL)).rglob("part-*"))
    assert rows(predict_late_payment(*args, retrain=False)) == initial_scores
    assert model_files and all(path.exists() for path in model_files)


def test_dormancy_model_meets_auc_threshold(spark, larger_book):
    scored = to_pandas(predictions.dormancy_model(spark, larger_book))
    assert area_under_roc(scored.dormancy_probability, scored.went_dormant) >= 0.78


@pytest.mark.parametrize("book", ["sample_book", "larger_book"])
def test_clustering_has_low_inertia_and_assigns_nearest_centroid(spark, request, book):
    clustered = to_pandas(
        predictions.customer_behaviour_clusters(spark, request.getfixturevalue(book))
    )
    features = np.column_stack(
        [
            np.log(clustered.payment_count),
            clustered.late_share,
            np.log1p(clustered.days_silent),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clustered.cluster_id) == set(range(5))
    centroids = np.array(
        [features[clustered.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), clustered.cluster_id].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95


def test_customers_with_identical_features_share_one_cluster(spark):
    customers, agreements = (
        book_table(spark, name, {}, {"customer_id": "C2"})
        for name in ("customers", "agreements")
    )
    payments = book_table(spark, "payments", {}, {"agreement_id": "A2"})
    assert rows(
        cluster_by_payment_behaviour(payments, agreements, customers, BOOK_CLOSE_DATE),
        "cluster_id",
    ) == [(0,), (0,)]


@pytest.mark.parametrize("book", ["sample_book", "larger_book"])
def test_imputation_error_on_holdout_is_within_tolerance(spark, request, book):
    imputed = predictions.impute_monthly_payment(spark, request.getfixturevalue(book))
    holdout = to_pandas(imputed.where("row_role = 'holdout'"))
    assert (
        holdout.suggested_payment / holdout.monthly_payment.astype(float) - 1
    ).abs().median() <= 0.30


def test_collections_forecast_error_is_within_tolerance_for_main_currencies(
    spark, larger_book
):
    forecast = to_pandas(predictions.collections_forecast(spark, larger_book))
    actual = forecast.actual_amount.astype(float)
    absolute_error = (forecast.forecast_amount - actual).abs()
    wape = (
        absolute_error.groupby(forecast.currency).sum()
        / actual.groupby(forecast.currency).sum()
    )
    assert wape["EUR"] <= 0.15 and wape["GBP"] <= 0.30


@pytest.mark.parametrize("book", ["odd_book", "empty_book"])
@pytest.mark.parametrize("name", OUTCOMES)
def test_predictions_are_in_range_and_other_columns_match_sql(
    spark, request, name, book
):
    folder, (prediction_col, bounds, sql) = (
        request.getfixturevalue(book),
        OUTCOMES[name],
    )
    result = getattr(predictions, name)(spark, folder)
    assert_same_rows(rows(result.drop(prediction_col)), sql_rows(folder, sql))
    assert to_pandas(result)[prediction_col].between(*bounds).all()


@pytest.mark.parametrize(
    ("name", "altered", "outcome"),
    [
        ("late_payment_model", PERTURBED_FUTURE_SQL, ["paid_late"]),
        ("dormancy_model", PERTURBED_FUTURE_SQL, ["went_dormant"]),
        ("collections_forecast", PERTURBED_FUTURE_SQL, ["actual_amount"]),
        (
            "impute_monthly_payment",
            PERTURBED_HOLDOUT_SQL,
            ["row_role", "monthly_payment"],
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, odd_book, tmp_path, name, altered, outcome
):
    for table in ("customers", "agreements", "payments"):
        pq.write_table(
            run_sql(odd_book, altered.get(table, f"FROM {table}")),
            tmp_path / f"{table}.parquet",
        )
    baseline, perturbed = (
        getattr(predictions, name)(spark, folder)
        for folder in (odd_book, str(tmp_path))
    )
    assert rows(baseline, *outcome) != rows(perturbed, *outcome)
    assert_same_rows(rows(baseline.drop(*outcome)), rows(perturbed.drop(*outcome)))
