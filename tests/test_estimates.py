"""Tests comparing approximate aggregates with exact results, and synthetic data with its expected distributions."""

import math
from collections import Counter

import pytest

from tenorbook.operators import estimates
from tenorbook.plans import portfolio, receivables
from tenorbook.sources.book import Book
from tenorbook.sources.synthetic import generate_agreements
from tests.helpers import rows, sql_rows, values

PAYMENTS_JOIN_SQL = "payments JOIN agreements USING (agreement_id)"


@pytest.fixture(params=["sample_book", "odd_book", "empty_book"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_paying_customer_counts_are_within_five_percent(spark, folder):
    periods_sql = (
        "unnest([strftime(payment_date, '%Y-%m'), strftime(payment_date, '%Y'), 'all'])"
    )
    payments_sql = f"SELECT *, {periods_sql} AS period FROM {PAYMENTS_JOIN_SQL} WHERE payment_date IS NOT NULL AND customer_id IS NOT NULL"
    sql = f"SELECT asset_type, period, count(*), count(DISTINCT customer_id) FROM ({payments_sql}) GROUP BY ALL"
    exact_counts = {row[:3]: row[3] for row in sql_rows(folder, sql)}
    approx_counts = {
        row[:3]: row[3]
        for row in rows(receivables.approx_paying_customers(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = f"SELECT asset_type, upper(currency), list(amount_paid) FROM {PAYMENTS_JOIN_SQL} WHERE amount_paid > 0 GROUP BY ALL"
    amounts_by_group = {row[:2]: sorted(row[2]) for row in sql_rows(folder, sql)}
    quantiles = rows(receivables.approx_payment_quantiles(spark, folder))
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(amounts_by_group, 5)
    for asset_type, currency, percentile, row_count, amount in quantiles:
        sorted_amounts = amounts_by_group[asset_type, currency]
        rank = row_count * percentile / 100
        tolerance = 0.002 * row_count + 1
        assert row_count == len(sorted_amounts)
        assert (
            amount
            in sorted_amounts[
                max(0, math.ceil(rank - tolerance) - 1) : math.floor(rank + tolerance)
            ]
        )


def test_approx_busiest_payers_match_exact_heavy_hitters(spark, folder):
    counts = dict(
        sql_rows(
            folder,
            f"SELECT customer_id, count(*) FROM {PAYMENTS_JOIN_SQL} WHERE customer_id NOTNULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    expected = {
        (customer_id, count, total)
        for customer_id, count in counts.items()
        if count * 1_000 >= total
    }
    assert sorted(rows(receivables.approx_busiest_payers(spark, folder))) == sorted(
        expected
    )


@pytest.mark.parametrize("per_stratum", [1, 7])
def test_stratified_audit_sample_matches_full_sort_by_hash(
    spark, odd_book, per_stratum
):
    book = Book(spark, odd_book)
    sample_df = estimates.draw_audit_sample(
        book.payments, book.agreements, per_stratum, prefix="again:"
    )
    rank_sql = "row_number() OVER (PARTITION BY asset_type, is_late IS TRUE ORDER BY sha256('again:' || payment_id))"
    ranked_rows = sql_rows(
        odd_book,
        f"SELECT payment_id, {rank_sql} FROM payments LEFT JOIN agreements USING (agreement_id)",
    )
    assert sorted(rows(sample_df, "payment_id", "draw_no")) == sorted(
        row for row in ranked_rows if row[1] <= per_stratum
    )
    assert sum(values(sample_df, "weight")) == pytest.approx(len(ranked_rows))


def test_generated_rows_depend_on_seed_not_partition_count(spark):
    single_partition_rows = rows(generate_agreements(spark, 500, partitions=1))
    assert rows(generate_agreements(spark, 500, partitions=7)) == single_partition_rows
    assert rows(generate_agreements(spark, 500, seed=43)) != single_partition_rows


def test_generated_columns_match_expected_distributions_and_are_independent(
    spark, sample_book
):
    generated_pdf = (
        portfolio.generate_agreements(spark, sample_book).toArrow().to_pandas()
    )
    row_count = Book(spark, sample_book).payments.count()
    assert sorted(generated_pdf.agreement_id) == [
        f"LN-{index:07d}" for index in range(row_count)
    ]
    assert (
        generated_pdf.notna().all(axis=None)
        and generated_pdf.monthly_payment.between(100, 2000).all()
    )

    def assert_proportion(count, probability):
        assert abs(count / row_count - probability) <= 5 * math.sqrt(
            probability * (1 - probability) / row_count
        )

    assert_proportion((generated_pdf.status == "active").sum(), 0.8)
    assert_proportion((generated_pdf.annual_cost > 0).sum(), 0.8 / 3)
    generated_pdf["tenth"] = (
        (generated_pdf.monthly_payment.astype(float) - 100) // 190
    ).clip(upper=9)
    cardinalities = {"customer_id": 4, "asset_type": 3, "currency": 3, "tenth": 10}
    for columns in [*([name] for name in cardinalities), list(cardinalities)]:
        for count in generated_pdf.value_counts(columns):
            assert_proportion(
                count, 1 / math.prod(cardinalities[name] for name in columns)
            )
