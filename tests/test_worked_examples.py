"""Test plans on small synthetic datasets against hand-calculated results for edge cases.

Unspecified columns take their values from ``helpers.DEFAULTS``: a car agreement for customer C1 at 100 EUR a month.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tenorbook.plans.catalogue import discover_plans
from tenorbook.sources.export_files import HEADER
from tests.helpers import assert_same_rows, book_records, rows
from tests.odd_book import write_book


def plain(value):
    """Normalize dates to strings and numbers to floats so that expected rows can use simple literals."""
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return float(value)
    return str(value) if isinstance(value, dt.date) else value


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_output(
        plan_name: str, expected, *, where: str = "true", columns=(), **tables
    ) -> None:
        data_dir = write_book(
            tmp_path,
            {name: book_records(name, overrides) for name, overrides in tables.items()},
        )
        actual = rows(
            discover_plans()[plan_name](spark, data_dir).filter(where), *columns
        )
        assert_same_rows(
            *(
                [list(map(plain, row)) for row in records]
                for records in (actual, expected)
            )
        )

    return assert_plan_output


def make_row_dicts(column_names: str, *records) -> list[dict]:
    """Build one dict per record, keyed by the space-separated column names."""
    columns = column_names.split()
    return [
        dict(zip(columns, record if len(columns) > 1 else [record], strict=True))
        for record in records
    ]


def test_column_profile_breaks_ties_by_code_point_and_handles_all_null_columns(check):
    raw = make_row_dicts(
        "status monthly_payment currency",
        ("a", "-0.5", None),
        ("Z", "-0.5", None),
        ("😀😀", 7, None),
        (None, 7, None),
    )
    raw += [{"status": "", "monthly_payment": None, "currency": None}, *raw[:2]]
    expected = [
        ("status", 7, 1, 1, 4, 2, "Z", 2),
        ("monthly_payment", 7, 1, 0, 2, 5, "-0.50", 4),
        ("currency", 7, 7, 0, 0, None, None, 0),
    ]
    where = "column_name IN ('status', 'monthly_payment', 'currency')"
    check("column_profile", expected, where=where, raw_agreements=raw)


def test_date_is_ambiguous_only_if_day_first_parsing_differs(check):
    raw = make_row_dicts(
        "start_date",
        "3/4/2024",
        "4/4/2024",
        "3/14/2024",
        "14/3/2024",
        "2023-02-29",
        "",
        None,
    )
    expected = [
        ("start_date", "mdy_slash", 3, 1, "2024-03-04", "2024-04-04"),
        ("start_date", "dmy_slash", 1, 0, "2024-03-14", "2024-03-14"),
        ("start_date", "unreadable", 2, 0, None, None),
        ("start_date", "missing", 1, 0, None, None),
        ("end_date", "iso", 7, 0, "2026-01-15", "2026-01-15"),
    ]
    check("date_format_census", expected, raw_agreements=raw)


def test_error_rate_cube_distinguishes_null_group_from_subtotal(check):
    raw = [
        {"asset_type": None, "start_date": "junk", "monthly_payment": 0},
        {"currency": "eur"},
    ]
    expected = [
        ("both", None, "EUR", 1, 1, 0, 1, 1, 1),
        ("both", "CAR", "EUR", 1, 0, 0, 0, 0, 0),
        ("asset_type", None, None, 1, 1, 0, 1, 1, 1),
        ("asset_type", "CAR", None, 1, 0, 0, 0, 0, 0),
        ("currency", None, "EUR", 2, 1, 0, 1, 1, 0.5),
        ("total", None, None, 2, 1, 0, 1, 1, 0.5),
    ]
    check("error_rate_cube", expected, raw_agreements=raw)


def test_export_file_audit_counts_trailing_empty_field(check):
    line_texts = [
        HEADER,
        " ",
        "A,,,,,NA,,",
        "A,,,,,9999999999.995,",
        "A,,,,,,,,",
        HEADER,
        '"A',
    ]
    lines = [
        ("a.csv", line_no, text) for line_no, text in enumerate(line_texts, start=1)
    ] + [("b.csv", 1, HEADER)]
    expected = [("a.csv", 7, 2, 1, 2, 2, 1, 1, 5), ("b.csv", 1, 1, 0, 0, 0, 0, 0, None)]
    check(
        "export_file_audit",
        expected,
        agreement_export_lines=make_row_dicts("file_name line_no line_text", *lines),
    )


def test_duplicates_differing_only_in_format_have_one_cleaned_version(check):
    raw = [{"agreement_id": "A"}] * 2 + [
        {"agreement_id": "A", "status": "ACTIVE", "start_date": "1/15/2023"}
    ]
    raw += [
        {"agreement_id": "B"},
        {"agreement_id": "B", "currency": None, "asset_type": "car"},
    ]
    raw += make_row_dicts("agreement_id", None, None, "a")
    expected = [("A", 3, 2, 1, ""), ("B", 2, 2, 2, "asset_type,currency")]
    check("duplicate_agreement_ids", expected, raw_agreements=raw)


def test_reconciliation_reports_mismatch_if_any_export_row_differs(check):
    raw = [
        {"start_date": "2023-01-15 10:30", "customer_id": None},
        {},
        {"agreement_id": "A2", "status": "active "},
        {},
    ]
    ledger = [{"customer_id": "UNKNOWN", "currency": "eur"}, {}, {}]
    expected = [
        ("A1", "match", 1, ""),
        ("A2", "differs", 2, "status"),
        ("A3", "ledger_only", 0, ""),
    ]
    expected += [("A4", "export_only", 1, "")]
    check(
        "export_ledger_reconciliation", expected, raw_agreements=raw, agreements=ledger
    )


def test_legacy_score_counts_null_payments_and_is_case_sensitive(check):
    raw = [
        {},
        {"monthly_payment": None},
        {"customer_id": None, "status": "Active"},
        {"customer_id": "same"},
    ]
    expected = [("C1", 100, 2, 50, 100, 1, 100), ("UNKNOWN", 0, 0, 0, 100, 1, 100)]
    check("legacy_score_reconciliation", expected, raw_agreements=raw)


def test_integrity_audit_treats_term_boundaries_as_inclusive(check):
    ledger = [
        {},
        {"customer_id": None, "start_date": "2026-01-01", "end_date": "2024-01-01"},
        {"customer_id": "c1"},
    ]
    payments = make_row_dicts(
        "payment_date", "2023-01-14", "2023-01-15", "2026-01-15", "2026-01-16", None
    )
    payments += make_row_dicts("agreement_id", "A2", "A9", None)
    violations = [
        ("no_customer", "A2", None),
        ("unknown_customer", "A3", None),
        ("before_start", "A1", 1),
        ("after_end", "A1", 4),
        ("before_start", "A2", 6),
        ("after_end", "A2", 6),
        ("unknown_agreement", "A9", 7),
        ("no_agreement", None, 8),
    ]
    expected = [(*row, 100) for row in violations]
    check(
        "ledger_integrity_audit",
        expected,
        customers=[{}],
        agreements=ledger,
        payments=payments,
    )


def test_cleaning_recovers_cost_from_case_mismatches_but_not_whitespace_padding(check):
    raw = [
        {},
        {"currency": "eur"},
        {"currency": "EUR "},
        {"status": "ACTIVE", "monthly_payment": None},
    ]
    check("cleaning_impact", [("CAR", 4, 1, 3, 1140, 2280, 1)], raw_agreements=raw)


def test_discount_scenarios_group_unknown_customers_under_null_segment(check):
    expected = [
        ("current", None, 3, 3420, 180, 0),
        ("doubled", None, 3, 3240, 360, -180),
    ]
    expected += [("fleet_only", None, 3, 3480, 120, 60)]
    ledger = [
        *make_row_dicts("asset_type", "CAR", "FLEET", "car"),
        {"monthly_payment": None},
    ]
    check("discount_scenarios", expected, agreements=ledger)


def test_exposure_rollup_counts_distinct_customers_per_group(check):
    ledger = [
        {},
        {"asset_type": None, "currency": "eur", "monthly_payment": -30},
        {"status": "closed"},
    ]
    expected = [
        (0, "EUR", None, None, None, 2, 1, 70),
        (1, "EUR", "DEU", None, None, 2, 1, 70),
        (2, "EUR", "DEU", "CORPORATE", None, 2, 1, 70),
        (3, "EUR", "DEU", "CORPORATE", "CAR", 1, 1, 100),
        (3, "EUR", "DEU", "CORPORATE", None, 1, 1, -30),
    ]
    check("exposure_rollup", expected, customers=[{}], agreements=ledger)


def test_top_exposures_break_ties_by_lowest_id_and_compute_shares_before_limit(check):
    customer_rows = make_row_dicts("customer_id", *"ABCDEFGHIaZ")
    expected = [("DEU", 10, "Z", 100, 1 / 11)]
    check(
        "top_exposures_by_country",
        expected,
        where="position >= 10",
        customers=customer_rows,
        agreements=customer_rows,
    )


def test_exposure_concentration_excludes_zero_net_exposure(check):
    ledger = make_row_dicts(
        "customer_id monthly_payment",
        ("b", 50),
        ("a", 50),
        ("c", 100),
        ("z", 5),
        ("z", -5),
        (None, 9),
    )
    expected = [
        ("c", 1, 100, 100, 0.5, 1 / 3),
        ("a", 2, 50, 150, 0.75, 2 / 3),
        ("b", 3, 50, 200, 1, 1),
    ]
    check("exposure_concentration", expected, agreements=ledger)


def test_runoff_starts_after_closing_date_and_includes_end_date(check):
    ledger = make_row_dicts(
        "start_date end_date",
        ("2025-10-31", "2026-02-28"),
        ("2025-10-31", "2026-02-27"),
    )
    expected = [
        ("2026-01-01", "EUR", 2, 200, 1, 100),
        ("2026-02-01", "EUR", 1, 100, 1, 0),
    ]
    check("cash_flow_runoff", expected, agreements=ledger)


def test_renewal_chains_allow_gap_of_at_most_31_days(check):
    terms = [
        ("2022-01-01", "2023-01-01"),
        ("2022-06-01", "2023-01-01"),
        ("2023-02-01", "2024-01-01"),
    ]
    terms += [("2023-02-02", "2023-06-01"), ("2024-01-01", "2025-01-01")]
    expected = [
        ("A1", None, "A1", "2022-01-01", 0),
        ("A2", None, "A2", "2022-06-01", 0),
        ("A3", "A1", "A1", "2022-01-01", 1),
        ("A4", None, "A4", "2023-02-02", 0),
        ("A5", "A3", "A1", "2022-01-01", 2),
    ]
    check(
        "renewal_chains",
        expected,
        agreements=make_row_dicts("start_date end_date", *terms),
    )


def test_customer_overview_flags_dormancy_on_day_91_and_never_returns_nan_balance(
    check,
):
    balances = [
        ("C1", "1e999"),
        ("C1", "-1e999"),
        ("C1", " 2.5"),
        ("C1", "12,50"),
        ("C2", "-1e999"),
    ]
    expected = [
        ("C1", "DEU", "CORPORATE", 100, 1, 1140, 1, 0, "2025-10-02", False, 2.5),
        ("C2", "DEU", "CORPORATE", 0, 0, 0, 1, 1, "2025-10-01", True, float("-inf")),
        ("C3", "DEU", "CORPORATE", 0, 0, 0, 0, 0, None, False, 0),
    ]
    check(
        "customer_overview",
        expected,
        customers=make_row_dicts("customer_id", "C1", "C2", "C3"),
        agreements=[{}, {"customer_id": "C2", "monthly_payment": None}],
        payments=make_row_dicts(
            "agreement_id payment_date is_late",
            ("A1", "2025-10-02", None),
            ("A2", "2025-10-01", True),
        ),
        customer_accounts=make_row_dicts("customer_id balance", *balances),
    )


def test_duplicate_payments_exclude_first_occurrence_and_non_positive_amounts(check):
    payments = [
        {},
        {"is_late": True},
        {},
        {"payment_date": "2025-03-02"},
        *make_row_dicts("amount_paid", 0, 0, -5, -5),
    ]
    expected = [(2, "A1", "2025-03-01", 100, 1, 3), (3, "A1", "2025-03-01", 100, 1, 3)]
    check("duplicate_payments", expected, payments=payments)


def test_collections_forward_fill_exchange_rates_and_round_once(check):
    rates = [
        ("2025-03-03", "GBP", "1.0025"),
        ("2025-03-04", "GBP", None),
        ("2025-03-06", "GBP", 9),
    ]
    check(
        "collections_in_eur",
        [("2025-03-01", None, 3, 1, 2.01)],
        agreements=[{"currency": "gbp"}],
        payments=make_row_dicts(
            "payment_date amount_paid",
            ("2025-03-02", 1),
            ("2025-03-03", 1),
            ("2025-03-05", 1),
        ),
        exchange_rates=make_row_dicts("rate_date currency eur_per_unit", *rates),
    )


def test_late_rate_trend_window_spans_calendar_months_not_rows(check):
    payment_rows = [("2024-03-09", True), ("2024-12-31", True), ("2025-01-01", False)]
    payment_rows += [("2025-03-01", True), ("2025-03-02", True), ("2025-03-31", None)]
    expected = [
        ("CAR", "2024-03-01", 1, 1, 100, 100, None),
        ("CAR", "2024-12-01", 1, 1, 100, 100, None),
        ("CAR", "2025-01-01", 1, 0, 0, 50, None),
        ("CAR", "2025-03-01", 3, 2, 66.67, 50, -33.33),
    ]
    check(
        "late_rate_trend",
        expected,
        agreements=[{}],
        payments=make_row_dicts("payment_date is_late", *payment_rows),
    )


def test_vintage_curves_include_late_payments_before_start_and_agreements_without_payments(
    check,
):
    payment_rows = [
        ("A1", "2025-09-30", True),
        ("A2", "2025-11-30", True),
        ("A2", "2025-12-01", True),
        ("A3", None, True),
    ]
    check(
        "vintage_late_curves",
        [
            ("2025-10-01", 0, 4, 1, 0.25),
            ("2025-10-01", 1, 4, 2, 0.5),
            ("2025-10-01", 2, 4, 2, 0.5),
        ],
        agreements=make_row_dicts("start_date", *["2025-10-31"] * 4, "2026-01-01"),
        payments=make_row_dicts("agreement_id payment_date is_late", *payment_rows),
    )


def test_late_streak_requires_three_payments_and_ends_on_null_flag(check):
    payments = make_row_dicts(
        "is_late", True, True, True, None, True, True, False, True, True
    )
    payments += [{"is_late": True, "amount_paid": None, "payment_date": "2025-09-09"}]
    expected = [(1, "A1", "2025-03-01", "2025-03-01", 3, 300, False)]
    check(
        "late_streaks",
        [*expected, (8, "A1", "2025-03-01", "2025-09-09", 3, 200, True)],
        payments=payments,
    )


def test_agreement_is_at_risk_through_last_observed_day(check):
    payment_rows = [
        ("A1", "2023-01-25", True),
        ("A2", "2023-01-26", True),
        ("A4", "2023-01-14", True),
    ]
    check(
        "time_to_first_late",
        [("CAR", 10, 3, 1, 2 / 3), ("CAR", 20, 1, 1, 0)],
        agreements=make_row_dicts(
            "end_date", "2023-01-25", "2023-01-25", "2023-01-24", None
        ),
        payments=make_row_dicts(
            "agreement_id payment_date is_late",
            *payment_rows,
            ("A4", "2023-02-04", True)
        ),
    )


def test_forecast_treats_state_without_outgoing_transitions_as_absorbing(check):
    payment_rows = [
        ("A1", "2025-11-05", False),
        ("A1", "2025-12-05", False),
        ("A2", "2025-11-05", False),
    ]
    expected = [
        ("CAR", months_ahead, "on_time", 0.5**months_ahead)
        for months_ahead in range(13)
    ]
    expected += [
        ("CAR", months_ahead, "unpaid", 2 - 0.5**months_ahead)
        for months_ahead in range(13)
    ]
    expected += [("CAR", months_ahead, "late", 0) for months_ahead in range(13)]
    payments = make_row_dicts("agreement_id payment_date is_late", *payment_rows)
    check(
        "payment_state_forecast",
        expected,
        agreements=[{"start_date": "2025-10-05"}] * 2,
        payments=payments,
    )


def test_payment_gap_of_exactly_90_days_is_not_a_dormancy_period(check):
    check(
        "dormancy_spells",
        [("C1", "2025-04-01", "2025-07-01", 91, 2), ("C1", "2025-07-01", None, 183, 1)],
        agreements=make_row_dicts("end_date", "2026-01-15", "2025-07-01", "2025-07-02"),
        payments=make_row_dicts(
            "payment_date", "2025-01-01", "2025-04-01", "2025-07-01", "2026-01-01"
        ),
    )


def test_error_monitor_does_not_alert_at_exactly_10_percent(check):
    invalid = {"monthly_payment": 0, "customer_id": None}
    next_day = {"received_at": "2025-07-03"}
    changes = [
        invalid,
        *[{}] * 9,
        {**invalid, "change_id": 1},
        {**invalid, **next_day},
        *[next_day] * 8,
    ]
    expected = [
        ("2025-07-02", 10, 0, 0, 1, 1, 1, False),
        ("2025-07-03", 9, 0, 0, 1, 1, 1, True),
    ]
    check(
        "stream_error_monitor",
        expected,
        agreement_changes=[*changes, {**next_day, "is_deleted": True}],
    )


def test_payment_ingest_reports_first_matching_rejection_reason(check):
    feed = [
        ("a1", None, None),
        ("A1", None, None),
        ("A1", "2025-07-01", None),
        ("A1", "2025-07-01", 0),
    ]
    feed = make_row_dicts("agreement_id paid_at amount_paid", *feed)
    check(
        "stream_payment_ingest",
        [
            (1, None, "unknown_agreement"),
            (2, "GBP", "no_time"),
            (3, "GBP", "no_amount"),
            (4, "GBP", "accepted"),
        ],
        columns=["payment_id", "currency", "outcome"],
        agreements=[{"currency": "gbp"}],
        payment_feed=[*feed, {**feed[3], "payment_id": 4}],
    )


def test_message_delayed_exactly_72_hours_is_on_time(check):
    feed = make_row_dicts(
        "received_at amount_paid",
        ("2025-07-04", 1),
        ("2025-07-04 00:00:00.000001", 20),
        ("2025-06-30", -300),
    )
    check(
        "stream_daily_collections",
        [("2025-07-01", None, 2, -299, 1, 20)],
        payment_feed=feed,
    )


def test_late_rate_window_requires_more_than_100_payments_and_has_exclusive_end(check):
    feed = [{"paid_at": "2025-07-07"}] * 100
    feed += make_row_dicts(
        "paid_at is_late", ("2025-09-28 23:59:59", True), ("2025-09-29", True)
    )
    check(
        "stream_late_payment_rate",
        [("2025-07-07", "CAR", 101, 1, 0.99)],
        agreements=[{}],
        payment_feed=feed,
    )
