"""Tests for agreement cleaning and validation. The invalid values are synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import lit

from tenorbook.jobs import screening
from tenorbook.operators.cleaning import clean_agreements, summarise_errors
from tenorbook.operators.spellings import harmonise_spellings
from tenorbook.sources.book import Book
from tenorbook.sources.export_files import HEADER
from tests.helpers import book_table, rows, table, values

ERROR_FLAGS = ("has_date_error", "has_date_logic_error", "has_payment_error")


def raw(spark, *overrides):
    return book_table(spark, "raw_agreements", *overrides)


@pytest.mark.parametrize(
    ("fault", "flags"),
    [
        ({}, []),
        ({"start_date": None}, ["has_date_error"]),
        ({"end_date": "whenever"}, ["has_date_error"]),
        ({"end_date": "2020-01-01"}, ["has_date_logic_error"]),
        (
            {"start_date": "2024-05-06", "end_date": "5/6/2024"},
            ["has_date_logic_error"],
        ),
        ({"start_date": "2024-05-06", "end_date": "2024-05-06 00:01"}, []),
        ({"monthly_payment": "0"}, ["has_payment_error"]),
        ({"monthly_payment": None}, []),
        (
            {"start_date": "?", "end_date": "?", "monthly_payment": "-1"},
            ["has_date_error", "has_payment_error"],
        ),
    ],
)
def test_invalid_values_set_only_matching_error_flags(spark, fault, flags):
    assert rows(clean_agreements(raw(spark, fault)), *ERROR_FLAGS) == [
        tuple(flag in flags for flag in ERROR_FLAGS)
    ]


def test_normalises_case_without_trimming(spark):
    raw_df = raw(
        spark,
        {"currency": " sek", "status": "RÉSILIÉ "},
        {"currency": None, "status": None},
    )
    assert rows(clean_agreements(raw_df), "currency", "status") == [
        (" SEK", "résilié "),
        (None, None),
    ]


def test_only_null_customer_id_defaults_to_unknown(spark):
    cleaned_df = clean_agreements(
        raw(spark, {"customer_id": None}, {"customer_id": ""}, {"customer_id": " "})
    )
    assert values(cleaned_df, "customer_id") == ["UNKNOWN", "", " "]


def test_extra_columns_pass_through(spark):
    assert values(
        clean_agreements(raw(spark, {}).withColumn("sales.rep", lit("Kim"))),
        "`sales.rep`",
    ) == ["Kim"]


def test_accepts_typed_dates_and_float_payments(spark):
    ledger_df = book_table(spark, "agreements", {}).withColumn(
        "monthly_payment", lit(float("nan"))
    )
    assert rows(clean_agreements(ledger_df), "start_date", *ERROR_FLAGS) == [
        (dt.datetime(2023, 1, 15), False, False, False)
    ]


def test_cleaning_is_idempotent(spark, odd_book):
    cleaned_df = clean_agreements(Book(spark, odd_book).raw_agreements)
    assert rows(clean_agreements(cleaned_df)) == rows(cleaned_df)


def test_cleaning_requires_input_and_prefers_dataframe_over_csv_path(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(f"{HEADER}\nFROM-FILE,NA\n")
    assert rows(clean_agreements(csv_path=csv_path), "agreement_id", "customer_id") == [
        ("FROM-FILE", "UNKNOWN")
    ]
    assert values(
        clean_agreements(raw(spark, {}), csv_path=csv_path), "agreement_id"
    ) == ["A1"]
    with pytest.raises(ValueError, match="nothing to clean"):
        clean_agreements()


def test_harmonise_uses_most_frequent_spelling_and_skips_ambiguous_ids(spark):
    raw_df = raw(
        spark,
        {},
        {},
        {"customer_id": " c1", "currency": "eur "},
        {"customer_id": "X ", "asset_type": "van"},
    )
    customers_df = book_table(
        spark, "customers", {}, {"customer_id": "X"}, {"customer_id": "x"}
    )
    assert rows(
        harmonise_spellings(raw_df, customers_df),
        "customer_id",
        "currency",
        "respelled_columns",
    ) == [
        ("C1", "EUR", ""),
        ("C1", "EUR", ""),
        ("C1", "EUR", "customer_id,currency"),
        ("X ", "EUR", ""),
    ]


def test_error_summary_finds_flags_by_name(spark):
    schema = "has_vat_error boolean, has_tax_error boolean, has_asset boolean, is_error boolean"
    flagged_df = table(
        spark,
        schema,
        [
            (True, False, True, True),
            (None, None, True, True),
            (True, False, True, True),
        ],
    )
    assert rows(summarise_errors(flagged_df)) == [
        ("has_tax_error", 0),
        ("has_vat_error", 2),
    ]
    assert rows(summarise_errors(flagged_df.select("has_asset"))) == []


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, outputs):
    raw_df = raw(
        spark,
        {"currency": "eur"},
        {"currency": "eur", "start_date": "?", "monthly_payment": "0"},
    )
    for _ in range(2):
        screening.quarantine_flagged(raw_df, outputs)
        assert rows(outputs.read(screening.ACCEPTED), "agreement_id", "currency") == [
            ("A1", "EUR")
        ]
        assert rows(
            outputs.read(screening.QUARANTINED), "currency", "start_date", "reasons"
        ) == [("eur", "?", "has_date_error,has_payment_error")]


def test_publish_reports_first_failed_rule_as_rejection_reason(spark, outputs):
    raw_df = raw(
        spark,
        {"agreement_id": "SAME", "currency": "eur"},
        {"agreement_id": "SAME"},
        {"agreement_id": "SAME", "customer_id": "nobody"},
        {"agreement_id": "CLASH", "monthly_payment": "1"},
        {"agreement_id": "CLASH", "monthly_payment": "2"},
        {"agreement_id": "LONG", "currency": "EURO", "customer_id": "nobody"},
        {"agreement_id": None, "currency": "EURO"},
        {"agreement_id": "ORPHAN", "customer_id": "UNKNOWN", "start_date": "?"},
    )
    screening.publish_agreements(raw_df, book_table(spark, "customers", {}), outputs)
    assert rows(outputs.read(screening.PUBLISHED), "agreement_id", "customer_id") == [
        ("ORPHAN", None),
        ("SAME", "C1"),
    ]
    assert rows(outputs.read(screening.REJECTED), "agreement_id", "reason") == [
        ("CLASH", "conflicting_id"),
        ("CLASH", "conflicting_id"),
        ("LONG", "too_long"),
        ("SAME", "unknown_customer"),
        (None, "missing_id"),
    ]
