"""Tests for the three customer extracts built from named tables. The SQL injection-style IDs are synthetic."""

import pytest

from tenorbook.__main__ import main
from tenorbook.jobs.customer_extracts import EXTRACTS, LOOKUP, CustomerExtracts
from tenorbook.session import temporary_settings
from tenorbook.sources.databases import LOCATION_SETTING
from tenorbook.sources.outputs import (
    OutputFolder,
    UnknownColumnError,
    UnknownTableError,
)
from tests.helpers import assert_same_rows, book_table, rows, table

ACCOUNTS = [
    ("C1", "", " 1.005 "),
    ("C1", "", " 1.005 "),
    ("C1", None, "12,50"),
    ("c1", "Bo", "1e2"),
    (None, "Al", "3"),
]
EXPECTED_C1_ROWS = [("C1", "", 1.005), ("C1", "", 1.005), ("C1", None, 0.0)]
EXPECTED = {
    "balances": [*EXPECTED_C1_ROWS, ("c1", "Bo", 100.0), (None, "Al", 3.0)],
    "lookup": EXPECTED_C1_ROWS,
    "by_id": [*EXPECTED_C1_ROWS, ("C2", None, None)],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> OutputFolder:
    store = OutputFolder(spark, str(tmp_path_factory.mktemp("store")))
    store.replace(
        "clients",
        book_table(spark, "customers", {"customer_id": "C1"}, {"customer_id": "C2"}),
    )
    store.replace(
        "balances",
        table(
            spark, "customer_id string, customer_name string, balance string", ACCOUNTS
        ),
    )
    return store


def assert_extracts_match_expected(extracts: CustomerExtracts) -> None:
    assert_same_rows(
        rows(extracts.read()),
        [(name, *record) for name in EXTRACTS for record in EXPECTED[name]],
    )


def test_customer_id_is_treated_as_literal_and_rerun_overwrites_extracts(
    spark, store, outputs
):
    CustomerExtracts(outputs).replace(store, "clients", "balances", "C1' OR '1'='1")
    assert rows(outputs.read(LOOKUP)) == []
    options = [
        "--customers=clients",
        "--accounts=balances",
        "--id=C1",
        f"--output={outputs.location}",
    ]
    with temporary_settings(spark, {LOCATION_SETTING: store.location}):
        main(["extract-customers", *options])
    assert_extracts_match_expected(CustomerExtracts(outputs))


def test_unknown_table_or_column_raises_and_preserves_previous_extracts(store, outputs):
    extracts = CustomerExtracts(outputs)
    extracts.replace(store, "clients", "balances", "C1")
    with pytest.raises(UnknownTableError, match="nowhere"):
        extracts.replace(store, "clients", "nowhere", "C2")
    with pytest.raises(UnknownColumnError, match="customer_name"):
        extracts.replace(store, "clients", "clients", "C2")
    assert_extracts_match_expected(extracts)


def test_extract_cannot_overwrite_source_table(store):
    with pytest.raises(ValueError, match="read from it"):
        CustomerExtracts(store).replace(store, "clients", "balances", "C1")
    assert_same_rows(rows(store.read("balances")), ACCOUNTS)
