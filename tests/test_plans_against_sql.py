"""Test every plan with an exact result against its reference SQL on sample, edge-case and empty books."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenorbook.plans.catalogue import discover_plans, load_reference_sql
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    new_session_with_settings,
)

EXACT_PLANS = [name for name in discover_plans() if load_reference_sql(name)]

# The edge-case book exercises the large-table code paths, in a time zone where DST skips midnight once a year.
SETTINGS_BY_BOOK = {
    "sample_book": {},
    "odd_book": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Santiago",
    },
    "empty_book": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves most cores idle."""

    def compare(name, folder, settings):
        assert_matches_sql(
            discover_plans()[name](new_session_with_settings(spark, settings), folder),
            folder,
            load_reference_sql(name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, book): pool.submit(
            compare, name, request.getfixturevalue(book), SETTINGS_BY_BOOK[book]
        )
        for name, book in ((case["name"], case["book"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_PLANS)
@pytest.mark.parametrize("book", SETTINGS_BY_BOOK)
def test_plan_matches_reference_sql(comparisons, name, book):
    comparisons[name, book].result()
