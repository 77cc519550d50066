"""Test that every query with reference SQL returns exactly the same rows as that SQL in DuckDB.

Each query runs on the sample tables, and on the edge-case tables using the plans intended for very large inputs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tierfold.queries import get_query_catalogue, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_query_catalogue().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, sample_dir, odd_dir):
    """Yield futures for the selected comparisons, run in a thread pool because one small job leaves most cores idle."""
    setups = {"sample": (spark, sample_dir), "odd": (strained, odd_dir)}

    def compare(name, tables):
        session, folder = setups[tables]
        return assert_matches_sql(
            QUERIES_WITH_SQL[name](session, folder),
            get_reference_sql(QUERIES_WITH_SQL[name]),
            folder,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    # Two empty results match trivially, so every query must return rows on the edge-case tables.
    assert row_count > 0 or tables == "sample"
