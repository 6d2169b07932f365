"""Check that every deterministic query returns exactly the same rows as its SQL spec."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from filmloom.registry import get_all_queries
from filmloom.specs import list_spec_names
from tests.support import assert_same_rows, run_sql_spec

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries on an archive concurrently, as one query leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = sorted({item.callspec.params["name"] for item in tests})

    @cache
    def run_queries(archive: str) -> dict:
        def run_query(name: str):
            return QUERIES[name](spark, archive).toArrow()

        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(run_query, name) for name in query_names}

    return run_queries


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_spec_names()]
)
def test_query_matches_sql_spec(results, archive, name):
    assert_same_rows(results(archive)[name].result(), run_sql_spec(archive, name))
