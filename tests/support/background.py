"""Run queries concurrently, since a single query on small tables leaves most cores idle."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skyledger.queries.catalog import all_queries


def selected_results(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit query `name` against fixture `tables` for each selected test in the module."""
    spark = request.getfixturevalue("spark")
    queries = all_queries()
    tests = (test for test in request.session.items if test.module is request.module)
    cases = [test.callspec.params for test in tests]

    def run_query(name, data_dir):
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
