import pytest

from skyledger.queries.catalog import all_queries
from tests.support.background import selected_results

EMPTY_INPUT_ROW_COUNTS = {"crawl_audit_log": 1, "staging_profile": 15}

results = pytest.fixture(selected_results, scope="module", name="results")


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", all_queries())
def test_empty_tables_give_empty_results(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
