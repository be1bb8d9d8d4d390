"""Tests that each deterministic catalog query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordertide.queries.catalog import QUERIES
from tests.awkward_tables import write_empty_tables
from tests.comparing import EXPECTED_SQL, QUERIES_WITHOUT_SQL, assert_matches_sql


@pytest.fixture(scope="module")
def data_sets(data_root, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(empty_dir)
    return {"sample": data_root / "sf0.001", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_sets):
    """Submit the selected comparisons to a thread pool, since one small job leaves cores idle."""

    def run_comparison(name, data_set):
        data_dir = data_sets[data_set]
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir)), data_dir, EXPECTED_SQL[name]
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_sql(comparisons, name, data_set):
    comparisons[name, data_set].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, data_sets, name):
    assert QUERIES[name](spark, str(data_sets["empty"])).collect() == []
