"""Compare each query that has reference SQL with DuckDB on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import LARGE_DATA_CONF
from tests.comparison import assert_matches_sql
from tests.query_cases import QUERIES_WITH_SQL

SETTINGS_BY_DATA_SET = {"sample": {}, "odd": LARGE_DATA_CONF, "empty": {}}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(query, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dir), data_dir, QUERIES_WITH_SQL[query])

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module:
            query, data_set = (
                test.callspec.params["query"],
                test.callspec.params["data_set"],
            )
            data_dir = request.getfixturevalue(f"{data_set}_dir")
            futures[query, data_set] = pool.submit(
                compare, query, data_dir, SETTINGS_BY_DATA_SET[data_set]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", SETTINGS_BY_DATA_SET)
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, query, data_set):
    comparisons[query, data_set].result()
