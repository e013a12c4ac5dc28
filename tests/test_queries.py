"""Run every query on complete datasets and compare it with its reference SQL, if any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from doselake import catalog, session
from doselake.operators.joins import BROADCAST_LIMIT_CONF
from doselake.operators.ordered import BUCKET_LIMIT_CONF
from tests.building import write_tables
from tests.comparing import assert_matches_sql, get_sample_dir
from tests.odd_plant import EdgeCasePlantGenerator

QUERIES = catalog.get_queries()

# Force the large-data code paths on small tables: no broadcasts, oversized buckets, split files.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_CONF: "0",
    BUCKET_LIMIT_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "2048",
    "spark.sql.files.maxPartitionNum": "8",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, tmp_path_factory) -> Iterator[str]:
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        with session.defaults(spark, LARGE_DATA_CONF):
            yield EdgeCasePlantGenerator(seed=1).write(tmp_dir)
    else:
        yield (
            get_sample_dir("sf0.001")
            if request.param == "sample"
            else write_tables(tmp_dir)
        )


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each uses only one core on small tables."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(results, data_dir, name):
    result = results[name].result()
    if sql := catalog.get_query_sql(QUERIES[name]):
        assert_matches_sql(result, sql, data_dir)
