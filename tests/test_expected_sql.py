"""Tests that every job with reference SQL produces the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.catalog import load_reference_sql, discover_jobs
from tests.support import LARGE_DATA_CONF, assert_same_table, run_sql, settings

JOBS = {name: job for name, job in discover_jobs().items() if load_reference_sql(job)}

SPARK_CONF_BY_DATASET = {
    "medium_dir": {},
    "awkward_dir": LARGE_DATA_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark):
    """Run the selected jobs' comparisons concurrently on one dataset, since a single small job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def assert_matches_reference(name: str) -> None:
        assert_same_table(
            JOBS[name](spark, data_dir),
            run_sql(data_dir, load_reference_sql(JOBS[name])),
        )

    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        return {
            name: pool.submit(assert_matches_reference, name)
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
