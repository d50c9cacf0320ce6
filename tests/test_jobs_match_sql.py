"""Test that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from lendmill.plans.catalog import discover_jobs
from tests.support import assert_same_rows, run_sql


def _get_jobs_with_sql():
    for name, job in discover_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            yield pytest.param(
                (job, getattr(import_module(sql_module), name.upper())), id=name
            )


@pytest.fixture(scope="module", params=list(_get_jobs_with_sql()))
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Return a future of (job result, SQL result) per dataset. These small jobs finish sooner when run concurrently."""
    job, sql = request.param

    def run_job_and_sql(data_dir):
        return job(spark.newSession(), data_dir).toArrow(), run_sql(data_dir, sql)

    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(run_job_and_sql, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(results, tables):
    actual, expected = results[tables].result()
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(actual, expected)
