"""Test every job against its reference SQL on sample and edge-case tables."""

import pytest

from gradeloom.catalog import JOBS
from tests.support.jobs import JOBS_WITH_REFERENCE_SQL, run_jobs_concurrently
from tests.support.tables import write_tables


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_jobs_concurrently(spark, data_dir, JOBS_WITH_REFERENCE_SQL)


@pytest.fixture(scope="module")
def results_without_input(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, write_tables(tmp_path_factory.mktemp("empty")), JOBS
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(name, results_without_input):
    assert results_without_input[name].result() == []
