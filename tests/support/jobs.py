"""Helpers for running jobs concurrently and capturing the query plans of their writes."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from gradeloom.catalog import JOBS
from gradeloom.definitions import has_definition
from tests.support.tables import collect_rows

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_definition(name)]


def run_jobs_concurrently(
    spark, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future]:
    """Run jobs in a thread pool, since each spends most of its time in query planning."""

    def run_job(name: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


class CapturedPlan(NamedTuple):
    text: str
    files: list[str]


@contextmanager
def capture_plans() -> Iterator[list[CapturedPlan]]:
    """Capture the physical plan and input files of every Parquet write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plan_text = writer._df._jdf.queryExecution().executedPlan().toString()
        plans.append(CapturedPlan(plan_text, writer._df.inputFiles()))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans
