"""Run every job on sample, edge-case and empty tables and compare the result with its SQL specification."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywalk.jobs import find_jobs
from tallywalk.specifications import specification
from tests.helpers import assert_meets_specification, get_physical_plan, sample_dir

JOBS = find_jobs()
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def folder(tables, odd_dir, empty_dir):
    return {"odd": odd_dir, "empty": empty_dir}.get(tables) or sample_dir("sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, tables, folder):
    """Run the selected jobs concurrently, since query planning dominates their runtime on small tables."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"] for params in selected_params if params["tables"] == tables
    ]

    def run_job(job):
        result = job(spark, folder)
        return result.toArrow(), get_physical_plan(result)

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, JOBS[name]) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_specification(results, tables, folder, name):
    result, plan = results[name].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    if specification(JOBS[name]):
        assert_meets_specification(JOBS[name], result, folder)
    elif tables == "empty":
        assert result.num_rows == 0
    if tables == "odd":
        assert result.num_rows > 0
