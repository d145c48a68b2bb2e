"""Check that jobs with reference SQL match its results and use scalable query plans."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadloom.plans.catalog import JOBS
from tests.helpers import assert_same_rows, run_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# The square root in Cramér's V amplifies an error of 1e-16 near zero to 1e-8.
TOLERANCES = {"column_associations": 1e-7}


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def started(request, spark):
    """Submit the selected jobs to a thread pool and yield the input directory and job futures."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["started"] == request.param
    ]

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "awkward_dir":
            # Force the query plans used for large inputs.
            patch.setattr("loadloom.operators.rows.SMALL_BYTES_PER_CORE", 0)
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(started, capsys, name):
    data_dir, futures = started
    result_df, actual = futures[name].result()
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, TOLERANCES.get(name, 1e-9))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    JOBS["fold_summary"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(time_utc" in plan
    assert "ReadSchema: struct<zone_id:bigint,time_utc:timestamp>" in plan
