"""Check that every job with a DuckDB reference query matches its result on deliberately dirty data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import fieldlake
from fieldlake.cli import get_folder_jobs
from fieldlake.expected_sql import load_expected_sql
from tests.rough_data import write_dirty_copy
from tests.support import to_row_multiset, query_duckdb, sample_dir

JOBS = get_folder_jobs()
JOBS_WITH_SQL = [
    sql_path.stem
    for sql_path in sorted(Path(fieldlake.__file__).parent.glob("*/**/*.sql"))
]


@pytest.fixture(scope="module")
def rough(tmp_path_factory) -> str:
    return write_dirty_copy(sample_dir("sf0.01"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def results(request, spark, rough):
    """Yield futures for each selected job's rows and plan. These small jobs mostly wait, so run them concurrently."""

    def run_job(name: str):
        df = JOBS[name](spark, rough)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_without_python_udfs_or_cross_joins(
    results, rough, name
):
    actual, plan = results[name].result()
    expected = query_duckdb(rough, load_expected_sql(name))
    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert to_row_multiset(actual) == to_row_multiset(expected)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
