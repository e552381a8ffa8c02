"""Tests that jobs match their reference SQL, where available, on typical, edge-case and empty datasets.

The ``shuffled`` case exercises the code path for very large inputs: broadcast joins are disabled and hot keys are salted.
"""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starlot.jobs import all_jobs, load_reference_sql
from starlot.operators import sizes
from tests.awkward_data import write_edge_case_dataset
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    get_query_plan,
    settings,
    write_dataset,
)

JOBS_WITH_SQL = [name for name, job in all_jobs().items() if load_reference_sql(job)]
JOBS_WITHOUT_SQL = sorted(all_jobs().keys() - set(JOBS_WITH_SQL))


@pytest.fixture(scope="module")
def cases(spark, typical_dir, awkward_dir, tmp_path_factory):
    no_broadcast_session = spark.newSession()
    with settings(
        no_broadcast_session, NO_BROADCAST
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizes, "SAMPLE_FRACTION", 1.0)
        yield {
            "typical": (spark, typical_dir),
            "awkward": (spark, awkward_dir),
            "empty": (spark, write_dataset(tmp_path_factory.mktemp("empty"))),
            "shuffled": (
                no_broadcast_session,
                write_edge_case_dataset(tmp_path_factory.mktemp("shuffled"), seed=2),
            ),
        }


@pytest.fixture(scope="module", params=JOBS_WITH_SQL)
def comparisons(request, cases) -> dict[str, Future]:
    """Run all cases for one job concurrently, since a single case leaves most cores idle."""
    job = all_jobs()[request.param]

    def run_and_compare(session, data_dir):
        result_df = job(session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
        )
        assert_matches_sql(result_df, job, data_dir)

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_and_compare, *case) for name, case in cases.items()
        }


@pytest.mark.parametrize("case", ["typical", "awkward", "empty", "shuffled"])
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, tmp_path, name
):
    assert all_jobs()[name](spark, write_dataset(tmp_path)).collect() == []
