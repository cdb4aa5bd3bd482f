"""Test that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from tests.compare import assert_matches_sql
from tests.job_runs import JOBS, REFERENCE_SQL, run_selected_jobs


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_data, tmp_path_factory):
    return run_selected_jobs(
        request, spark, odd_data, tmp_path_factory.mktemp("odd_results")
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_sql_on_edge_case_data(odd_results, odd_data, name):
    assert_matches_sql(
        odd_results[name].result(), REFERENCE_SQL[name], odd_data, may_be_empty=False
    )


@pytest.mark.parametrize("name", ["query_search"])
def test_job_matches_sql_on_typical_data(spark, typical_data, typical_output, name):
    assert_matches_sql(
        JOBS[name](spark, typical_data, typical_output),
        REFERENCE_SQL[name],
        typical_data,
        may_be_empty=False,
    )
