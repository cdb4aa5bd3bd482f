"""Test full-corpus jobs that are interrupted, rerun or given incremental input."""

import pytest
from tests.compare import assert_matches_sql, assert_same_rows, list_committed_versions
from tests.inputs import write_table
from textkin.plans import lineage, run_reports, run_reports_sql
from textkin.sources.files import Location
from textkin.sources.run_log import RunLog
from textkin.sources.tables import Tables


@pytest.mark.parametrize("job", [lineage.revision_history])
def test_rerun_with_same_input_writes_nothing(spark, odd_data, odd_output, job):
    rows = job(spark, odd_data, odd_output).collect()
    versions_before = list_committed_versions(odd_output)
    assert_same_rows(job(spark, odd_data, odd_output), rows)
    assert list_committed_versions(odd_output) == versions_before


def test_run_log_deduplicates_partial_and_repeated_merges(spark, odd_data, tmp_path):
    subset_df = (
        Tables(spark, odd_data)["parallel_runs"]
        .filter("heuristic")
        .selectExpr("*", "'parallel' AS run_kind")
    )
    RunLog(Location(spark, tmp_path / "run_log")).merge(subset_df, "a piece")
    log_df = run_reports.run_log_merge(spark, odd_data, str(tmp_path))
    assert_matches_sql(log_df, run_reports_sql.RUN_LOG_MERGE, odd_data)
    sample_log_df = run_reports.run_log_merge(
        spark, odd_data, str(tmp_path), sample_name="a/b"
    )
    assert_same_rows(sample_log_df, log_df.filter("sample_name = 'a/b'").collect())
