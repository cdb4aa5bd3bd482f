"""Check reports and stored side tables against hand-computed expected values."""

from math import log2

import pytest

from tests.compare import assert_same_rows
from tests.inputs import BASE_TIMESTAMP, write_tables
from textkin.plans import retrieval, run_reports


def test_retrieval_quality(spark, tmp_path):
    texts = {
        "best": "apple " * 50,
        "second": "apple pear " * 25,
        "third": "apple pear plum " * 17,
        "far": "fig " * 50,
    }
    grades = {"best": 0, "second": 2, "third": 1, "far": 2}
    data = write_tables(
        tmp_path,
        corpus=[(doc_id, None, text) for doc_id, text in texts.items()],
        search_queries=[("1", "apple"), ("2", "unheard")],
        qrels=[(line, "test", "1", *grade) for line, grade in enumerate(grades.items())]
        + [(9, "test", "2", "far", 1)],
    )
    ndcg = (2 / log2(3) + 1 / 2) / (2 + 2 / log2(3) + 1 / 2)
    expected = [("1", 3, 2, 0.2, 2 / 3, 0.5, ndcg), ("2", 1, 0, 0.0, 0.0, 0.0, 0.0)]
    assert_same_rows(retrieval.retrieval_quality(spark, data), expected)


@pytest.fixture(scope="module")
def recorded(tmp_path_factory):
    """Write sample run tables. Experiment 1 ran both variants at threshold 0.5, experiment 2 at different ones."""
    parallel_cases = [
        (1, False, 0.5, 4, 4, 10, 12.0),
        (1, False, 0.5, 4, 7, 10, 8.0),
        (1, False, 0.5, 8, 4, 10, 4.0),
        (1, True, 0.5, 4, 4, 5, 9.0),
        (2, False, 0.5, 4, 4, 3, 2.0),
        (2, True, 0.9, 4, 4, None, None),
    ]
    parallel_runs = [
        (
            run_id,
            experiment_id,
            "s",
            100,
            *run_fields,
            None,
            None,
            seconds,
            BASE_TIMESTAMP,
        )
        for run_id, (experiment_id, *run_fields, seconds) in enumerate(parallel_cases)
    ]
    exact_runs = [
        (
            run_id,
            1,
            "s",
            100,
            heuristic,
            0.5,
            count,
            None,
            None,
            None,
            seconds,
            BASE_TIMESTAMP,
        )
        for run_id, (heuristic, count, seconds) in enumerate(
            [(False, 10, 20.0), (True, 6, 18.0)]
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        parallel_runs=parallel_runs * 2,
        exact_runs=exact_runs,
    )


def test_time_reports_and_rejected_experiments(spark, recorded, tmp_path):
    exact_df = run_reports.exact_time_report(spark, recorded).select(
        "series", "total_time"
    )
    assert_same_rows(exact_df, [("s", 20.0), ("s (heuristic)", 18.0)])
    parallel_df = run_reports.parallel_time_report(spark, recorded, str(tmp_path))
    expected = [(4, "s", 2, 10.0), (8, "s", 1, 4.0), (4, "s_h", 1, 9.0)]
    assert_same_rows(parallel_df.drop(*run_reports.SETTING), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused_experiments/v00001"), [(2,)]
    )


def test_executor_speedup_and_best_configuration(spark, recorded):
    no_heuristic = "experiment_id = 1 AND NOT heuristic"
    speedup_df = (
        run_reports.executor_speedup(spark, recorded)
        .filter(no_heuristic)
        .select("n_executors", "speedup", "efficiency")
    )
    assert_same_rows(speedup_df, [(4, 1.0, 1.0), (8, 2.5, 1.25)])
    best_config_df = (
        run_reports.best_run_configuration(spark, recorded)
        .filter(no_heuristic)
        .drop(*run_reports.SETTING)
    )
    assert_same_rows(best_config_df, [(8, 4, 4.0, 20.0, 5.0)])


def test_heuristic_time_saving_and_count_reconciliation(spark, recorded):
    expected = [("exact", "s", 0.5, 1, 0.9, 0.6), ("parallel", "s", 0.5, 1, 0.75, 0.5)]
    assert_same_rows(run_reports.heuristic_time_saving(spark, recorded), expected)
    status_df = run_reports.run_count_reconciliation(spark, recorded).select(
        "experiment_id", "heuristic", "status"
    )
    expected = [
        (1, False, "agree"),
        (1, True, "differ"),
        (2, False, "parallel_only"),
        (2, True, "no_counts"),
    ]
    assert_same_rows(status_df, expected)
