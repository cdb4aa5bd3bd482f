"""Test the persisted stages of the sample study: layout, reuse, restart and run records."""

import csv
import hashlib
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, list_committed_versions
from tests.inputs import make_topic_corpus, write_tables
from textkin.cli import main
from textkin.operators.sampling import draw_samples
from textkin.plans import samples, samples_sql, study
from textkin.plans.run_reports import parallel_time_report, run_count_reconciliation
from textkin.sources.files import Location
from textkin.sources.literals import create_literal_df
from textkin.sources.pair_files import RunSetting, write_results
from textkin.sources.run_log import RunLog
from textkin.sources.scratch import materialize
from textkin.sources.store import MultiTableWriter, StoredTable


def test_samples_select_longest_shortest_and_seeded_random_documents(spark):
    lengths = {"a": 70, "b": 60, "c": 60, "d": 60, "e": 50, "f": 49}
    documents_df = create_literal_df(
        spark,
        [(doc_id, "w " * n) for doc_id, n in lengths.items()],
        "doc_id string, text string",
    )
    random_ids = sorted(
        "abcde", key=lambda doc_id: hashlib.md5(f"5:{doc_id}".encode()).hexdigest()
    )[:2]
    ids_by_sample = {
        "longest_docs": "ab",
        "shortest_docs": "de",
        "random_docs": random_ids,
    }
    expected = [
        (name, doc_id) for name, doc_ids in ids_by_sample.items() for doc_id in doc_ids
    ]
    assert_same_rows(
        draw_samples(documents_df, size=2, seed=5).select("sample_name", "doc_id"),
        expected,
    )


def test_only_stages_downstream_of_change_are_recomputed(spark, tmp_path):
    data_dir = write_tables(tmp_path, corpus=make_topic_corpus(2, 3))
    output_dir = tmp_path / "out"
    samples.tokenize_samples(spark, data_dir, str(output_dir), sample_size=4)
    samples.tokenize_samples(spark, data_dir, str(output_dir), sample_size=4)
    assert list_committed_versions(output_dir) == {
        "samples_4/samples/v00001",
        "samples_4/tokens/v00001",
    }

    write_tables(tmp_path, stopwords=[])
    assert (
        not samples.tokenize_samples(spark, data_dir, str(output_dir), sample_size=4)
        .filter("tokens LIKE '%the%'")
        .isEmpty()
    )
    samples.build_samples(spark, data_dir, str(output_dir), sample_size=4, seed=1)
    assert list_committed_versions(output_dir) == {
        f"samples_4/{stage}/v0000{n}" for stage in ("samples", "tokens") for n in (1, 2)
    }


def test_experiment_resumes_from_last_committed_stage(
    spark, odd_data, tmp_path, monkeypatch
):
    def write_then_fail(*args):
        write_results(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_results", write_then_fail)
        samples.similarity_experiment(spark, odd_data, str(tmp_path))
    versions_before = list_committed_versions(tmp_path)
    assert "alpha/samples_1000/tfidf/vectors/v00001" in versions_before and not any(
        "seq_result" in path for path in versions_before
    )

    resumed_df = samples.similarity_experiment(spark, odd_data, str(tmp_path))
    assert_matches_sql(resumed_df, samples_sql.SIMILARITY_EXPERIMENT, odd_data)
    assert all(
        "seq_result" in path or "run_log" in path
        for path in list_committed_versions(tmp_path) - versions_before
    )
    assert RunLog(Location(spark, tmp_path / "run_log")).read().count() == 48


class TestCommandLineStudy:
    @pytest.fixture(scope="class")
    @classmethod
    def command(cls, spark, odd_data, tmp_path_factory):
        options = "--datasets alpha --sample-size 20 --thresholds 0.3 --n-executors 1 2 --n-slices 2 --output"
        command = [
            "similarity_experiment",
            "--data",
            odd_data,
            *options.split(),
            str(tmp_path_factory.mktemp("study")),
        ]
        main(command)
        return command

    def test_pair_files_are_headerless_and_sorted_by_descending_similarity(
        self, command
    ):
        folder = Path(command[-1], "alpha", "samples_20")
        for result_dir in (
            "seq_result/random_docs/0.3/results_h",
            "mr_result/longest_docs/0.3/2_workers_2_slices",
        ):
            similarities = []
            for file in sorted((folder / result_dir / "v00001").glob("*.csv")):
                with file.open(newline="") as lines:
                    similarities += [float(row[2]) for row in csv.reader(lines)]
            assert len(similarities) > 5 and similarities == sorted(
                similarities, reverse=True
            )

    def test_rerun_writes_nothing(self, command):
        versions_before = list_committed_versions(Path(command[-1]))
        main(command)
        assert list_committed_versions(Path(command[-1])) == versions_before

    def test_reports_read_study_run_log(self, spark, command):
        assert_same_rows(
            run_count_reconciliation(spark, command[-1]).select("status"),
            [("agree",)] * 6,
        )
        assert (
            parallel_time_report(spark, command[-1]).filter("total_time > 0").count()
            == 12
        )


@pytest.mark.parametrize(
    "option", ["--thresholds 0", "--thresholds 0.5 1.5", "--sample-size 0"]
)
def test_rejects_invalid_parameters_before_writing(spark, odd_data, tmp_path, option):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "similarity_experiment",
                "--data",
                odd_data,
                "--output",
                str(tmp_path),
                *option.split(),
            ]
        )
    assert not list(tmp_path.iterdir())


def test_compare_results_counts_and_stores_differences(spark, tmp_path):
    result_sets = {
        "one": [("a", "b", 0.9), ("a", "c", 0.8), ("a", "d", 0.7)],
        "other": [("b", "a", 0.900001), ("a", "c", 0.81), ("b", "d", 0.7)],
    }
    for name, rows in result_sets.items():
        pairs_df = create_literal_df(
            spark, rows, "doc_id_a string, doc_id_b string, similarity double"
        )
        writer = MultiTableWriter(
            [RunSetting("odd 100%", 0.5, False).table(Location(spark, tmp_path / name))]
        )
        write_results(pairs_df.selectExpr("*", f"0 AS {writer.PART}"), writer)
        writer.commit(pairs_df, [{}])
    summary_df = samples.compare_results(
        spark, *[f"{tmp_path}/{name}/seq_result" for name in result_sets], str(tmp_path)
    )
    assert_same_rows(summary_df, [("odd 100%", 0.5, False, 3, 3, 1, 1, 1, False)])
    diff_df = StoredTable(Location(spark, tmp_path / "differing_pairs")).read()
    expected = [("a", "c", "changed"), ("a", "d", "missing"), ("b", "d", "extra")]
    assert_same_rows(diff_df.select("doc_id_a", "doc_id_b", "difference"), expected)


def test_errors_for_missing_results_and_run_records_include_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/seq_result"):
        samples.summarize_results(spark, f"{tmp_path}/seq_result")
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/parallel_runs"):
        parallel_time_report(spark, str(tmp_path))


def test_ignores_results_from_different_seed_in_same_folder(spark, odd_data, tmp_path):
    options = {"output": str(tmp_path), "sample_size": 20}
    samples.prefix_sweep(
        spark, odd_data, seed=1, n_executors=[1], n_slices=[1], **options
    )
    samples.exact_sweep(spark, odd_data, seed=1, thresholds=[0.4], **options)
    assert_same_rows(
        samples.path_agreement(spark, odd_data, **options).select("agree"),
        [(True,)] * 24,
    )
    reloaded_df = samples.pair_files_reload(spark, odd_data, **options)
    assert_matches_sql(
        reloaded_df, with_sample_size(samples_sql.PAIR_FILES_RELOAD, 20), odd_data
    )


def with_sample_size(sql: str, size: int) -> str:
    assert "place <= 1000" in sql
    return sql.replace("place <= 1000", f"place <= {size}")


@pytest.mark.parametrize(
    "name", ["vectorize_samples", "exact_sweep", "prefix_sweep", "first_pair_with_text"]
)
def test_jobs_match_sql_when_sample_is_smaller_than_corpus(
    spark, odd_data, odd_output, name
):
    result_df = getattr(samples, name)(spark, odd_data, odd_output, sample_size=30)
    assert_matches_sql(
        result_df,
        with_sample_size(getattr(samples_sql, name.upper()), 30),
        odd_data,
        may_be_empty=False,
    )


def test_drift_reports_pairs_found_by_only_one_fit(spark, odd_data):
    drift_df = materialize(samples.sample_fit_drift(spark, odd_data, sample_size=24))
    assert_matches_sql(
        drift_df, with_sample_size(samples_sql.SAMPLE_FIT_DRIFT, 24), odd_data
    )
    assert {row.found_by for row in drift_df.collect()} == {
        "both",
        "sample_only",
        "corpus_only",
    }
