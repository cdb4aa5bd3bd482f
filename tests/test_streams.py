"""Test streams that fail between writing a batch and committing the checkpoint, and streams that receive new files."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.inputs import make_edge_case_tables, write_table, write_tables
from tests.job_runs import JOBS, REFERENCE_SQL
from textkin.sources.files import Location
from textkin.sources.scratch import materialize
from textkin.sources.store import MergeOnReadTable
from textkin.sources.tables import Tables
from textkin.streaming import feed
from textkin.streaming.tables import stream_clean_text_upsert, stream_run_monitor

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_data, tmp_path, monkeypatch, name
):
    original_merge = MergeOnReadTable.merge

    def merge_then_fail_on_second_batch(table, batch_id, *args):
        original_merge(table, batch_id, *args)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(MergeOnReadTable, "merge", merge_then_fail_on_second_batch)
        JOBS[name](spark, odd_data, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, odd_data, str(tmp_path)), REFERENCE_SQL[name], odd_data
    )


def test_next_run_ingests_new_source_files(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    newest_first = sorted(
        make_edge_case_tables()["corpus_updates"], key=lambda row: row[2]
    )[::-1]
    for name, rows in (("newer", newest_first[:25]), ("older", newest_first[25:])):
        write_table(
            tmp_path / "corpus_updates.parquet" / f"{name}.parquet",
            "corpus_updates",
            rows,
        )
        texts_df = stream_clean_text_upsert(spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(
            texts_df, REFERENCE_SQL["stream_clean_text_upsert"], data_dir
        )


def test_rejects_overwritten_source_file(spark, tmp_path):
    runs = make_edge_case_tables()["parallel_runs"]
    stream_run_monitor(
        spark,
        write_tables(tmp_path, parallel_runs=runs[:1]),
        f"{tmp_path}/out",
        batches=1,
    )
    with pytest.raises(ValueError, match="has changed"):
        stream_run_monitor(
            spark, write_tables(tmp_path, parallel_runs=runs), f"{tmp_path}/out"
        )


@pytest.fixture
def empty_folders(tmp_path):
    for name in ("corpus", "corpus_lines", "corpus_updates", "parallel_runs"):
        (tmp_path / f"{name}.parquet").mkdir()
    return write_tables(tmp_path), f"{tmp_path}/out"


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_source_folder_returns_no_rows_and_pins_settings(
    spark, empty_folders, tmp_path, name
):
    assert JOBS[name](spark, *empty_folders).isEmpty()
    stricter_threshold = {"threshold": 1.0}
    overrides_by_job = {
        "stream_similarity_alerts": [stricter_threshold],
        "stream_recent_pairs": [stricter_threshold, {"days": 1}],
    }
    for overrides in overrides_by_job.get(name, []):
        with pytest.raises(ValueError, match="other settings"):
            JOBS[name](spark, *empty_folders, **overrides)
    if name not in ("stream_corpus_ingest", "stream_run_monitor"):
        write_tables(tmp_path, stopwords=[])
        with pytest.raises(ValueError, match="other settings or word lists"):
            JOBS[name](spark, *empty_folders)


def test_batches_respect_byte_limit_and_clean_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    for file_index in range(6):
        write_table(
            tmp_path / "corpus.parquet" / f"{file_index}.parquet",
            "corpus",
            [(str(file_index),)],
        )
    monkeypatch.setattr(feed, "MAX_BATCH_BYTES_PER_CORE", 1)
    folder = Location(spark, tmp_path / "out")
    scratch_files = []
    stream = feed.arrivals(Tables(spark, str(tmp_path)), "corpus", folder, batches=1)
    feed.process_available_batches(
        stream,
        folder,
        lambda batch_df, _: scratch_files.append(materialize(batch_df).inputFiles()[0]),
    )
    assert len(scratch_files) == 6 and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
