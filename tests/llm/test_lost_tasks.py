"""Test that job results are unchanged when tasks fail after doing all their work, including file writes."""

import uuid
from collections.abc import Iterator

import pytest
from pyspark import TaskContext

from tests.llm import brute_force
from tests.llm.documents import assert_rows, read_rows
from textkin.llm import jobs


@pytest.fixture
def lost_tasks(spark, monkeypatch, tmp_path) -> Iterator[None]:
    """Fail the first attempt of every non-empty mapInArrow task after it yields its last row."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            n_rows = 0
            for batch in func(batches):
                n_rows += len(batch)
                yield batch
            if n_rows and TaskContext.get().attemptNumber() == 0:
                (tmp_path / uuid.uuid4().hex).touch()
                raise RuntimeError("this attempt is lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", failing_map_in_arrow)
    yield
    assert any(tmp_path.iterdir()), "no task was lost"


@pytest.mark.parametrize(
    "name, table",
    [
        ("line_quality", "documents"),
        ("near_duplicates", "documents"),
        ("repeated_strings", "documents"),
        ("repeated_sentences", "documents"),
        ("token_files", "documents"),
        ("web_archive", "pages"),
    ],
)
def test_jobs_that_index_rows_or_write_files_tolerate_task_retries(
    spark, odd_folder, vocabularies, lost_tasks, name, table
):
    expected = getattr(brute_force, name)(read_rows(odd_folder, table))
    assert_rows(getattr(jobs, name)(spark, odd_folder), expected)
