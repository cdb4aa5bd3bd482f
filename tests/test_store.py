from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from textkin.sources.files import Location, encode_folder_name, decode_folder_name
from textkin.sources.literals import create_literal_df
from textkin.sources.scratch import get_checkpoint_folder, create_scratch_folder
from textkin.sources.store import MergeOnReadTable, StoredTable

EDGE_CASE_NAMES = ["", ".", "..", "_hidden", "a/b", "a=b", "100%", "%", "st*r", "ünï"]


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path / "table [1]")


def test_stage_is_reused_until_fingerprint_changes(spark, folder):
    table = StoredTable(folder)
    table.stage("first", lambda: spark.range(1))
    assert table.stage("first", pytest.fail).read().count() == 1
    assert table.stage("second", lambda: spark.range(2)).read().count() == 2


def test_failed_write_preserves_last_committed_version(spark, folder):
    table = StoredTable(folder)
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.stage(
            "next",
            lambda: spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
        )
    assert table.read().count() == 3
    assert table.stage("next", lambda: spark.range(9)).read().count() == 9


def test_missing_table_error_includes_table_name(folder):
    for table in (StoredTable(folder), MergeOnReadTable(folder)):
        with pytest.raises(FileNotFoundError, match=r"table \[1\]"):
            table.read()


def test_partition_values_round_trip(spark, folder):
    rows = [
        (name, number)
        for number, name in enumerate([None, "007", "x" * 400, *EDGE_CASE_NAMES])
    ]
    stored = StoredTable(folder).write(
        create_literal_df(spark, rows, "name string, number int"), ["name"]
    )
    assert_same_rows(stored.read(), rows)
    for row in rows[:4]:
        assert_same_rows(stored.read(name=row[0]), [row])


def test_batch_merge_is_idempotent_before_and_after_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(MergeOnReadTable, "FAN_IN", 2)
    table = MergeOnReadTable(folder, lambda df: df.agg(F.sum("id").alias("id")))
    for batch_id in (1, 1, 2, 3, 3, 4, 4, 5):
        table.merge(batch_id, lambda: spark.range(batch_id, batch_id + 1))
    assert_same_rows(table.read(), [(15,)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "v00004",
        "v00005",
    }


@pytest.mark.parametrize("value", EDGE_CASE_NAMES)
def test_encoded_folder_name_is_single_visible_segment_and_round_trips(value):
    name = encode_folder_name(value)
    assert "/" not in name and name[0] not in "._" and decode_folder_name(name) == value


def test_scratch_folder_is_under_checkpoint_folder(spark):
    assert create_scratch_folder(spark).path.startswith(get_checkpoint_folder(spark))


def test_checkpoint_folder_is_required_on_cluster():
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(
            mock.Mock(**mock_config, **{"sparkContext.master": "yarn"})
        )
