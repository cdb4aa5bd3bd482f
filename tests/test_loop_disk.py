"""Test that disk usage does not grow across the iterations of an iterative job."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from textkin.plans import lineage
from textkin.plans.corpus_fit import fit_corpus
from textkin.sources import scratch
from textkin.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    scratch_scope,
)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_iteration_leaves_no_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    checkpointer = IterationCheckpointer(keep=2)
    df = spark.range(1000)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id").repartition(3, "id"))
    assert df.collect() and list_shuffle_files(spark) <= files_before


def test_checkpoints_on_disk_stay_within_retention_limit_during_write(
    spark, monkeypatch
):
    checkpoint_counts = []

    def spy_materialize(df, folder):
        materialized_df = materialize(df, folder)
        checkpoint_counts.append(len(list(scope_dir.iterdir())))
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", spy_materialize)
    with scratch_scope(spark):
        scope_dir = Path(urlparse(create_scratch_folder(spark).path).path).parent
        checkpointer = IterationCheckpointer(keep=2)
        iteration_dfs = [spark.range(1)]
        for _ in range(4):
            iteration_dfs.append(
                checkpointer.advance(iteration_dfs[-1].selectExpr("id + 1 AS id"))
            )
        assert checkpoint_counts == [1, 2, 2, 2] and [
            df.first().id for df in iteration_dfs[-2:]
        ] == [3, 4]


def test_adding_dates_to_vectors_leaves_no_shuffle_files(
    spark, odd_data, odd_output, monkeypatch, set_conf
):
    fit_corpus(spark, odd_data, odd_output)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lineage, "CopyGroups", Mock(side_effect=InterruptedError))
    files_before = list_shuffle_files(spark)
    with pytest.raises(InterruptedError):
        lineage.document_origins(spark, odd_data, odd_output)
    assert list_shuffle_files(spark) <= files_before
