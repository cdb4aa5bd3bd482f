"""Validate the output of each pipeline stage against the input it received."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.documents import CONFLICTING_COLUMNS, assert_rows, read_rows
from textkin.llm.mixing import draw_sample
from textkin.sources.scratch import materialize


def expected_ids(stage_name, docs):
    """Return the document IDs that a filtering stage should keep."""
    if stage_name == "quality_rules":
        return [row[0] for row in brute_force.line_quality(docs) if row[7]]
    if stage_name == "exact_dedup":
        return [row[0] for row in brute_force.exact_duplicates(docs) if row[3]]
    return {component for *_, component in brute_force.near_duplicates(docs, 5, "0.8")}


def assert_stage_output(stage_name, input_df, output_df):
    docs = [row[:5] for row in input_df.collect()]
    if stage_name == "bpe_encode":
        assert_rows(
            output_df.drop("n_tokens"),
            [(doc_id, brute_force.token_ids(text)) for doc_id, text, *_ in docs],
        )
        return
    assert output_df.dtypes == input_df.dtypes
    rows = output_df.collect()
    assert all(row[5:] in ((), CONFLICTING_COLUMNS) for row in rows)
    if stage_name == "quality_rules":
        assert all(
            row.n_chars == len(row.text) and "Share this page" not in row.text
            for row in rows
        )
    else:
        assert Counter(row[:5] for row in rows) <= Counter(docs)
    if stage_name == "mix_sources":
        assert 0 < len(rows) < len(docs)
        assert_rows(
            output_df,
            [(row.doc_id,) for row in draw_sample(input_df).collect() if row.kept],
        )
    else:
        assert_rows(output_df, [(doc_id,) for doc_id in expected_ids(stage_name, docs)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, odd_folder, vocabularies, name, stage):
    docs_df = spark.read.parquet(f"{odd_folder}/documents.parquet")
    assert_stage_output(name, docs_df, materialize(stage(spark, docs_df, odd_folder)))


def test_chained_stages_match_full_pipeline_run(spark, typical_data, vocabularies):
    docs_df = spark.read.parquet(f"{typical_data}/documents.parquet")
    row_counts = [len(read_rows(typical_data))]
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, typical_data))
        assert_stage_output(name, input_df, docs_df)
        row_counts.append(docs_df.count())
    assert (
        row_counts[0]
        > row_counts[1]
        > row_counts[2]
        > row_counts[3]
        > row_counts[4]
        == row_counts[5]
    )
    assert sorted(corpus_pipeline.run(spark, typical_data).collect()) == sorted(
        docs_df.collect()
    )


def test_pipeline_handles_empty_input(spark, empty_folder, vocabularies):
    encoded_df = corpus_pipeline.run(spark, empty_folder)
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids"] and encoded_df.isEmpty()
