"""Compare each job with its brute-force reference on edge cases, empty tables and a typical corpus."""

import math

import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.documents import assert_rows, read_rows
from textkin.cli import main
from textkin.llm import jobs, jobs_sql


def test_near_duplicates(spark, folder):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.near_duplicates(read_rows(folder))
    ]
    assert_rows(jobs.near_duplicates(spark, folder), expected)


def test_bpe_round_trip(spark, folder, vocabularies):
    assert_rows(
        jobs.bpe_round_trip(spark, folder),
        brute_force.bpe_round_trip(read_rows(folder)),
    )


def test_language_model_scores(spark, folder):
    actual = sorted(
        jobs.language_model_scores(spark, folder).collect(),
        key=lambda row: repr(row[:5]),
    )
    expected = sorted(
        brute_force.compute_base_scores(read_rows(folder)),
        key=lambda row: repr(row[:5]),
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_repeated_strings(spark, folder):
    assert_rows(
        jobs.repeated_strings(spark, folder),
        brute_force.repeated_strings(read_rows(folder)),
    )


def test_token_files(spark, folder, vocabularies):
    assert_rows(
        jobs.token_files(spark, folder), brute_force.token_files(read_rows(folder))
    )


def test_repeated_sentences(spark, folder):
    assert_rows(
        jobs.repeated_sentences(spark, folder),
        brute_force.repeated_sentences(read_rows(folder)),
    )


def test_line_quality(spark, folder):
    assert_rows(
        jobs.line_quality(spark, folder), brute_force.line_quality(read_rows(folder))
    )


def test_source_mix(spark, folder):
    sample = jobs.source_mix(spark, folder)
    expected = [
        (doc[0], doc[3], doc[2], len(brute_force.split_words(doc[1])))
        for doc in read_rows(folder)
    ]
    assert_rows(sample.select("doc_id", "source", "lang", "n_tokens"), expected)
    assert all(
        0 <= row.probability <= 1 and row.kept != 1 - row.probability
        for row in sample.collect()
    )


def test_exact_duplicates(spark, folder):
    assert_rows(
        jobs.exact_duplicates(spark, folder),
        brute_force.exact_duplicates(read_rows(folder)),
    )


def test_web_archive(spark, folder):
    assert_rows(
        jobs.web_archive(spark, folder),
        brute_force.web_archive(read_rows(folder, "pages")),
    )


@pytest.mark.parametrize("name", ["near_duplicates", "exact_duplicates", "web_archive"])
def test_cli_output_matches_reference_sql(spark, typical_data, tmp_path, name):
    main([name, "--folder", typical_data, "--save", str(tmp_path)], [jobs])
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{typical_data}/{table}.parquet'"
            )
        expected = connection.execute(getattr(jobs_sql, name.upper())).fetchall()
    assert_rows(spark.read.parquet(f"{tmp_path}/v00001"), expected)
