"""Test that the number of shuffle partitions in a fit scales with corpus size."""

from pyspark.sql import functions as F

from textkin.operators import joins
from textkin.plans.corpus_fit import fit_corpus
from textkin.plans.weights import doc_keywords


def test_vector_partitions_scale_with_corpus_size(
    spark, odd_data, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    vectors_df = fit_corpus(spark, odd_data).vectors
    rows_per_file = [
        n
        for _, n in vectors_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]
    assert (
        max(rows_per_file) < sum(rows_per_file) / 5
        and spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    )


def test_keyword_ranking_partitions_scale_with_corpus_size(
    spark, odd_data, odd_output, many_partitions, monkeypatch
):
    fit_corpus(spark, odd_data, odd_output)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    keywords_df = doc_keywords(spark, odd_data, odd_output)
    rows_per_file = [
        n
        for _, n in keywords_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 5
