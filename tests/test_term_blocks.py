"""Test blockwise term counting and weighting against the TF-IDF definition."""

import math
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from textkin.operators import joins, tfidf
from textkin.sources.scratch import materialize


def fit(spark, documents: list[tuple], group_cols: list[str]):
    cleaned_df = spark.createDataFrame(
        documents, "doc_id int, source string, cleaned array<string>"
    )
    counts_df = materialize(tfidf.count_terms_in_blocks(cleaned_df, group_cols))
    vocabulary_df = materialize(
        tfidf.build_vocabulary(
            tfidf.compute_document_frequencies(counts_df, group_cols), group_cols
        )
    )
    return (
        counts_df,
        vocabulary_df,
        materialize(tfidf.compute_tfidf_vectors(counts_df, vocabulary_df, group_cols)),
    )


def test_term_is_looked_up_once_per_bounded_block(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        joins, "_salted_join", join_spy := Mock(wraps=joins._salted_join)
    )
    counts_df, _, vectors_df = fit(
        spark, [(n, None, ["x", "y", "x"]) for n in range(900)], []
    )
    blocks = counts_df.filter("code IS NULL").groupBy("part", "block").count().collect()
    assert max(n_documents for *_, n_documents in blocks) == 100
    assert (
        join_spy.call_args.args[0].count() == 2 * len(blocks)
        and vectors_df.filter("n_terms = 2").count() == 900
    )


def test_collections_sharing_blocks_are_weighted_independently(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    documents = [
        (n, [None, "", "s"][n % 3], [f"t{n * k % 7}" for k in range(n % 11)])
        for n in range(60)
    ]
    doc_freq = Counter(
        (source, term) for _, source, terms in documents for term in set(terms)
    )
    expected = []
    for doc_id, source, terms in documents:
        raw_weights = {
            term: tf * (math.log(21 / (1 + doc_freq[source, term])) + 1)
            for term, tf in Counter(terms).items()
        }
        expected += [
            (doc_id, term, value / math.hypot(*raw_weights.values()))
            for term, value in raw_weights.items()
        ]

    _, vocabulary_df, vectors_df = fit(spark, documents, ["source"])
    weights_df = tfidf.decode_term_ids(
        tfidf.postings(vectors_df, "doc_id"), vocabulary_df
    )
    assert_same_rows(weights_df.select("doc_id", "term", "weight"), expected)
    assert vectors_df.filter("n_terms = 0 AND vector_length = 0").count() == 6


def test_rows_with_duplicate_keys_merge_into_one_vector(spark):
    *_, vectors_df = fit(spark, [(1, None, ["x"]), (2, None, []), (1, None, ["y"])], [])
    assert sorted(vectors_df.select("doc_id", "weights").collect()) == [
        (1, pytest.approx([0.5**0.5] * 2)),
        (2, []),
    ]
