"""Test the trained models against dense linear algebra and synthetic corpora with known topics."""

import random
from functools import partial

import numpy as np
import pytest

from tests.brute_force import get_dense_corpus
from tests.compare import assert_same_rows, run_sql
from tests.inputs import BASE_TIMESTAMP, generate_text, make_topic_corpus, write_tables
from textkin.models.clusters import fit_clusters, init_smoothed_embeddings
from textkin.models.term_matrix import TermMatrix
from textkin.operators import placement
from textkin.operators.copies import CopyGroups
from textkin.plans import subjects
from textkin.plans.corpus_fit import fit_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write four topics of twelve documents each, plus an update feed with one unseen document per topic."""
    rng = random.Random(3)
    folder = tmp_path_factory.mktemp("planted")
    updates = [
        (
            topic,
            f"{topic}-new",
            BASE_TIMESTAMP,
            False,
            None,
            generate_text(rng, topic, 90),
        )
        for topic in range(4)
    ]
    return (
        write_tables(folder, corpus=make_topic_corpus(4, 12), corpus_updates=updates),
        f"{folder}/out",
    )


def assert_valid_clusters(rows, corpus, k):
    """Check cluster sizes, similarities and convergence, then return the labels (by matrix row) and centroids."""
    assert sorted(row.doc_id for row in rows) == corpus.ids
    _, labels, similarities = map(np.array, zip(*sorted(rows)))
    assert set(labels) == set(range(k)) and np.bincount(labels).max() <= len(labels) / 2
    sums = np.array(
        [corpus.matrix[labels == cluster].sum(axis=0) for cluster in range(k)]
    )
    centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    centroid_scores = corpus.matrix @ centroids.T
    np.testing.assert_allclose(
        similarities, centroid_scores[np.arange(len(labels)), labels], rtol=1e-9
    )
    assert (centroid_scores.max(axis=1) - similarities <= 0.001).mean() >= 0.95
    return labels, centroids


def test_clusters_converge_and_keep_similar_pairs_together(
    spark, typical_data, typical_output
):
    corpus = get_dense_corpus(typical_data)
    labels, _ = assert_valid_clusters(
        subjects.document_clusters(spark, typical_data, typical_output).collect(),
        corpus,
        20,
    )
    for threshold, min_fraction in ((0.7, 0.8), (1.0, 1.0)):
        assert (
            np.mean(
                [
                    labels[corpus.row[a]] == labels[corpus.row[b]]
                    for a, b in corpus.pairs(threshold)
                ]
            )
            >= min_fraction
        )


def test_k_equal_to_vector_count_gives_deterministic_singleton_clusters(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, corpus=make_topic_corpus(2, 3))
    first, second = (
        subjects.document_clusters(spark, data_dir, k=6).collect() for _ in range(2)
    )
    assert_valid_clusters(first, get_dense_corpus(data_dir), 6)
    assert_same_rows(first, second)


def test_new_documents_are_assigned_to_nearest_stored_centroid(spark, planted):
    corpus = get_dense_corpus(planted[0])
    _, centroids = assert_valid_clusters(
        subjects.document_clusters(spark, *planted, k=4).collect(), corpus, 4
    )
    _, updates = run_sql("SELECT doc_id, text FROM corpus_updates", planted[0])
    scores = {
        doc_id: centroids @ corpus.vector(corpus.count(None, text))
        for doc_id, text in updates
    }
    expected = [
        (doc_id, int(doc_scores.argmax()), float(doc_scores.max()))
        for doc_id, doc_scores in scores.items()
    ]
    assert_same_rows(subjects.assign_new_documents(spark, *planted, k=4), expected)


def test_clusters_converge_without_split_passes(spark, planted, monkeypatch):
    monkeypatch.setattr(
        subjects,
        "fit_clusters",
        partial(fit_clusters, unsettled_share=0.0, split_passes=0),
    )
    _, labels, similarities = map(
        np.array,
        zip(*sorted(subjects.document_clusters(spark, planted[0], k=4).collect())),
    )
    matrix = get_dense_corpus(planted[0]).matrix
    sums = np.array([matrix[labels == cluster].sum(axis=0) for cluster in set(labels)])
    assert (
        (matrix @ sums.T / np.linalg.norm(sums, axis=1)).max(axis=1) - similarities
        <= 0.001
    ).all()


def test_each_shuffle_group_holds_at_most_one_document_block(
    spark, planted, monkeypatch
):
    distinct_vectors = CopyGroups(fit_corpus(spark, *planted).vectors).originals
    monkeypatch.setattr(
        placement,
        "MAX_BLOCK_POSTINGS",
        np.count_nonzero(get_dense_corpus(planted[0]).matrix) // 16 + 1,
    )
    with TermMatrix.of(distinct_vectors) as matrix:
        states = (
            init_smoothed_embeddings(matrix, 2)
            .messages.filter("documents IS NOT NULL")
            .select("block", "shard")
            .collect()
        )
    assert (
        len({shard % 16 for _, shard in states})
        == len({block for block, _ in states})
        == len(states)
        > 12
    )


def test_singular_values(spark, typical_data, typical_output):
    corpus = get_dense_corpus(typical_data)
    exact_values = np.sqrt(np.linalg.eigvalsh(corpus.similarities)[:-21:-1]).tolist()
    expected = [
        (component, value, len(corpus.ids), len(corpus.terms))
        for component, value in enumerate(exact_values, 1)
    ]
    assert_same_rows(
        subjects.latent_semantic_index(spark, typical_data, typical_output),
        expected,
        tolerance=0.01,
    )


def test_low_rank_svd_is_lossless_and_projects_duplicate_onto_original(spark, tmp_path):
    rows = make_topic_corpus(3, 1)
    rows += [
        ("copy", None, rows[0][2]),
        ("sum", None, f"{rows[0][2]} {rows[1][2]}"),
        ("void", None, "the " * 50),
    ]
    data_dir = write_tables(
        tmp_path,
        corpus=rows,
        corpus_updates=[(1, "new", BASE_TIMESTAMP, False, None, rows[2][2])],
    )
    corpus = get_dense_corpus(data_dir)
    output_dir = f"{tmp_path}/out"
    singular_values = [
        row.singular_value
        for row in subjects.latent_semantic_index(spark, data_dir, output_dir).collect()
    ]
    np.testing.assert_allclose(singular_values, np.linalg.svd(corpus.matrix)[1][:3])

    stored_rows = sorted(
        spark.read.parquet(f"{output_dir}/latent_space/documents/v00001").collect()
    )
    coordinates = np.array([row["values"] for row in stored_rows])
    np.testing.assert_allclose(coordinates @ coordinates.T, corpus.similarities)
    projected = [
        row.coordinate
        for row in sorted(
            subjects.place_new_documents(spark, data_dir, output_dir).collect()
        )
    ]
    np.testing.assert_allclose(projected, coordinates[corpus.row["2-0"]])


def test_topic_model_recovers_known_topics(spark, planted):
    rows = subjects.topic_model(spark, *planted, k=8, n_terms=5).collect()
    for doc_id in get_dense_corpus(planted[0]).ids:
        mixture = [row for row in rows if row.doc_id == doc_id]
        assert len(mixture) == 8 and sum(row.share for row in mixture) == pytest.approx(
            1
        )
        top_terms = max(mixture, key=lambda row: row.share).top_terms.split()
        assert {term[:2] for term in top_terms if term.startswith("s")} == {
            f"s{doc_id[0]}"
        }


def test_duplicates_contribute_to_topic_weights(spark, tmp_path):
    corpus = [(f"copy{n}", None, "notice " * 50) for n in range(9)] + [
        ("other", None, "rare " * 50)
    ]
    subjects.topic_model(
        spark, write_tables(tmp_path, corpus=corpus), f"{tmp_path}/out", k=1
    )
    term_weights_df = spark.read.parquet(
        f"{tmp_path}/out/topics/terms/v00001"
    ).selectExpr("term", "`values`[0]")
    assert_same_rows(term_weights_df, [("notice", 0.9), ("rare", 0.1)], tolerance=1e-6)
