"""Test the stored-block search used for large corpora against brute force and the jobs' reference SQL."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import get_dense_corpus
from tests.compare import assert_same_rows
from tests.job_runs import run_selected_jobs
from tests.test_search import pairs_to_rows, make_synthetic_vectors
from textkin.functions import tiles
from textkin.functions.tiles import TileSearch, SearchVariant
from textkin.operators import block_pairs, placement, search
from textkin.operators.copies import CopyGroups
from textkin.operators.pairs import PAIR_COLUMNS, find_similar_documents
from textkin.operators.placement import TilePlacement
from textkin.plans.corpus_fit import fit_corpus
from textkin.session import with_settings
from textkin.sources.scratch import create_scratch_folder, scratch_scope
from textkin.streaming.similarity import CorpusMatcher


@pytest.fixture(scope="module", autouse=True)
def streamed():
    """Lower the size limits so that small test tables take the large-corpus code path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(placement, "MAX_BLOCK_POSTINGS", 450)
        patch.setattr(placement, "MAX_SHUFFLED_POSTINGS", 0)
        patch.setattr(placement, "MAX_COPIES", 0)
        patch.setattr(block_pairs, "_N_FOLDERS", 2)
        patch.setattr(block_pairs, "_VISITORS_PER_TASK", 2)
        patch.setattr(tiles, "_PIECE_BYTES", 3000)
        yield


@pytest.fixture(scope="module")
def vectors(spark, odd_data, odd_output):
    return fit_corpus(spark, odd_data, odd_output).vectors


@pytest.fixture(scope="module")
def streamed_results(request, spark, odd_data, tmp_path_factory):
    return run_selected_jobs(
        request, spark, odd_data, tmp_path_factory.mktemp("streamed_results")
    )


def test_each_vector_is_shuffled_once_regardless_of_block_count(spark, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BLOCK_POSTINGS", 4000)
    monkeypatch.setattr(placement, "MAX_COPIES", 3)
    assert not TilePlacement(
        make_synthetic_vectors(spark, 400), None, (), 0.3
    ).is_streamed
    for n_vectors in (2000, 10_000):
        tile_placement = TilePlacement(
            make_synthetic_vectors(spark, n_vectors), None, (), 0.3
        )
        n_shuffled, max_task_rows = (
            tile_placement.blocks()
            .groupBy("task")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        assert (
            tile_placement.is_streamed
            and n_shuffled == n_vectors
            and 20 * max_task_rows <= 1.5 * 4000
        )


def test_probe_stores_one_top_k_list_across_all_blocks_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(block_pairs, "_VISITORS_PER_TASK", 64)
    monkeypatch.setattr(block_pairs, "_TASKS_PER_CORE", 0)
    monkeypatch.setattr(tiles, "_PIECES_PER_INDEX", 2)
    monkeypatch.setattr(search, "top_k", top_k_spy := Mock(wraps=search.top_k))
    corpus_df = make_synthetic_vectors(spark, 300)
    terms_by_id = {row.doc_id: set(row.terms) for row in corpus_df.collect()}
    expected = [
        (
            probe_id,
            neighbor_id,
            len(terms_by_id[probe_id] & terms_by_id[neighbor_id]) / 20,
        )
        for probe_id in range(20)
        for neighbor_id in sorted(
            terms_by_id,
            key=lambda doc_id: (
                -len(terms_by_id[probe_id] & terms_by_id[doc_id]),
                doc_id,
            ),
        )[:4]
    ]
    neighbors_df = search.find_nearest(corpus_df.filter("doc_id < 20"), corpus_df, 4)
    assert_same_rows(
        neighbors_df.selectExpr("a.doc_id AS probe", "b.doc_id", "similarity"), expected
    )
    assert top_k_spy.call_args.args[0].count() == len(expected)


@pytest.mark.parametrize("threshold, prune", [(0.05, True), (1.0, True), (0.5, False)])
def test_finds_each_pair_exactly_once(vectors, odd_data, threshold, prune):
    pairs_df = find_similar_documents(vectors, threshold, prune=prune).select(
        *PAIR_COLUMNS
    )
    assert_same_rows(
        pairs_df, pairs_to_rows(get_dense_corpus(odd_data).pairs(threshold))
    )


@pytest.mark.parametrize("tasks", [None, 2])
def test_benchmark_counts_each_pair_once(vectors, odd_data, tasks):
    corpus = get_dense_corpus(odd_data)
    variants = (SearchVariant(0.3), SearchVariant(0.3, length_filter=True, slices=3))
    distinct_vectors_df = CopyGroups(vectors).originals
    tile_search = TileSearch(variants, count_scored=True)
    unfiltered, filtered = sorted(
        search.benchmark_searches(
            distinct_vectors_df, tile_search, tasks=tasks
        ).tallies.collect()
    )
    length_filtered_pairs = corpus.pairs(0.3).keys() & corpus.similar_in_length()
    assert (unfiltered.n_pairs, filtered.n_pairs) == (
        len(corpus.pairs(0.3)),
        len(length_filtered_pairs),
    )
    assert (
        unfiltered.n_scored - filtered.n_scored
        >= unfiltered.n_pairs - filtered.n_pairs
        > 0
    )


def test_only_result_pairs_remain_on_disk(spark):
    with scratch_scope(spark):
        scope_dir = Path(urlparse(create_scratch_folder(spark).path).path).parent
        pairs_df = search.find_pairs(make_synthetic_vectors(spark, 100), 0.3)
        assert len(list(scope_dir.iterdir())) == 1 and pairs_df.count() > 0


def test_spark_conf_is_restored_after_overlapping_overrides(spark):
    key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(key)
    with ExitStack() as stack:
        with with_settings(spark, {key: 1}):
            stack.enter_context(with_settings(spark, {key: 2}))
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key) == original_value


@pytest.mark.parametrize(
    "first_term, bytes_each", [(0, 12), (2**31 - 100, 16), (2**40, 16)]
)
def test_term_ids_are_downcast_when_they_fit(monkeypatch, first_term, bytes_each):
    monkeypatch.setattr(tiles, "_PIECE_BYTES", 50_000)
    row = {"terms": list(range(first_term, first_term + 500)), "weights": [0.1] * 500}
    block = pa.Table.from_pylist([{"b": {"doc_id": n}, **row} for n in range(20)])
    chunks = tiles.pack_block(block).values
    assert (
        pa.concat_tables(map(tiles._deserialize_vectors, chunks)) == block
        and chunks.nbytes // 10_000 == bytes_each
    )


def test_corpus_is_stored_once_across_alert_batches(spark, monkeypatch):
    original_store_blocks = block_pairs._store_blocks
    stored_counts = []

    def spy_store_blocks(vectors, folder):
        stored_counts.append(vectors.filter("holds").count())
        return original_store_blocks(vectors, folder)

    monkeypatch.setattr(block_pairs, "_store_blocks", spy_store_blocks)
    corpus_df = make_synthetic_vectors(spark, 160).drop("copies")
    matcher = CorpusMatcher(corpus_df, 0.9)
    for n in (3, 50):
        update_df = corpus_df.filter(F.col("doc_id") == n).withColumns(
            {"update_id": F.col("doc_id"), "doc_id": F.lit(-1)}
        )
        with scratch_scope(spark):
            assert_same_rows(matcher.alerts(update_df), [(n, -1, 1, n, 1.0)])
    assert sum(stored_counts) == 160
