"""Test the similarity join against brute force, covering its small-data and large-data strategies."""

import pytest
from pyspark.sql import functions as F

from tests.brute_force import get_dense_corpus
from tests.compare import assert_same_rows
from textkin.functions.tiles import TileSearch, SearchVariant
from textkin.operators import copies, joins, placement, search
from textkin.operators.copies import CopyGroups
from textkin.operators.pairs import (
    PAIR_COLUMNS,
    group_pairs,
    find_matching_documents,
    find_similar_documents,
)
from textkin.operators.placement import TILE_KEY, TilePlacement
from textkin.plans.corpus_fit import fit_corpus


@pytest.fixture(scope="module")
def vectors(spark, odd_data, odd_output):
    return fit_corpus(spark, odd_data, odd_output).vectors


@pytest.fixture(params=["one_shard", "many_shards"])
def small_blocks(request, monkeypatch, many_partitions):
    monkeypatch.setattr(placement, "MAX_BLOCK_POSTINGS", 450)
    monkeypatch.setattr(placement, "MAX_STRIPE_POSTINGS", 400)
    monkeypatch.setattr(placement, "SHARD_ADVANTAGE", 0)
    monkeypatch.setattr(copies, "_COPIES_PER_SALT", 2)
    if request.param == "many_shards":
        monkeypatch.setattr(placement, "SHARD_ADVANTAGE", 1e9)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def pairs_to_rows(pairs: dict) -> list[tuple]:
    return [(*ids, similarity) for ids, similarity in pairs.items()]


@pytest.mark.parametrize(
    "threshold, prune",
    [(0.05, True), (0.3, True), (0.7, True), (1.0, True), (0.5, False)],
)
def test_finds_every_pair_exactly_once(
    vectors, odd_data, small_blocks, threshold, prune
):
    pairs_df = find_similar_documents(vectors, threshold, prune=prune).select(
        *PAIR_COLUMNS
    )
    assert_same_rows(
        pairs_df, pairs_to_rows(get_dense_corpus(odd_data).pairs(threshold))
    )


def test_handles_more_blocks_than_vectors(vectors, odd_data):
    pairs_df = find_similar_documents(
        vectors.filter("doc_id < 'd2'"), 0.3, tasks=25
    ).select(*PAIR_COLUMNS)
    assert_same_rows(
        pairs_df,
        [
            row
            for row in pairs_to_rows(get_dense_corpus(odd_data).pairs(0.3))
            if row[1] < "d2"
        ],
    )


def test_finds_matches_between_two_sets(vectors, odd_data, small_blocks):
    matches_df = find_matching_documents(
        vectors.filter("doc_id < 'd5'"), vectors.filter("doc_id >= 'd5'"), 0.3
    )
    assert_same_rows(
        matches_df,
        [
            row
            for row in pairs_to_rows(get_dense_corpus(odd_data).pairs(0.3))
            if row[0] < "d5" <= row[1]
        ],
    )


def test_pairs_of_large_duplicate_group_are_spread_across_partitions(vectors):
    duplicate_id = F.explode(F.sequence(F.lit(1), F.lit(1500)).cast("array<string>"))
    pairs_df = find_similar_documents(
        vectors.filter("doc_id = '007'").withColumn("doc_id", duplicate_id), 0.9
    )
    partition_sizes = [
        n
        for _, n in pairs_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1500 * 1499 // 2 and max(
        partition_sizes
    ) < 0.5 * sum(partition_sizes)


def test_length_filter_reduces_scoring_and_metrics_count_each_pair_once(
    vectors, odd_data, small_blocks
):
    corpus = get_dense_corpus(odd_data)
    variants = (SearchVariant(0.3), SearchVariant(0.3, length_filter=True, slices=3))
    benchmark = search.benchmark_searches(
        CopyGroups(vectors).originals, TileSearch(variants, count_scored=True)
    )
    baseline, filtered = sorted(benchmark.tallies.collect())
    expected_pairs = corpus.pairs(0.3).keys() & corpus.similar_in_length()
    assert (baseline.n_pairs, filtered.n_pairs) == (
        len(corpus.pairs(0.3)),
        len(expected_pairs),
    )
    assert (
        baseline.n_scored - filtered.n_scored >= baseline.n_pairs - filtered.n_pairs > 0
    )


def make_synthetic_vectors(spark, n_vectors: int):
    """Build unit vectors with 16 common terms and 4 rare ones. The first 400 vectors share their rarest term."""
    common_terms = "transform(sequence(0, 15), place -> place * 10 + pmod(xxhash64(id, place), 10))"
    rare_terms = f"transform(sequence(1, 3), place -> place * {n_vectors} + pmod(xxhash64(id, place), {n_vectors}))"
    return spark.range(n_vectors).selectExpr(
        *("id AS doc_id", "string(id) AS vector_key", "20L AS n_terms", "1L AS copies"),
        f"{common_terms} || {rare_terms} || array(4 * {n_vectors} + if(id < 400, 0, id)) AS terms",
        "array_repeat(sqrt(1 / 20), 20) AS weights",
    )


def test_replication_factor_and_tile_size_stay_bounded_at_high_threshold(
    spark, monkeypatch
):
    for name in ("MIN_BLOCK_POSTINGS", "MAX_BLOCK_POSTINGS", "MAX_STRIPE_POSTINGS"):
        monkeypatch.setattr(placement, name, 4000)
    monkeypatch.setattr(placement, "SHARD_POSTINGS", 2000)
    for n_vectors in (4000, 40_000):
        tile_sizes_df = (
            TilePlacement(make_synthetic_vectors(spark, n_vectors), None, (), 0.9)
            .tiles()
            .groupBy(TILE_KEY)
            .count()
        )
        n_replicas, max_tile_size = tile_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert n_replicas <= 4.3 * n_vectors and 20 * max_tile_size <= 2.5 * 4000


@pytest.mark.parametrize("tasks", [4, 120])
def test_task_count_changes_parallelism_but_not_sharding(spark, tasks):
    tiles_df = TilePlacement(make_synthetic_vectors(spark, 1000), None, (), 0.3).tiles(
        tasks
    )
    assert tiles_df.agg(
        F.count_distinct("task"), F.count_distinct("shard")
    ).first() == (tasks, 1)


def test_large_corpus_placement_is_estimated_from_sample_but_covers_all_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(placement, "MAX_BLOCK_POSTINGS", 4000)
    vectors_df = make_synthetic_vectors(spark, 2000)
    full_placement = TilePlacement(vectors_df, None, (), 0.9)
    monkeypatch.setattr(placement, "JUDGED_VECTORS", 500)
    sampled_placement = TilePlacement(vectors_df, None, (), 0.9)
    assert full_placement.n_shards > 1 and sampled_placement.n_shards == pytest.approx(
        full_placement.n_shards, rel=0.15
    )
    assert (
        sampled_placement.tiles()
        .filter("is_resident")
        .select("b.doc_id")
        .distinct()
        .count()
        == 2000
    )
