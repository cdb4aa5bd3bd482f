"""Test what similarity jobs store and shuffle when searching materialized blocks, as they do on large corpora."""

from collections.abc import Iterator
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql
from tests.disk import own_scratch
from tests.job_runs import REFERENCE_SQL
from textkin.functions.tiles import TileSearch, SearchVariant
from textkin.operators import graph, placement
from textkin.plans import retrieval


@pytest.fixture
def scratch(spark, monkeypatch) -> Iterator[Path]:
    monkeypatch.setattr(placement, "MAX_SHUFFLED_POSTINGS", 0)
    monkeypatch.setattr(placement, "MAX_COPIES", 0)
    with own_scratch(spark) as folder:
        yield folder


def test_spanning_edges_reduce_clique_to_star(spark):
    clique_df = spark.range(400, numPartitions=1).selectExpr(
        "id div 20 AS src", "id % 20 AS dst"
    )
    edges = graph.spanning_edges(clique_df).collect()
    assert len(edges) == 19 and {node for edge in edges for node in edge} == set(
        range(20)
    )
    assert len({dst for _, dst in edges}) == 1


def test_tile_is_not_duplicated_in_memory_during_search(monkeypatch):
    def make_batch(doc_id: int) -> pa.RecordBatch:
        row = {
            "is_resident": doc_id % 2 == 0,
            "task": 0,
            "joins_itself": False,
            "shard": 0,
            "b": {"doc_id": doc_id},
        }
        return pa.RecordBatch.from_pylist([row | {"weights": [0.1] * 10_000}])

    baseline_bytes = pa.total_allocated_bytes()
    monkeypatch.setattr(
        TileSearch, "_search", lambda *_: [pa.total_allocated_bytes() - baseline_bytes]
    )
    (allocated_bytes,) = TileSearch((SearchVariant(0.5),)).run(
        map(make_batch, range(50)), 1, None
    )
    assert allocated_bytes < 1.2 * 50 * make_batch(0).nbytes


def test_judged_documents_are_compared_only_within_query_pool(
    spark, odd_data, odd_output, monkeypatch
):
    monkeypatch.setattr(retrieval, "JUDGMENTS_PER_POOL", 10)
    monkeypatch.setattr(
        retrieval, "group_pairs", search_spy := Mock(wraps=retrieval.group_pairs)
    )
    report_df = retrieval.pair_judgment_agreement(spark, odd_data, odd_output)
    assert_matches_sql(
        report_df,
        REFERENCE_SQL["pair_judgment_agreement"],
        odd_data,
        may_be_empty=False,
    )
    searched_df = search_spy.call_args.args[0].members
    max_pool_size = max(
        size
        for _, size in searched_df.groupBy(search_spy.call_args.kwargs["by"])
        .count()
        .collect()
    )
    assert max_pool_size < searched_df.select("doc_id").distinct().count()


def test_retrieval_quality_searches_only_reported_queries(
    spark, odd_data, odd_output, monkeypatch
):
    monkeypatch.setattr(
        retrieval, "ranked_lists", rank_spy := Mock(wraps=retrieval.ranked_lists)
    )
    reported_ids = {
        row.query_id
        for row in retrieval.retrieval_quality(spark, odd_data, odd_output).collect()
    }
    searched_ids = {row.doc_id for row in rank_spy.call_args.args[1].members.collect()}
    assert searched_ids and searched_ids <= reported_ids
