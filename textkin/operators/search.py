"""Exact similarity join.

``TilePlacement`` partitions the vectors into tiles of bounded size, keyed by the terms that remain after pruning. A
task indexes each tile's build side and computes dot products with its probe side, so it emits only fully scored pairs.
When tiling would replicate the vectors many times, materialized blocks are used instead (``map_block_pairs``).

Inputs are deduplicated vectors (``CopyGroups.originals``). In a result, the structs ``a`` and ``b`` hold all columns of
the two sides except ``terms`` and ``weights``. Only vectors with equal values in the ``by`` columns are compared.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textkin.functions.scores import checked_threshold, round_score
from textkin.functions.tiles import TileSearch, SearchVariant
from textkin.operators.block_pairs import ResultReducer, BlockCache, map_block_pairs
from textkin.operators.placement import TILE_KEY, TilePlacement
from textkin.operators.ranking import top_k
from textkin.sources.scratch import materialize

_TALLY = "variant long, tally struct<seconds: double, n_scored: long, n_pairs: long, task: int>"


def find_pairs(
    vectors: DataFrame,
    threshold: float,
    by: Sequence[str] = (),
    *,
    prune: bool = True,
    shared_terms: bool = False,
    length_filter: bool = False,
    tasks: int | None = None,
    condense: ResultReducer | None = None,
) -> DataFrame:
    """Self-join the vectors and return ``a``, ``b`` and ``similarity`` for the pairs that meet the threshold.

    Each pair of distinct vectors appears once, in either order. With ``prune=False``, every shared term of every pair
    is scored, and vectors need not be normalized. ``shared_terms`` adds ``n_shared`` and ``last_term_id``, the last
    term the two have in common. ``length_filter`` skips pairs that fail the length filter before scoring them.
    ``tasks`` sets the number of tasks per collection; it affects neither the result nor the join strategy. If
    ``condense`` is given, it reduces the pairs and its output is materialized and returned; the pairs themselves are
    never written to disk.
    """
    search = TileSearch(
        (SearchVariant(checked_threshold(threshold), length_filter),),
        prune,
        shared_terms,
    )
    return _run_pair_search(partial(_run, search, vectors, None, by, tasks), condense)


def find_matches(
    probes: DataFrame,
    corpus: DataFrame,
    threshold: float,
    by: Sequence[str] = (),
    kept: BlockCache | None = None,
    condense: ResultReducer | None = None,
) -> DataFrame:
    """Return each pair of probe ``a`` and corpus vector ``b`` whose ``similarity`` meets the threshold.

    Searches of the same corpus can share the block cache ``kept``, provided the corpus is a single collection. See
    ``find_pairs`` for ``condense``.
    """
    if kept and by:
        raise ValueError("only the blocks of a single collection can be kept")
    search = TileSearch((SearchVariant(checked_threshold(threshold)),))
    return _run_pair_search(
        partial(_run, search, corpus, probes, by, kept=kept), condense
    )


def find_nearest(
    probes: DataFrame, corpus: DataFrame, k: int, threshold: float = 0.0
) -> DataFrame:
    """Return the ``k`` nearest corpus vectors ``b`` per probe ``a`` that share a term and meet the threshold."""
    top_k_per_tile = _pairs(
        _run(TileSearch((SearchVariant(threshold),), best=k), corpus, probes)
    ).drop("variant")
    return top_k(
        top_k_per_tile,
        ["a.vector_key"],
        [round_score("similarity").desc(), "b.doc_id"],
        k,
    ).drop("rank")


class SearchBenchmark(NamedTuple):
    """Result ``pairs`` and metrics (``tallies``) of several search variants; ``variant`` is the variant's index.

    ``tallies`` has one row per variant and collection. ``n_pairs`` and ``n_scored`` count document pairs, including
    those within a group of duplicates. ``task_seconds`` is the total time that all tasks spent on this variant alone.
    ``longest_seconds`` is the time of the slowest task, which is the wall-clock time when the tasks run in parallel.
    """

    pairs: DataFrame
    tallies: DataFrame


def benchmark_searches(
    vectors: DataFrame,
    search: TileSearch,
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> SearchBenchmark:
    """Partition the vectors once, run several variants of ``find_pairs``, and collect timings and counts for each."""
    results = materialize(_run(search, vectors, None, by, tasks))
    count_aggs = [F.sum(name).alias(name) for name in ("n_pairs", "n_scored")]
    metrics = (
        results.where("tally IS NOT NULL")
        .select(*[f"b.{name}" for name in by], "variant", "tally.*")
        .groupBy(*by, "variant", "task")
        .agg(*count_aggs, F.sum("seconds").alias("seconds"))
        .groupBy(*by, "variant")
        .agg(
            *count_aggs,
            F.sum("seconds").alias("task_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )
    return SearchBenchmark(_pairs(results), metrics)


def _pairs(results: DataFrame) -> DataFrame:
    return results.where("tally IS NULL").drop("tally")


def _run_pair_search(
    run: Callable[..., DataFrame], condense: ResultReducer | None
) -> DataFrame:
    if condense:
        return run(condense=lambda results: condense(_pairs(results).drop("variant")))
    return _pairs(run()).drop("variant")


def _run(
    search: TileSearch,
    corpus: DataFrame,
    probes: DataFrame | None,
    by: Sequence[str] = (),
    tasks: int | None = None,
    kept: BlockCache | None = None,
    condense: ResultReducer | None = None,
) -> DataFrame:
    min_threshold = min(variant.threshold for variant in search.variants)
    placement = TilePlacement(
        corpus, probes, by, least_score=min_threshold if search.prune else 0.0
    )
    partitioned = (
        placement.blocks() if placement.is_streamed else placement.tiles(tasks)
    )
    n_shards = placement.n_shards

    score_ddl = (
        "similarity double" + ", n_shared long, last_term_id long" * search.shared_terms
    )
    pair_schema = partitioned.selectExpr(
        "b AS a" if probes is None else "a", "b"
    ).schema
    schema = StructType(
        [*pair_schema, *StructType.fromDDL(f"{score_ddl}, {_TALLY}")]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    if placement.is_streamed:
        pin_probes = probes is not None and bool(search.best)
        run = partial(
            search.run_nearest if pin_probes else search.run_blocks, schema=arrow_schema
        )
        return map_block_pairs(
            partitioned, probes is None, run, schema, tasks, pin_probes, kept, condense
        )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search.run(batches, n_shards, arrow_schema)

    results = partitioned.groupBy(TILE_KEY).applyInArrow(search_tile, schema)
    return materialize(condense(results)) if condense else results
