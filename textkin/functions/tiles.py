"""Search one tile of the similarity join: an indexed block of vectors (build side) against its probe side."""

import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textkin.functions import register_pickle_by_value
from textkin.functions.scores import MIN_PASSING_LENGTH_RATIO
from textkin.functions.sparse import (
    BlockIndex,
    BlockComparison,
    Matches,
    CachedBlockComparison,
    SparseRows,
)

register_pickle_by_value(__name__)

# Fraction of the threshold that skipped terms may contribute. Higher values skip more products but leave more
# candidate pairs to verify.
_SLACK_SHARE = 0.7
_PROBES_AT_ONCE = 10_000
_PIECE_BYTES = 4 << 20
_PIECES_PER_INDEX = 8


@dataclass(frozen=True)
class SearchVariant:
    """Settings for one search. With ``length_filter``, pairs with very different vector lengths are never scored.

    A tile's probes are compared in at least ``slices`` batches, which does not affect the result.
    """

    threshold: float
    length_filter: bool = False
    slices: int = 1


class _TileContext(NamedTuple):
    """The task and shard that search a tile, and whether its build side is self-joined there."""

    task: int
    joins_itself: bool
    shard: int = 0
    n_shards: int = 1


@dataclass(frozen=True)
class TileSearch:
    """The search to run on each tile. Every variant runs from scratch so that timings are independent.

    With ``count_scored``, the ``tally`` metrics count every scored pair, not only those that reach the threshold.
    When timings do not matter, ``share_scores`` lets variants with the same filter reuse each other's scores.
    """

    variants: tuple[SearchVariant, ...]
    prune: bool = True
    shared_terms: bool = False
    best: int | None = None
    list_pairs: bool = True
    count_scored: bool = False
    share_scores: bool = False

    def run(
        self, tile: Iterator[pa.RecordBatch], n_shards: int, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Yield each variant's matching pairs, followed by one row with its ``tally`` metrics."""
        build_side, probe_side = _split_by_role(tile)
        if len(build_side):
            context = _TileContext(
                *(
                    build_side[name][0].as_py()
                    for name in ("task", "joins_itself", "shard")
                ),
                n_shards,
            )
            build_side = _sort_by_doc_id(build_side)
            pa.default_memory_pool().release_unused()
            yield from self._search(build_side, probe_side, context, schema)

    def run_blocks(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Like ``run``, for serialized chunks of stored blocks.

        Each build side is indexed once, and the indexing time is added to every variant's timing.
        """
        build_chunks, index_cache = defaultdict(list), {}
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            block_key = (row["collection"].as_py(), row["block"].as_py())
            start_time = time.perf_counter()
            if row["is_resident"].as_py():
                build_chunks[block_key].append(_deserialize_vectors(row["piece"]))
                continue
            if block_key not in index_cache:
                build_side = pa.concat_tables(
                    build_chunks.pop(block_key)
                ).combine_chunks()
                pa.default_memory_pool().release_unused()
                index_cache[block_key] = build_side, _index(build_side)
            (build_side, index), index_seconds = (
                index_cache[block_key],
                time.perf_counter() - start_time,
            )
            context = _TileContext(
                row["task"].as_py(), joins_itself=not row["piece"].is_valid
            )
            probe_side = (
                build_side[:0]
                if context.joins_itself
                else _deserialize_vectors(row["piece"])
            )
            yield from self._search(
                build_side, probe_side, context, schema, index, index_seconds
            )

    def run_nearest(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``best`` matches of each in-memory probe across the stored corpus blocks streamed to it.

        Each probe keeps one top-k list across all blocks, and its k-th score prunes the search of the next block.
        """
        (variant,), top_k_by_block, pending_chunks = (
            self.variants,
            defaultdict(list),
            defaultdict(list),
        )

        def search_pending(block_key: tuple[int, int]) -> None:
            corpus = _sort_by_doc_id(pa.concat_tables(pending_chunks.pop(block_key)))
            pa.default_memory_pool().release_unused()
            index = _index(corpus)
            for top_k in top_k_by_block[block_key]:
                top_k.meet(index, corpus["b"].chunk(0))

        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            block_key, chunk = (
                row["collection"].as_py(),
                row["block"].as_py(),
            ), _deserialize_vectors(row["piece"])
            if row["is_resident"].as_py():
                for probes in chunk.to_batches(_PROBES_AT_ONCE):
                    top_k_by_block[block_key].append(
                        _TopKMatches(probes, variant.threshold, self.best)
                    )
                continue
            pending_chunks[block_key].append(chunk)
            if len(pending_chunks[block_key]) == _PIECES_PER_INDEX:
                search_pending(block_key)
        for block_key in list(pending_chunks):
            search_pending(block_key)
        for top_k in chain.from_iterable(top_k_by_block.values()):
            yield from top_k.pairs(schema)

    def _search(
        self,
        build_side: pa.Table,
        probe_side: pa.Table,
        context: _TileContext,
        schema: pa.Schema,
        index: BlockIndex | None = None,
        index_seconds: float = 0.0,
    ) -> Iterator[pa.RecordBatch]:
        build_docs = build_side["b"].chunk(0)
        n_intra_group = _count_intra_group_pairs(build_side, context)
        if self.share_scores:
            index = index or _index(build_side)
        cache = {}
        for variant_id, variant in enumerate(self.variants):
            seconds = index_seconds
            n_scored = n_intra_group
            n_pairs = n_intra_group
            start_time = time.perf_counter()
            match_batches = self._matches(
                index or _index(build_side),
                build_side,
                probe_side,
                variant,
                context,
                cache,
            )
            for probes, matches in match_batches:
                weights = (
                    _get_copy_counts(probes)[matches.probe_rows]
                    * _get_copy_counts(build_docs)[matches.block_rows]
                )
                is_similar = _round_scores(matches.scores) >= variant.threshold
                n_scored = n_scored + weights.sum()
                n_pairs = n_pairs + weights[is_similar].sum()
                seconds += time.perf_counter() - start_time
                if self.list_pairs:
                    pairs = self._columns(probes, build_docs, matches.take(is_similar))
                    yield _build_result_batch(
                        schema,
                        is_similar.sum(),
                        variant=np.full(is_similar.sum(), variant_id),
                        **pairs,
                    )
                start_time = time.perf_counter()
            metrics = (
                seconds + time.perf_counter() - start_time,
                n_scored,
                n_pairs,
                context.task,
            )
            yield _build_result_batch(
                schema, 1, variant=[variant_id], b=build_docs[:1], tally=[metrics]
            )

    def _columns(
        self, probes: pa.StructArray, build_docs: pa.StructArray, matches: Matches
    ) -> dict:
        columns = {
            "a": probes.take(matches.probe_rows),
            "b": build_docs.take(matches.block_rows),
        }
        term_columns = (
            {"n_shared": matches.n_shared, "last_term_id": matches.last_terms}
            if self.shared_terms
            else {}
        )
        return {**columns, "similarity": matches.scores, **term_columns}

    def _matches(
        self,
        index: BlockIndex,
        build_side: pa.Table,
        probe_side: pa.Table,
        variant: SearchVariant,
        context: _TileContext,
        cache: dict,
    ) -> Iterator[tuple[pa.StructArray, Matches]]:
        """Yield each pair only in the shard of its rarest shared term, and self-join pairs in one direction only."""
        n_self_rows = len(build_side) * context.joins_itself
        shard = context.shard
        n_shards = context.n_shards
        probes = (
            pa.concat_tables([build_side, probe_side]) if n_self_rows else probe_side
        )
        slack = variant.threshold * _SLACK_SHARE * self.prune
        need_terms = self.shared_terms or n_shards > 1

        first_row = 0
        doc_column = "a" if "a" in probes.column_names else "b"
        for batch in probes.to_batches(
            min(_PROBES_AT_ONCE, len(probes) // variant.slices or 1)
        ):
            min_ratio = MIN_PASSING_LENGTH_RATIO * variant.length_filter
            comparison_args = (
                index,
                SparseRows(batch["terms"], batch["weights"]),
                min_ratio,
            )
            if self.share_scores:
                comparison = cache.setdefault(
                    (first_row, len(batch), min_ratio),
                    CachedBlockComparison(*comparison_args),
                )
            else:
                comparison = BlockComparison(*comparison_args)
            for matches in comparison.matches(
                variant.threshold, slack, self.best, need_terms, self.count_scored
            ):
                rows = first_row + matches.probe_rows
                matches = matches.take(
                    (rows >= n_self_rows) | (rows < matches.block_rows)
                )
                yield batch[doc_column], (
                    matches.take(matches.last_terms % n_shards == shard)
                    if n_shards > 1
                    else matches
                )
            first_row += len(batch)


class _TopKMatches:
    """Tracks each probe's top ``best`` corpus matches that reach the threshold, breaking ties by smaller id."""

    def __init__(self, probes: pa.RecordBatch, threshold: float, best: int):
        self._probes = probes
        self._threshold = threshold
        self._best = best
        self._floors = np.full(len(probes), float(threshold))
        self._listed = []

    def meet(self, index: BlockIndex, corpus_docs: pa.StructArray) -> None:
        comparison = BlockComparison(
            index, SparseRows(self._probes["terms"], self._probes["weights"])
        )
        candidates = []
        for matches in comparison.matches(
            self._floors, self._floors * _SLACK_SHARE, self._best
        ):
            probe_rows, block_rows, scores, *_ = matches.take(
                _round_scores(matches.scores) >= self._threshold
            )
            candidates.append(
                pa.table(
                    {
                        "row": probe_rows,
                        "similarity": scores,
                        "b": corpus_docs.take(block_rows),
                    }
                )
            )
        if not candidates:
            return
        pairs = pa.concat_tables(self._listed + candidates)
        rows = pairs["row"].to_numpy()
        scores = pairs["similarity"].to_numpy()
        keys = pa.table(
            {
                "row": rows,
                "distance": -_round_scores(scores),
                "id": pc.struct_field(pairs["b"], "doc_id"),
            }
        )
        order = pc.sort_indices(
            keys.combine_chunks(), [(name, "ascending") for name in keys.column_names]
        ).to_numpy()
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth_indices = order[ranks == self._best - 1]
        self._floors[rows[kth_indices]] = scores[kth_indices]
        self._listed = [pairs.take(order[ranks < self._best])]

    def pairs(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(table.to_batches() for table in self._listed):
            columns = {
                "a": self._probes["a"].take(batch["row"]),
                "b": batch["b"],
                "similarity": batch["similarity"],
            }
            yield _build_result_batch(
                schema, len(batch), variant=np.zeros(len(batch), int), **columns
            )


def _round_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 1e9 + 0.5) / 1e9


def _build_result_batch(
    schema: pa.Schema, size: int, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(size, field.type)) for field in schema],
        schema,
    )


def pack_block(vectors: pa.Table) -> pa.Array:
    """Serialize the document struct, ``terms`` and ``weights`` into one list of binary chunks.

    Term ids are stored as 32-bit integers when they fit.
    """
    vectors = _sort_by_doc_id(vectors) if "b" in vectors.column_names else vectors
    chunks = pa.array(
        map(
            _serialize_vectors,
            vectors.to_batches(len(vectors) * _PIECE_BYTES // vectors.nbytes + 1),
        ),
        pa.binary(),
    )
    return pa.ListArray.from_arrays([0, len(chunks)], chunks)


def _serialize_vectors(vectors: pa.RecordBatch) -> bytes:
    with suppress(pa.ArrowInvalid):
        vectors = _cast_terms(pa.int32(), vectors)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, vectors.schema) as writer:
        writer.write_batch(vectors)
    return sink.getvalue().to_pybytes()


def _deserialize_vectors(piece: pa.BinaryScalar) -> pa.Table:
    return _cast_terms(pa.int64(), pa.ipc.open_stream(piece.as_buffer()).read_all())


def _cast_terms(
    kind: pa.DataType, vectors: pa.Table | pa.RecordBatch
) -> pa.Table | pa.RecordBatch:
    return vectors.set_column(
        vectors.schema.get_field_index("terms"),
        "terms",
        vectors["terms"].cast(pa.list_(kind)),
    )


def _split_by_role(tile: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its build side (``is_resident``) and its probe side.

    Each batch is released as soon as it is split, so the tile is never held in memory twice.
    """
    build_batches, probe_batches = [], []
    for batch in tile:
        build_batches.append(batch.filter(batch["is_resident"]))
        probe_batches.append(batch.filter(pc.invert(batch["is_resident"])))
    return tuple(
        pa.Table.from_batches(filter(len, side), side[0].schema)
        for side in (build_batches, probe_batches)
    )


def _sort_by_doc_id(vectors: pa.Table) -> pa.Table:
    return vectors.take(
        pc.sort_indices(pc.struct_field(vectors["b"], "doc_id"))
    ).combine_chunks()


def _index(vectors: pa.Table) -> BlockIndex:
    return BlockIndex(SparseRows(vectors["terms"], vectors["weights"]))


def _count_intra_group_pairs(build_side: pa.Table, context: _TileContext) -> int:
    """Count this tile's pairs within build-side duplicate groups, using the same sharding rule as for other pairs."""
    if not context.joins_itself:
        return 0
    terms = build_side["terms"].chunk(0)
    copies = _get_copy_counts(build_side["b"].chunk(0))
    rarest_terms = terms.values.to_numpy()[terms.offsets.to_numpy()[1:] - 1]
    return (copies * (copies - 1) // 2)[
        rarest_terms % context.n_shards == context.shard
    ].sum()


def _get_copy_counts(docs: pa.StructArray) -> np.ndarray:
    return docs.field("copies").to_numpy()
