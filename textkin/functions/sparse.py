"""Compute sparse dot products against one block of vectors inside a Spark task.

Each pair's weight products are summed in the task that computes them. This keeps them out of the shuffle, which
matters because there are thousands of products for each similar pair.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textkin.functions import register_pickle_by_value

register_pickle_by_value(__name__)

# Tolerance applied to bounds so that floating-point error never prunes a valid pair.
MARGIN = 1e-6

_REACH_LEVELS = 16
# Chunk sizes that keep the working arrays in the CPU cache.
_PRODUCTS_PER_CHUNK = 1 << 16
_CELLS_PER_CHUNK = 1 << 20
_ROWS_PER_TABLE = 64
# When a term occurs in this fraction of both sides' rows, dense multiplication is as cheap as scanning its postings.
_COMMON_SHARE = 1 / 16
# Cost of scanning one score matrix cell, relative to multiplying two postings.
_CELL_COST = 1 / 16
# Term ids within this range of a block's smallest id (the most frequent terms) use a direct lookup, not hashing.
_DIRECT_TERMS = 1 << 23
# Maximum number of scores cached per probe batch. Pairs beyond this limit are recomputed on demand.
_REMEMBERED_PAIRS = 1 << 17
# A float32 value and its score matrix cell, packed so that they can be moved and sorted as one 64-bit integer.
_ROUGH = np.dtype([("value", "<f4"), ("cell", "<i4")])
# Quantized 32-bit variant for weights up to 1: the low byte is a log-scale level ("grade") that decodes to an upper
# bound on the value. Adding two such integers adds their cells and multiplies their values.
_GRADES_PER_OCTAVE = 16
_GRADE_VALUES = (1 + 1e-4) * 2 ** (-np.arange(256) / _GRADES_PER_OCTAVE)
_GRADED_CELLS = 1 << 24


class SparseRows:
    """CSR-style view of Arrow term and weight lists: flat arrays, row offsets and sizes, and each entry's row index."""

    def __init__(self, terms: pa.Array, weights: pa.Array):
        self.terms = pc.list_flatten(terms).to_numpy()
        self.weights = pc.list_flatten(weights).to_numpy()
        self.sizes = pc.list_value_length(terms).to_numpy().astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])

    def __len__(self) -> int:
        return len(self.sizes)

    def span(self, first: int, last: int) -> slice:
        """Return the slice of entries for rows ``first`` (inclusive) to ``last`` (exclusive)."""
        return slice(self.offsets[first], self.offsets[last])

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def log_lengths(self) -> np.ndarray:
        """The logarithm of each row's sum of weights."""
        return np.log(np.bincount(self.owners, self.weights, len(self)))

    def reach(self) -> np.ndarray:
        """Return each entry's prefix norm: the L2 norm of its row up to and including that entry."""
        squared_norms = np.cumulative_sum(np.square(self.weights), include_initial=True)
        squared_norms[1:] -= np.repeat(squared_norms[self.offsets[:-1]], self.sizes)
        return np.sqrt(squared_norms[1:], out=squared_norms[1:])


class Matches(NamedTuple):
    """Scored pairs ordered by probe row. Verified pairs also carry their shared term count and last shared term."""

    probe_rows: np.ndarray
    block_rows: np.ndarray
    scores: np.ndarray
    n_shared: np.ndarray | None = None
    last_terms: np.ndarray | None = None

    def take(self, selector: np.ndarray) -> "Matches":
        return Matches(*(column[selector] for column in self if column is not None))

    def near_best(self, best: int, slack: float | np.ndarray) -> "Matches":
        """Keep the pairs that score within ``slack`` of their probe's top ``best``. Scores must be in [0, 1]."""
        sorted_keys = np.sort(2.0 * self.probe_rows - self.scores)
        cutoff_indices = (
            np.minimum(
                np.searchsorted(self.probe_rows, self.probe_rows) + best,
                len(sorted_keys),
            )
            - 1
        )
        return self.take(
            2.0 * self.probe_rows - self.scores
            <= sorted_keys[cutoff_indices] + slack + MARGIN
        )

    def best(self, best: int) -> "Matches":
        """Return each probe's top ``best`` pairs by score rounded to 9 decimals, breaking ties by lowest block row."""
        ranked = self.take(
            np.lexsort(
                (self.block_rows, -np.floor(self.scores * 1e9 + 0.5), self.probe_rows)
            )
        )
        return ranked.take(
            np.arange(len(self.scores))
            - np.searchsorted(self.probe_rows, self.probe_rows)
            < best
        )


class _Visits(NamedTuple):
    """Probe entries in row order, each with the range of its term's posting list to multiply by."""

    owners: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "_Visits":
        return _Visits(*(column[selector] for column in self))

    def of_rows(self, first: int, last: int) -> "_Visits":
        return self.take(slice(*np.searchsorted(self.owners, [first, last])))


_MatchChunks = Iterator[Matches]
# Either a scalar shared by all probes or an array with one value per probe.
_Threshold = float | np.ndarray


def _threshold_for_rows(threshold: _Threshold, rows: np.ndarray | slice) -> _Threshold:
    return threshold[rows] if np.ndim(threshold) else threshold


def _chunks(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split a sequence of items into ``(start, stop)`` ranges that each cost roughly ``budget``."""
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // budget, prepend=-1))
    return pairwise([*starts.tolist(), len(costs)])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    positions = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    positions += np.arange(len(positions))
    return positions


def _pack_approx_values(values: np.ndarray, cells: np.ndarray) -> np.ndarray:
    packed = np.empty(len(cells), _ROUGH)
    packed["value"], packed["cell"] = values, cells
    return packed.view("<i8")


def _sum_approx_values(
    packed: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their sums, skipping the many cells whose only value is below ``least``."""
    packed.sort()
    values, cells = (packed.view(_ROUGH)[name] for name in _ROUGH.names)
    keep_mask = values >= least
    is_duplicate = cells[1:] == cells[:-1]
    keep_mask[1:] |= is_duplicate
    keep_mask[:-1] |= is_duplicate
    filtered = packed.take(np.flatnonzero(keep_mask)).view(_ROUGH)
    return _sum_by_sorted_cell(filtered["cell"], filtered["value"])


def _pack_quantized_weights(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    quantized = np.clip(
        np.log2(weights, dtype=np.float32) * -_GRADES_PER_OCTAVE, 0, 127
    ).astype(np.uint8)
    return cells.astype(np.uint32) << 8 | quantized


def _sum_quantized_weights(
    packed: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bounds on the per-cell sums that ``_sum_approx_values`` computes."""
    packed.sort()
    keep_mask = packed.astype(np.uint8) < int(np.count_nonzero(_GRADE_VALUES >= least))
    is_duplicate = (packed[1:] ^ packed[:-1]) < 256
    keep_mask[1:] |= is_duplicate
    keep_mask[:-1] |= is_duplicate
    filtered = packed.take(np.flatnonzero(keep_mask))
    cells = (filtered >> 8).view(np.int32)
    values = _GRADE_VALUES.take(filtered & 255)
    return _sum_by_sorted_cell(cells, values)


def _sum_by_sorted_cell(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_last = np.ones(len(cells), bool)
    is_last[:-1] = cells[1:] != cells[:-1]
    last_indices = np.flatnonzero(is_last)
    sums = np.cumsum(values, dtype=float).take(last_indices)
    sums[1:] -= sums[:-1].copy()
    return cells[last_indices], sums


def _quantize_bound(prefix_norms: np.ndarray) -> np.ndarray:
    return np.clip((1 - prefix_norms) * _REACH_LEVELS, 0, _REACH_LEVELS - 1).astype(
        np.int64
    )


class BlockIndex:
    """Inverted index over a block's vectors. Each posting list is sorted by quantized prefix norm, descending."""

    def __init__(self, rows: SparseRows):
        encoded = pc.dictionary_encode(rows.terms)
        self.rows = rows
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        # Reserve one extra code for out-of-vocabulary terms; its posting list is empty.
        self.n_codes = len(self.vocabulary) + 1

        slots = self.codes * _REACH_LEVELS + _quantize_bound(rows.reach())
        self._by_term = (
            np.sort(slots << 32 | np.arange(len(slots))) & 0xFFFFFFFF
        ).astype(np.int32)
        self.slot_starts = np.cumsum(
            np.bincount(slots + 1, minlength=self.n_codes * _REACH_LEVELS + 1),
            dtype=np.int32,
        )
        self.list_starts = self.slot_starts[::_REACH_LEVELS].astype(np.int64)
        self.list_sizes = np.diff(self.list_starts)

        # Both ends of the lookup table hold the out-of-vocabulary code, so out-of-range ids are clipped to it.
        terms = self.vocabulary.to_numpy()
        self._base = terms.min() - 1
        is_direct = terms - self._base <= _DIRECT_TERMS
        direct_offsets = terms[is_direct] - self._base
        self._direct = np.full(direct_offsets.max() + 2, self.n_codes - 1, np.int32)
        self._direct[direct_offsets] = np.flatnonzero(is_direct)
        self._far_terms = pa.array(terms[~is_direct])
        self._far_codes = np.append(np.flatnonzero(~is_direct), self.n_codes - 1)

    def codes_of(self, terms: np.ndarray) -> np.ndarray:
        """Look up the dictionary code of each term id."""
        codes = self._direct.take(terms - self._base, mode="clip").astype(np.int64)
        if len(self._far_terms):
            overflow = np.flatnonzero(terms > self._base + _DIRECT_TERMS)
            codes[overflow] = self._far_codes[
                pc.index_in(terms[overflow], self._far_terms).fill_null(-1).to_numpy()
            ]
        return codes

    @cached_property
    def exact_lists(self) -> np.ndarray:
        """All posting lists as full-precision ``row`` and ``weight`` records."""
        postings = np.empty(len(self._by_term), [("row", np.int64), ("weight", float)])
        postings["row"] = self.rows.owners[self._by_term]
        postings["weight"] = self.rows.weights[self._by_term]
        return postings

    @cached_property
    def rough_lists(self) -> np.ndarray:
        """Single-precision posting lists: half the size of ``exact_lists``, and precise enough for pruning."""
        return _pack_approx_values(self.rows.weights, self.rows.owners)[self._by_term]

    @cached_property
    def graded_lists(self) -> np.ndarray:
        """Quantized posting lists: a quarter of the size of ``exact_lists``, with weights rounded up."""
        return _pack_quantized_weights(self.rows.weights, self.rows.owners)[
            self._by_term
        ]


class BlockComparison:
    """Compare a batch of probe vectors with an indexed block, skipping pairs below ``min_length_ratio``."""

    def __init__(
        self, index: BlockIndex, probes: SparseRows, min_length_ratio: float = 0.0
    ):
        self._index = index
        self._probes = probes
        self._least_ratio = min_length_ratio
        self._columns = np.zeros(index.n_codes, np.int32)

    def matches(
        self,
        threshold: _Threshold,
        slack: _Threshold,
        best: int | None = None,
        shared_terms: bool = False,
        misses: bool = False,
    ) -> _MatchChunks:
        """Yield exactly scored pairs that share a term and meet the threshold, optionally the top ``best`` per probe.

        Uses prefix filtering. All vectors order their terms the same way, most frequent first. By the Cauchy-Schwarz
        inequality, the terms up to a given one contribute at most the product of the two prefix norms to a pair's
        score. The terms where that product is below ``slack`` (the frequent ones, with long posting lists) therefore
        contribute less than ``slack`` in total, and are skipped unless a pair scores ``threshold - slack`` without
        them. When frequent terms carry so much weight that this prunes little, scoring all pairs is cheaper and is
        done instead. ``misses`` also includes the candidates that were verified but fell below the threshold.
        """
        index, probes = self._index, self._probes
        min_prefix_norms = _threshold_for_rows(slack, probes.owners) / np.maximum(
            probes.reach(), MARGIN
        )
        entries = np.flatnonzero(min_prefix_norms <= 1)
        visits = self._visits(entries, _quantize_bound(min_prefix_norms[entries]))

        n_cells = len(probes) * len(index.rows)
        pruned_cost = visits.sizes.sum()
        # Quantized weights are too coarse to rank pairs or keep false positives low, and only unit vectors have slack.
        use_quantized = (
            not (best or misses)
            and np.all(slack > 0)
            and 64 * len(index.rows) <= _GRADED_CELLS
        )
        chunks = self._filter_and_verify(visits, threshold, slack, best, use_quantized)
        if not (self._least_ratio or misses) and pruned_cost > n_cells * _CELL_COST:
            codes = index.codes_of(probes.terms)
            n_products = np.bincount(codes, minlength=index.n_codes) * index.list_sizes
            is_common = (n_products > n_cells * _COMMON_SHARE**2) & (
                index.list_sizes > len(index.rows) * _COMMON_SHARE
            )
            if pruned_cost > n_products[~is_common].sum() + n_cells * (
                is_common.sum() * _COMMON_SHARE**2 + _CELL_COST
            ):
                chunks = self._multiply_out(codes, is_common, threshold, best)
        for pairs in chunks:
            pairs = (
                pairs
                if misses
                else pairs.take(
                    pairs.scores
                    >= _threshold_for_rows(threshold, pairs.probe_rows) - MARGIN
                )
            )
            pairs = pairs.best(best) if best else pairs
            if len(pairs.scores):
                yield (
                    self._verified(pairs)
                    if shared_terms and pairs.n_shared is None
                    else pairs
                )

    def _visits(self, entries: np.ndarray, levels: np.ndarray | int) -> _Visits:
        """Look up each probe entry's postings down to the given prefix norm level, dropping entries that have none."""
        index, probes = self._index, self._probes
        slots = index.codes_of(probes.terms[entries]) * _REACH_LEVELS
        starts = index.slot_starts.take(slots)
        sizes = index.slot_starts.take(slots + levels + 1) - starts
        hits = np.flatnonzero(sizes > 0)
        return _Visits(
            probes.owners[entries[hits]],
            probes.weights[entries[hits]],
            starts[hits],
            sizes[hits].astype(int),
        )

    def _listed(
        self, visits: _Visits, posting_lists: np.ndarray, row_shift: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gather the visited packed postings that pass the length filter, and return them with the count per visit."""
        postings = posting_lists.take(_concat_ranges(visits.starts, visits.sizes))
        sizes = visits.sizes
        if not self._least_ratio:
            return postings, sizes
        log_ratios = self._index.rows.log_lengths.take(postings >> row_shift)
        log_ratios -= np.repeat(self._probes.log_lengths[visits.owners], sizes)
        keep_mask = np.abs(log_ratios, out=log_ratios) <= -np.log(self._least_ratio)
        dropped_offsets = np.searchsorted(
            np.flatnonzero(~keep_mask), np.cumulative_sum(sizes, include_initial=True)
        )
        return postings[keep_mask], sizes - np.diff(dropped_offsets)

    def _rough_products(self, visits: _Visits, first: int) -> np.ndarray:
        """Multiply each visit's weight by its postings, packing each product with its (probe, block row) cell."""
        postings, sizes = self._listed(visits, self._index.rough_lists, 32)
        probe_entries = np.repeat(
            _pack_approx_values(
                visits.weights, (visits.owners - first) * len(self._index.rows)
            ),
            sizes,
        ).view(_ROUGH)
        products = postings.view(_ROUGH)
        products["value"] *= probe_entries["value"]
        products["cell"] += probe_entries["cell"]
        return postings

    def _graded_products(self, visits: _Visits, first: int) -> np.ndarray:
        postings, sizes = self._listed(visits, self._index.graded_lists, 8)
        postings += np.repeat(
            _pack_quantized_weights(
                visits.weights, (visits.owners - first) * len(self._index.rows)
            ),
            sizes,
        )
        return postings

    def _filter_and_verify(
        self,
        visits: _Visits,
        threshold: _Threshold,
        slack: _Threshold,
        best: int | None,
        use_quantized: bool,
    ) -> _MatchChunks:
        n_block_rows = len(self._index.rows)
        min_score = threshold - slack - MARGIN
        multiply, aggregate = (
            (self._graded_products, _sum_quantized_weights)
            if use_quantized
            else (self._rough_products, _sum_approx_values)
        )
        # A minimum cost per probe limits the chunk size, so that cell indices do not overflow their bit field.
        min_cost = (
            _PRODUCTS_PER_CHUNK
            // ((_GRADED_CELLS if use_quantized else 1 << 30) // n_block_rows)
            + 1
        )
        costs = np.maximum(
            np.bincount(visits.owners, visits.sizes, len(self._probes)), min_cost
        )
        pending, n_pending = [], 0
        for first, last in _chunks(costs, _PRODUCTS_PER_CHUNK):
            products = multiply(visits.of_rows(first, last), first)
            cells, partial_scores = aggregate(
                products,
                float(np.min(_threshold_for_rows(min_score, slice(first, last)))),
            )
            selected = np.flatnonzero(
                partial_scores
                >= _threshold_for_rows(min_score, first + cells // n_block_rows)
            )
            candidates = Matches(
                *np.divmod(
                    cells[selected] + np.int64(first * n_block_rows), n_block_rows
                ),
                partial_scores[selected]
            )
            pending.append(
                candidates.near_best(
                    best, _threshold_for_rows(slack, candidates.probe_rows)
                )
                if best
                else candidates
            )
            n_pending += len(pending[-1].scores)
            if n_pending >= _PRODUCTS_PER_CHUNK or last == len(self._probes):
                yield self._verified(
                    Matches(
                        *map(np.concatenate, zip(*(chunk[:3] for chunk in pending)))
                    )
                )
                pending, n_pending = [], 0

    def _multiply_out(
        self,
        codes: np.ndarray,
        is_common: np.ndarray,
        threshold: _Threshold,
        best: int | None,
    ) -> _MatchChunks:
        """Score all pairs, using a dense matrix product for common terms and posting lists for the rest."""
        index = self._index
        probes = self._probes
        n_block_rows = len(self._index.rows)
        common_codes = np.flatnonzero(is_common)
        columns = np.cumsum(is_common) - 1
        postings = index.exact_lists.take(
            _concat_ranges(
                index.list_starts[common_codes], index.list_sizes[common_codes]
            )
        )
        block_matrix = np.zeros((len(common_codes), n_block_rows))
        block_matrix[
            np.repeat(columns[common_codes], index.list_sizes[common_codes]),
            postings["row"],
        ] = postings["weight"]
        rare_visits = self._visits(np.flatnonzero(~is_common[codes]), _REACH_LEVELS - 1)

        for first, last in _chunks(
            np.full(len(probes), n_block_rows + len(common_codes)), _CELLS_PER_CHUNK
        ):
            span = probes.span(first, last)
            visits = rare_visits.of_rows(first, last)
            probe_matrix = np.zeros((last - first, len(common_codes)))
            common_entries = span.start + np.flatnonzero(is_common[codes[span]])
            probe_matrix[
                probes.owners[common_entries] - first, columns[codes[common_entries]]
            ] = probes.weights[common_entries]
            scores = probe_matrix @ block_matrix
            for start, stop in _chunks(visits.sizes, _PRODUCTS_PER_CHUNK):
                probe_rows, weights, starts, sizes = visits.take(slice(start, stop))
                postings = index.exact_lists.take(_concat_ranges(starts, sizes))
                cells = (
                    np.repeat((probe_rows - first) * n_block_rows, sizes)
                    + postings["row"]
                )
                np.add.at(
                    scores.ravel(),
                    cells,
                    np.repeat(weights, sizes) * postings["weight"],
                )

            cutoff = np.maximum(
                np.reshape(_threshold_for_rows(threshold, slice(first, last)), (-1, 1))
                - MARGIN,
                0.0,
            )
            if best and best < n_block_rows:
                cutoff = np.maximum(
                    cutoff, np.partition(scores, -best)[:, [-best]] - MARGIN
                )
            cells = np.flatnonzero(scores > cutoff)
            yield Matches(
                *np.divmod(cells + first * n_block_rows, n_block_rows),
                scores.ravel()[cells]
            )

    def _verified(self, candidates: Matches) -> Matches:
        """Compute exact scores and shared term statistics for the candidate pairs from the full vectors."""
        probes, block = self._probes, self._index.rows
        scores = np.zeros(len(candidates.scores))
        n_shared, last_terms = np.zeros((2, len(candidates.scores)), np.int64)
        distinct_probes, pair_starts, probe_indices = np.unique(
            candidates.probe_rows, return_index=True, return_inverse=True
        )
        pair_starts = np.append(pair_starts, len(probe_indices))

        # Scatter a few probes at a time into a dense table over their own terms; all other terms map to column 0.
        for first, last in _chunks(
            probes.sizes[distinct_probes] + _ROWS_PER_TABLE, _ROWS_PER_TABLE**2
        ):
            rows = distinct_probes[first:last]
            entries = _concat_ranges(probes.offsets[rows], probes.sizes[rows])
            codes = self._index.codes_of(probes.terms[entries])
            table = np.zeros((len(rows), len(entries) + 1))
            self._columns[codes] = np.arange(1, len(entries) + 1)
            table[
                np.repeat(np.arange(len(rows)), probes.sizes[rows]),
                self._columns[codes],
            ] = probes.weights[entries]

            all_pairs = np.arange(pair_starts[first], pair_starts[last])
            for start, stop in _chunks(
                block.sizes[candidates.block_rows[all_pairs]], _PRODUCTS_PER_CHUNK
            ):
                pairs = all_pairs[start:stop]
                sizes = block.sizes[candidates.block_rows[pairs]]
                block_entries = _concat_ranges(
                    block.offsets[candidates.block_rows[pairs]], sizes
                )
                cells = np.repeat(
                    (probe_indices[pairs] - first) * table.shape[1], sizes
                )
                weights = table.take(
                    cells + self._columns.take(self._index.codes.take(block_entries))
                )
                shared = np.flatnonzero(weights > 0)
                block_entries = block_entries[shared]
                pair_indices = np.repeat(pairs - pairs[0], sizes)[shared]
                scores[pairs] = np.bincount(
                    pair_indices, weights[shared] * block.weights[block_entries]
                )
                n_shared[pairs] = np.bincount(pair_indices)
                last_terms[pairs] = block.terms[
                    block_entries[np.cumsum(n_shared[pairs]) - 1]
                ]
            self._columns[codes] = 0
        return Matches(
            candidates.probe_rows, candidates.block_rows, scores, n_shared, last_terms
        )


class CachedBlockComparison(BlockComparison):
    """A ``BlockComparison`` that caches verified scores for reuse across searches at different thresholds."""

    def __init__(
        self, index: BlockIndex, probes: SparseRows, min_length_ratio: float = 0.0
    ):
        super().__init__(index, probes, min_length_ratio)
        # Cached cells in ascending order, ending with a sentinel larger than any valid cell.
        self._cells = np.array([len(probes) * len(index.rows)])
        self._known = [np.zeros(1), np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def _verified(self, candidates: Matches) -> Matches:
        requested_cells = (
            candidates.probe_rows * len(self._index.rows) + candidates.block_rows
        )
        positions = np.searchsorted(self._cells, requested_cells)
        cache_misses = np.flatnonzero(self._cells[positions] != requested_cells)
        computed = super()._verified(candidates.take(cache_misses))
        cells = np.insert(
            self._cells, positions[cache_misses], requested_cells[cache_misses]
        )
        columns = [
            np.insert(cached, positions[cache_misses], added)
            for cached, added in zip(self._known, computed[2:])
        ]
        if len(cells) <= _REMEMBERED_PAIRS:
            self._cells, self._known = cells, columns
        positions = np.searchsorted(cells, requested_cells)
        return Matches(
            candidates.probe_rows,
            candidates.block_rows,
            *(column[positions] for column in columns)
        )
