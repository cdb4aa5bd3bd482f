"""Test the task-local sparse products against dense matrix multiplication."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textkin.functions import sparse
from textkin.functions.minhash import sample_weighted_terms
from textkin.functions.sparse import BlockIndex, BlockComparison, SparseRows

N_TERMS = 30
TERM_COUNTS_STRATEGY = st.lists(
    st.dictionaries(st.integers(0, N_TERMS - 1), st.integers(1, 9), min_size=1),
    min_size=1,
    max_size=20,
)


def make_unit_vectors(term_counts: list[dict]) -> tuple[np.ndarray, SparseRows]:
    dense = np.array(
        [[row.get(term, 0) for term in range(N_TERMS)] for row in term_counts], float
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    return dense, SparseRows(
        pa.array([row.nonzero()[0] for row in dense]),
        pa.array([row[row > 0] for row in dense]),
    )


@pytest.mark.parametrize(
    "cell_cost", [1e9, -1e9], ids=["filter_and_verify", "multiply_out"]
)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    block=TERM_COUNTS_STRATEGY,
    probes=TERM_COUNTS_STRATEGY,
    threshold=st.sampled_from([0.0, 0.3, 0.5, 0.9, 1.0]),
    slack_ratio=st.sampled_from([0.0, 0.7, 0.99]),
    top_k=st.sampled_from([None, 1, 3]),
    chunk_size=st.sampled_from([3, 64]),
)
def test_matches_equal_dense_product(
    cell_cost, block, probes, threshold, slack_ratio, top_k, chunk_size
):
    (block_matrix, block), (probe_matrix, probes) = make_unit_vectors(
        block
    ), make_unit_vectors(probes + block[:2])
    scores = probe_matrix @ block_matrix.T
    ranked = np.argsort(-scores.round(9), kind="stable")[:, :top_k]
    expected = {
        (p, b)
        for p, row in enumerate(ranked)
        for b in row
        if scores[p, b] > max(threshold - sparse.MARGIN, 0)
    }

    size_overrides = {
        "_PRODUCTS_PER_CHUNK": chunk_size,
        "_CELLS_PER_CHUNK": chunk_size**2,
        "_ROWS_PER_TABLE": chunk_size,
    }
    comparison = BlockComparison(BlockIndex(block), probes)
    actual = []
    with mock.patch.multiple(
        sparse, _CELL_COST=cell_cost, _COMMON_SHARE=0.3, **size_overrides
    ):
        for matches in comparison.matches(
            threshold, threshold * slack_ratio, top_k, shared_terms=True
        ):
            actual += zip(matches.probe_rows, matches.block_rows)
            np.testing.assert_allclose(
                matches.scores,
                scores[matches.probe_rows, matches.block_rows],
                rtol=1e-12,
            )
            term_products = (
                probe_matrix[matches.probe_rows] * block_matrix[matches.block_rows]
            )
            assert (
                matches.n_shared.tolist()
                == np.count_nonzero(term_products, axis=1).tolist()
            )
            assert matches.last_terms.tolist() == [
                np.flatnonzero(row)[-1] for row in term_products
            ]
        for matches in comparison.matches(threshold, threshold * slack_ratio, top_k):
            np.testing.assert_allclose(
                matches.scores,
                scores[matches.probe_rows, matches.block_rows],
                rtol=1e-12,
            )
    assert sorted(actual) == sorted(expected)


def test_term_lookup_handles_widely_spaced_ids():
    boundary = 4 + sparse._DIRECT_TERMS
    indexed_terms = [5, 9, boundary, boundary + 1, 1 << 40]
    missing_terms = [0, 4, 6, boundary - 1, boundary + 2, 1 << 41]
    index = BlockIndex(
        SparseRows(pa.array([indexed_terms]), pa.array([[0.1] * len(indexed_terms)]))
    )
    assert index.codes_of(np.array(indexed_terms + missing_terms)).tolist() == [
        0,
        1,
        2,
        3,
        4,
    ] + [5] * len(missing_terms)


def test_terms_are_sampled_by_squared_weight_and_identically_for_equal_rows():
    dense, rows = make_unit_vectors([{1: 1, 2: 2, 5: 3}, {1: 1, 2: 2, 5: 3}, {7: 1}])
    samples = np.array(list(sample_weighted_terms(rows, range(3000))))
    np.testing.assert_allclose(
        np.bincount(samples[:, 0], minlength=N_TERMS) / 3000, dense[0] ** 2, atol=0.03
    )
    assert (samples[:, 0] == samples[:, 1]).all() and (samples[:, 2] == 7).all()


def test_single_product_below_threshold_is_pruned_before_summing():
    packed = sparse._pack_approx_values(
        np.array([0.125, 0.125, 0.5, 0.125, 0.125]), np.array([7, 3, 5, 7, 9])
    )
    cells, sums = sparse._sum_approx_values(packed, 0.2)
    assert (cells.tolist(), sums.tolist()) == ([5, 7], [0.5, 0.25])


@pytest.mark.parametrize(
    "cell_cost", [1e9, -1e9], ids=["filter_and_verify", "multiply_out"]
)
@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(block=TERM_COUNTS_STRATEGY, probes=TERM_COUNTS_STRATEGY)
def test_supports_per_probe_thresholds(cell_cost, block, probes):
    (block_matrix, block), (probe_matrix, probes) = make_unit_vectors(
        block
    ), make_unit_vectors(probes + block[:2])
    thresholds = np.resize([0.5, 0.0, 0.9, 0.2], len(probes))
    expected = np.argwhere(
        probe_matrix @ block_matrix.T
        > np.maximum(thresholds - sparse.MARGIN, 0)[:, None]
    )
    with mock.patch.multiple(
        sparse, _CELL_COST=cell_cost, _PRODUCTS_PER_CHUNK=16, _CELLS_PER_CHUNK=64
    ):
        chunks = list(
            BlockComparison(BlockIndex(block), probes).matches(
                thresholds, 0.7 * thresholds
            )
        )
    assert (
        sorted(
            [p, b]
            for chunk in chunks
            for p, b in zip(chunk.probe_rows, chunk.block_rows)
        )
        == expected.tolist()
    )


@pytest.mark.parametrize("room", [0, 10_000])
def test_pair_is_scored_once_across_thresholds_while_cache_has_capacity(
    monkeypatch, room
):
    _, rows = make_unit_vectors(
        [{n % 5: 3, 5 + n % 7: 2, 12 + n % 3: 1 + n % 4} for n in range(40)]
    )

    def collect_scored_pairs(comparison: BlockComparison) -> list[tuple]:
        chunks = [
            chunk
            for threshold in (0.5, 0.3, 0.9)
            for chunk in comparison.matches(threshold, 0.7 * threshold, misses=True)
        ]
        return [pair for chunk in chunks for pair in zip(*chunk)]

    expected = collect_scored_pairs(BlockComparison(BlockIndex(rows), rows))
    monkeypatch.setattr(sparse, "_REMEMBERED_PAIRS", room)
    with mock.patch.object(
        BlockComparison,
        "_verified",
        autospec=True,
        side_effect=BlockComparison._verified,
    ) as verify_spy:
        assert (
            collect_scored_pairs(sparse.CachedBlockComparison(BlockIndex(rows), rows))
            == expected
        )
    n_computed = sum(len(call.args[1].scores) for call in verify_spy.call_args_list)
    assert len(set(expected)) < len(expected) and n_computed == len(
        set(expected) if room else expected
    )


def test_quantized_products_are_upper_bounds_of_exact_products():
    weights = np.concatenate(
        [np.geomspace(1e-5, 1, 150), 2 ** (-np.arange(130) / 16) * (1 + 1e-9)]
    )
    a, b = (grid.ravel() for grid in np.meshgrid(weights, weights))
    cells = sparse._GRADED_CELLS - len(a) + np.arange(len(a))
    actual_cells, bounds = sparse._sum_quantized_weights(
        sparse._pack_quantized_weights(a, cells - 7)
        + sparse._pack_quantized_weights(b, np.full(len(b), 7)),
        0.0,
    )
    assert (actual_cells == cells).all() and (bounds >= a * b).all()
    assert (bounds < 1.1 * a * b)[np.minimum(a, b) > 0.005].all()


def test_packed_cell_indices_do_not_overflow_for_wide_block():
    rows = SparseRows(
        pa.array([[n] for n in range(70_000)]), pa.array([[1.0]] * 70_000)
    )
    chunks = list(BlockComparison(BlockIndex(rows), rows).matches(0.5, 0.35))
    assert all((chunk.probe_rows == chunk.block_rows).all() for chunk in chunks)
    assert np.concatenate([chunk.probe_rows for chunk in chunks]).tolist() == list(
        range(70_000)
    )
