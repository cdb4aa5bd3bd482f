"""Spherical k-means on the TF-IDF vectors, with centroids over the full vocabulary."""

import logging
from itertools import count

import numpy as np

from textkin.functions.dense import VectorBlock
from textkin.functions.minhash import sample_weighted_terms, uniform
from textkin.models.term_matrix import Factors, PassResult, StepFunction, TermMatrix

log = logging.getLogger(__name__)

_SMOOTHING_PASSES = 2
# A document has converged unless its similarity to another centroid exceeds that to its own by this margin.
_CONVERGENCE_MARGIN = 0.001


def fit_clusters(
    matrix: TermMatrix, k: int, unsettled_share: float = 0.04, split_passes: int = 60
) -> Factors:
    """Return each vector's cluster and centroid similarity, the unit-length centroids, and the cluster sizes.

    Iterates until at most ``unsettled_share`` of the documents would be reassigned and no cluster is empty or holds a
    majority. Some corpora cannot be balanced this way, so clusters are split only in the first ``split_passes`` passes.
    After that, every pass improves the assignment until it converges.
    """
    result = init_smoothed_embeddings(matrix, k)
    result = matrix.run(
        _make_assignment_step(k, compute_whitening_matrix(result.gram), {}, seed=0),
        result,
    )
    for iteration in count(1):
        norms = np.sqrt(result.gram.diagonal())
        normalizer = np.diag(1 / np.where(norms > 0, norms, 1))
        splits = (
            _plan_cluster_splits(result.figures[:k])
            if iteration <= split_passes
            else {}
        )
        previous = result
        result = matrix.run(
            _make_assignment_step(k, normalizer, splits, seed=iteration), result
        )
        n_unconverged, n_documents = result.figures[k:]
        if not splits and n_unconverged <= unsettled_share * n_documents:
            break
    if _plan_cluster_splits(previous.figures[:k]):
        log.warning(
            "the clusters have settled with one that is empty or holds most of the documents"
        )
    assignments = matrix.document_values(
        result, lambda _block, _totals, values: values[1:]
    )
    return Factors(
        assignments,
        matrix.term_values(previous, normalizer),
        previous.figures[:k].tolist(),
    )


def init_smoothed_embeddings(matrix: TermMatrix, width: int) -> PassResult:
    """Initialize random embeddings and smooth them over shared terms, so that similar documents start close together."""

    def make_step(transform: np.ndarray | None) -> StepFunction:
        def smooth(block: VectorBlock, totals: np.ndarray | None, _: np.ndarray | None):
            values = (
                block.noise(width) - 0.5
                if totals is None
                else transform @ block.to_documents(totals)
            )
            values /= np.linalg.norm(values, axis=0) + np.finfo(float).tiny
            return values, block.to_terms(values, kind=np.float32), np.empty(0)

        return smooth

    result = matrix.run(make_step(None))
    for _ in range(_SMOOTHING_PASSES):
        result = matrix.run(make_step(compute_whitening_matrix(result.gram)), result)
    return result


def compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the inverse square root of a Gram matrix, which stops one direction from dominating every component."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-6 * eigenvalues[-1]))
    ) @ eigenvectors.T


def _plan_cluster_splits(sizes: np.ndarray) -> dict[int, int]:
    """Given the cluster sizes, map each cluster to split to the cluster that receives about half of its vectors."""
    if sizes.sum() < len(sizes) or len(sizes) <= 2:
        return {}
    ascending = np.argsort(sizes, kind="stable")
    imbalanced = (sizes[ascending] == 0) | (2 * sizes[ascending[::-1]] > sizes.sum())
    return {
        large: small
        for large, small in zip(ascending[::-1][imbalanced], ascending[imbalanced])
        if sizes[large] > 1
    }


def _make_assignment_step(
    k: int, centroid_transform: np.ndarray, splits: dict[int, int], seed: int
) -> StepFunction:
    """Build the assignment step. Document values are the new cluster, old cluster and similarity to the old centroid."""

    def assign(block: VectorBlock, totals: np.ndarray, values: np.ndarray):
        similarities = centroid_transform @ block.to_documents(totals)
        new_labels = similarities.argmax(axis=0)
        old_labels = values[0].astype(int) if seed else new_labels
        old_similarities = similarities[old_labels, np.arange(len(old_labels))]
        unconverged = similarities.max(axis=0) - old_similarities > _CONVERGENCE_MARGIN

        # The random split is keyed on a sampled term, so similar documents tend to end up in the same cluster.
        if splits:
            move_mask = (
                uniform(next(sample_weighted_terms(block.rows, [seed])), -seed) < 0.5
            )
            labels_before_split = new_labels.copy()
            for large, small in splits.items():
                new_labels[(labels_before_split == large) & move_mask] = small

        flat_indices = new_labels[block.rows.owners] * len(block.terms) + block.codes
        sums = np.bincount(
            flat_indices,
            block.rows.weights * block.copies[block.rows.owners],
            k * len(block.terms),
        )
        stats = [
            *np.bincount(new_labels, minlength=k),
            block.copies[unconverged].sum(),
            block.copies.sum(),
        ]
        return (
            np.stack([new_labels, old_labels, old_similarities]),
            sums.reshape(k, -1),
            np.array(stats),
        )

    return assign
