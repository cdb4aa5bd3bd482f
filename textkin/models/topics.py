"""Probabilistic latent semantic analysis, fitted by expectation-maximisation.

Uses TF-IDF weights rather than raw counts, which keeps the most frequent words from dominating every topic.
Each distinct vector is processed once and weighted by its number of copies.
"""

import numpy as np

from textkin.functions.dense import VectorBlock
from textkin.models.clusters import init_smoothed_embeddings, compute_whitening_matrix
from textkin.models.term_matrix import Factors, StepFunction, TermMatrix

# Initial proportion assigned to a document's most likely topic.
_INITIAL_TOPIC_SHARE = 0.7
_UPDATES_PER_PASS = 2


def fit_topics(matrix: TermMatrix, k: int, tolerance: float = 0.004) -> Factors:
    """Return each vector's topic proportions, each term's per-topic probabilities, and each topic's total mass.

    Iterates until the relative improvement in log-likelihood falls below ``tolerance``.
    """
    result = init_smoothed_embeddings(matrix, k)
    result = matrix.run(
        _make_init_step(k, compute_whitening_matrix(result.gram)), result
    )
    log_likelihood = -np.inf
    improving = True
    while improving:
        result = matrix.run(_make_update_step(result.figures[:k]), result)
        previous_log_likelihood = log_likelihood
        log_likelihood = result.figures[k]
        improving = log_likelihood - previous_log_likelihood > tolerance * abs(
            log_likelihood
        )
    topic_masses = result.figures[:k]
    mixtures = matrix.document_values(
        result, lambda _block, _totals, proportions: proportions
    )
    return Factors(
        mixtures,
        matrix.term_values(result, np.diag(1 / topic_masses)),
        topic_masses.tolist(),
    )


def _make_init_step(k: int, transform: np.ndarray) -> StepFunction:
    def initialize(block: VectorBlock, totals: np.ndarray, _: np.ndarray):
        top_topics = (transform @ block.to_documents(totals)).argmax(axis=0)
        proportions = (1 - _INITIAL_TOPIC_SHARE) / k + _INITIAL_TOPIC_SHARE * (
            np.arange(k)[:, None] == top_topics
        )
        expected_counts = block.to_terms(proportions * block.copies)
        return (
            proportions,
            expected_counts.astype(np.float32),
            expected_counts.sum(axis=1),
        )

    return initialize


def _make_update_step(topic_masses: np.ndarray) -> StepFunction:
    def update(block: VectorBlock, totals: np.ndarray, proportions: np.ndarray):
        probabilities = totals / topic_masses[:, None]
        rows = block.rows

        def predict() -> np.ndarray:
            return sum(
                topic[block.codes] * proportion[rows.owners]
                for topic, proportion in zip(probabilities, proportions)
            )

        for _ in range(_UPDATES_PER_PASS):
            proportions = proportions * block.to_documents(
                probabilities, rows.weights / predict()
            )
            proportions /= proportions.sum(axis=0)
        fitted = predict()
        weights = rows.weights * block.copies[rows.owners]
        expected_counts = probabilities * block.to_terms(proportions, weights / fitted)
        return (
            proportions,
            expected_counts.astype(np.float32),
            np.append(expected_counts.sum(axis=1), weights @ np.log(fitted)),
        )

    return update
