"""Weighted MinHash: sample terms so that similar vectors are likely to get the same sample."""

from collections.abc import Iterable, Iterator

import numpy as np

from textkin.functions import register_pickle_by_value
from textkin.functions.sparse import SparseRows

register_pickle_by_value(__name__)


def _splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer, using the SplitMix64 constants."""
    bits = values.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def uniform(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash each integer to a uniform value in (0, 1), deterministically across tasks."""
    return ((_splitmix64(values, seed) >> 12) + 0.5) / 2**52


def sample_weighted_terms(
    rows: SparseRows, seeds: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each seed, sample one term per row with probability equal to its squared weight. Rows must be non-empty.

    Each term gets one exponential variate shared by all rows. A row picks the term minimizing variate / weight**2.
    """
    terms, codes = np.unique(rows.terms, return_inverse=True)
    inverse_rates = (rows.weights**-2).astype(np.float32)
    # Positive floats sort like their bit patterns, so one integer minimum finds both the smallest time and its term.
    sort_keys = np.empty(len(codes), [("code", "<u4"), ("time", "<f4")])
    sort_keys["code"] = codes
    for seed in seeds:
        exp_variates = -np.log(uniform(terms, seed)).astype(np.float32)
        sort_keys["time"] = exp_variates[codes] * inverse_rates
        yield terms[
            np.minimum.reduceat(sort_keys.view("<u8"), rows.offsets[:-1]).view(
                sort_keys.dtype
            )["code"]
        ]
