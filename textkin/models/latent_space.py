"""Truncated singular value decomposition of the TF-IDF matrix, by shifted subspace iteration."""

import numpy as np

from textkin.functions.dense import VectorBlock
from textkin.models.term_matrix import Factors, PassResult, StepFunction, TermMatrix

# Extra dimensions beyond the requested components. Text has many nearly equal singular values, which these help separate.
_N_OVERSAMPLES = 28
_ZERO_TOLERANCE = 1e-11


def fit_latent_space(
    matrix: TermMatrix, components: int, tolerance: float = 0.004
) -> Factors:
    """Return the document and term coordinates along the top singular vectors, and the singular values.

    Iterates until each singular value's relative change is within ``tolerance``. A lower-rank matrix gives fewer components.
    """
    result = matrix.run(_make_iteration_step(width=components + _N_OVERSAMPLES))
    ritz_values, ritz_coeffs = _rayleigh_ritz(result)
    converged = False
    while not converged:
        # Shifting by half the smallest Ritz value best damps the spectrum below it. No shift is needed once the
        # basis covers the matrix's full rank.
        shift = ritz_values[-1] / 2 if len(ritz_values) == len(result.gram) else 0.0
        result = matrix.run(
            _make_iteration_step(
                transform=ritz_coeffs / ritz_values[:, None], shift=shift
            ),
            result,
        )
        previous, (ritz_values, ritz_coeffs) = ritz_values[:components], _rayleigh_ritz(
            result
        )
        current = ritz_values[:components]
        converged = len(current) == len(previous) and np.allclose(
            np.sqrt(current / previous), 1, rtol=0, atol=tolerance
        )
    singular_values = np.sqrt(ritz_values[:components])
    projection = ritz_coeffs[:components] / singular_values[:, None]
    coordinates = matrix.document_values(
        result, lambda block, totals, _: block.to_documents(projection @ totals)
    )
    return Factors(
        coordinates, matrix.term_values(result, projection), singular_values.tolist()
    )


def _make_iteration_step(
    width: int = 0, transform: np.ndarray | None = None, shift: float = 0.0
) -> StepFunction:
    def step(block: VectorBlock, totals: np.ndarray | None, basis: np.ndarray | None):
        # Repeating a row n times is equivalent to scaling it by sqrt(n).
        scale = np.sqrt(block.copies)
        if totals is None:
            basis = block.noise(width) - 0.5
        else:
            basis = transform @ (block.to_documents(totals) * scale - shift * basis)
        return basis, block.to_terms(basis * scale, kind=np.float32), basis @ basis.T

    return step


def _rayleigh_ritz(result: PassResult) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values (squared singular values, descending) and their vectors' coefficients in the pass's basis."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        result.figures.reshape(result.gram.shape)
    )
    nonzero_mask = eigenvalues > _ZERO_TOLERANCE * eigenvalues[-1]
    orthonormal = (eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])).T
    ritz_values, coeffs = np.linalg.eigh(orthonormal @ result.gram @ orthonormal.T)
    nonzero_indices = np.flatnonzero(ritz_values > _ZERO_TOLERANCE * ritz_values[-1])[
        ::-1
    ]
    return ritz_values[nonzero_indices], coeffs[:, nonzero_indices].T @ orthonormal
