"""Multiply a block of sparse vectors by low-dimensional dense matrices inside a Spark task.

Each dense matrix has one row per component and one column per document or term in the block.
"""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from textkin.functions import register_pickle_by_value
from textkin.functions.minhash import uniform
from textkin.functions.sparse import SparseRows

register_pickle_by_value(__name__)


class VectorBlock:
    """A block of distinct vectors, sorted by ``vector_key`` so that results do not depend on input order."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("vector_key")
        self.keys = table["vector_key"]
        self.rows = SparseRows(table["terms"], table["weights"])
        self.copies = table["copies"].to_numpy()
        self._seeds = table["seed"].to_numpy()
        self.terms, self.codes = np.unique(self.rows.terms, return_inverse=True)

    def noise(self, n_components: int) -> np.ndarray:
        """Return deterministic pseudo-random values in (0, 1), one per component and document."""
        return np.stack(
            [uniform(self._seeds, component) for component in range(n_components)]
        )

    def to_documents(
        self, term_values: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the weighted sum of term values for each document."""
        weights = self.rows.weights if weights is None else weights
        return np.stack(
            [
                np.add.reduceat(weights * row[self.codes], self.rows.offsets[:-1])
                for row in term_values
            ]
        )

    def to_terms(
        self,
        document_values: np.ndarray,
        weights: np.ndarray | None = None,
        kind: type = float,
    ) -> np.ndarray:
        """Return, for each term, the weighted sum of values over the documents containing it, as dtype ``kind``."""
        weights = self.rows.weights if weights is None else weights
        sums = (
            np.bincount(self.codes, weights * np.repeat(row, self.rows.sizes))
            for row in document_values
        )
        return np.fromiter(sums, (kind, self.terms.shape), len(document_values))


def pack_array(values: np.ndarray) -> bytes:
    """Serialize an array losslessly. A mostly zero array is stored as its nonzero values, a bitmask and its shape."""
    buffer, is_nonzero = io.BytesIO(), values != 0
    is_sparse = 2 * np.count_nonzero(is_nonzero) < values.size
    for part in (
        (values[is_nonzero], np.packbits(is_nonzero), np.array(values.shape))
        if is_sparse
        else (values,)
    ):
        np.save(buffer, part)
    return buffer.getvalue()


def unpack_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Lazily deserialize a column of packed arrays, skipping nulls."""
    return (_unpack_array(packed.as_py()) for packed in column if packed.is_valid)


def _unpack_array(packed: bytes) -> np.ndarray:
    buffer = io.BytesIO(packed)
    stored_values = np.load(buffer)
    if buffer.tell() == len(packed):
        return stored_values
    bitmask = np.load(buffer)
    values = np.zeros(np.load(buffer), stored_values.dtype)
    values.ravel()[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = stored_values
    return values


def build_term_index(messages: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct terms in the packed ``terms`` column, and each message's indices into them."""
    term_arrays = list(unpack_arrays(messages["terms"]))
    terms, indices = np.unique(np.concatenate(term_arrays), return_inverse=True)
    return terms, np.split(
        indices, np.cumsum([len(term_array) for term_array in term_arrays])[:-1]
    )


def by_term(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms in the packed ``terms`` column, and their ``totals`` in the same order."""
    terms, indices_by_message = build_term_index(messages)
    first_totals = next(unpack_arrays(messages["totals"]))
    totals = np.empty((len(first_totals), len(terms)), first_totals.dtype)
    for indices, message_totals in zip(
        indices_by_message, unpack_arrays(messages["totals"])
    ):
        totals[:, indices] = message_totals
    return terms, totals


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a dense matrix to an Arrow list array with one list per column."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_cols + 1, dtype=np.int32) * n_rows, matrix.T.ravel()
    )
