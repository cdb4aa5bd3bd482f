"""Test the data shuffled and stored by passes over the document-term matrix."""

import numpy as np
import pyarrow as pa
import pytest

from textkin.functions.dense import pack_array, unpack_arrays
from textkin.models.term_matrix import TermMatrix
from textkin.operators import placement


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(placement, "MAX_BLOCK_POSTINGS", 1000)


def make_topic_vectors(spark, topic_expr: str):
    """Build 2,000 vectors, each with the four terms of its topic. The first term has the highest weight."""
    return spark.range(2000).selectExpr(
        *("id AS doc_id", "string(id) AS vector_key", "4L AS n_terms", "1L AS copies"),
        f"sequence(4 * ({topic_expr}), 4 * ({topic_expr}) + 3) AS terms",
        "array(0.7D, 0.5D, 0.5D, 0.1D) AS weights",
    )


def sum_weights(block, _totals, _values):
    return np.empty(0), block.to_terms(np.ones((1, len(block.rows)))), np.empty(0)


def test_term_totals_are_stored_once_and_available_to_every_block(spark):
    with TermMatrix.of(make_topic_vectors(spark, "id % 2")) as matrix:
        pass_result = matrix.run(sum_weights)
        values = matrix.document_values(
            pass_result, lambda block, totals, _: block.to_documents(totals)
        ).collect()
    assert (
        sum(
            totals.size
            for totals in unpack_arrays(pass_result.messages.toArrow()["totals"])
        )
        == 8
    )
    assert [value for _, (value,) in values] == pytest.approx([1000] * 2000)


@pytest.mark.parametrize("n_held, most_bytes", [(0, 4000), (1, 12_000), (20, 161_000)])
def test_zero_totals_are_packed_as_one_bit_each(n_held, most_bytes):
    totals = np.random.default_rng(0).random((20, 1001)) * (
        (np.arange(20)[:, None] + np.arange(1001)) % 20 < n_held
    )
    (unpacked,) = unpack_arrays(
        pa.array([packed := pack_array(np.asfortranarray(totals))])
    )
    assert np.array_equal(unpacked, totals) and len(packed) < most_bytes
