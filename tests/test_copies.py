"""Test that identical vectors are grouped without materializing a second copy of the vector table."""

import pytest

from tests.compare import assert_same_rows
from tests.disk import own_scratch, count_stored_rows
from textkin.operators import joins
from textkin.operators.copies import CopyGroups


@pytest.mark.parametrize(
    "broadcast_bytes, n_stored", [(1 << 20, 0), (200, 30), (0, 30)]
)
def test_vectors_without_duplicates_are_not_rewritten(
    spark, monkeypatch, broadcast_bytes, n_stored
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: 1)
    term_expr = "if(id < 30, id % 10, id)"
    vector_exprs = (
        f"string({term_expr}) AS vector_key",
        "1L AS n_terms",
        f"array({term_expr}) AS terms",
        "array(1D) AS weights",
    )
    with own_scratch(spark) as scratch_dir:
        groups = CopyGroups(spark.range(100).selectExpr("id AS doc_id", *vector_exprs))
        expected = [(n, 3, n) for n in range(10)] + [(n, 1, n) for n in range(30, 100)]
        assert_same_rows(
            groups.originals.selectExpr("doc_id", "copies", "terms[0] AS term"),
            expected,
        )
        assert_same_rows(groups.first_copies(2), [(str(n % 10), n) for n in range(20)])
        assert count_stored_rows(scratch_dir, "terms") == n_stored
