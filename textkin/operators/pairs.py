"""Find and score similar document pairs from vector tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.functions.scores import (
    array_sum,
    term_contributions,
    count_unordered_pairs,
)
from textkin.operators.block_pairs import ResultReducer
from textkin.operators.copies import (
    CopyGroups,
    flat_pairs,
    expand_to_document_pairs,
    expand_flat_pairs,
    same_group,
)
from textkin.operators.joins import lookup, repartition_for_compute
from textkin.operators.search import find_matches, find_pairs
from textkin.sources.scratch import materialize

PAIR_COLUMNS = ("doc_id_a", "doc_id_b", "similarity")


def group_pairs(
    groups: CopyGroups,
    threshold: float,
    condense: ResultReducer | None = None,
    **search: object,
) -> DataFrame:
    """Return the pairs of duplicate groups that meet the threshold, with their document pair count ``n_pairs``.

    A group with multiple documents is also paired with itself. See ``find_pairs`` for ``condense`` and ``search``.
    """

    def add_intra_group_pairs(inter_group_pairs: DataFrame) -> DataFrame:
        n_pairs = F.when(same_group(), count_unordered_pairs("a.copies")).otherwise(
            F.col("a.copies") * F.col("b.copies")
        )
        return inter_group_pairs.union(
            groups.inner_pairs().select(inter_group_pairs.columns)
        ).withColumn("n_pairs", n_pairs)

    if condense:
        return find_pairs(
            groups.originals,
            threshold,
            condense=lambda pairs: condense(add_intra_group_pairs(pairs)),
            **search,
        )
    return add_intra_group_pairs(find_pairs(groups.originals, threshold, **search))


def to_document_pairs(pairs: DataFrame, groups: CopyGroups) -> DataFrame:
    """Expand ``group_pairs`` output into document pairs, with ``doc_id_a < doc_id_b`` and both vector lengths."""
    return _canonicalize_pairs(
        expand_to_document_pairs(pairs, groups, groups, ["vector_length"])
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    length_cols = {
        "length_a": F.expr("if(doc_id_a < doc_id_b, vector_length_a, vector_length_b)"),
        "length_b": F.expr("if(doc_id_a < doc_id_b, vector_length_b, vector_length_a)"),
    }
    ordered_cols = (
        length_cols if "vector_length_a" in pairs.columns else {}
    ) | ordered_id_columns()
    pairs = pairs.filter("doc_id_a < doc_id_b OR NOT same_group")
    return pairs.withColumns(ordered_cols).drop(
        "same_group", "vector_length_a", "vector_length_b", "n_pairs"
    )


def ordered_id_columns() -> dict[str, Column]:
    """Return expressions for a pair's two id columns, with the smaller id first."""
    return {
        "doc_id_a": F.expr("least(doc_id_a, doc_id_b)"),
        "doc_id_b": F.expr("greatest(doc_id_a, doc_id_b)"),
    }


def find_similar_documents(
    vectors: DataFrame,
    threshold: float,
    by: Sequence[str] = (),
    include_lengths: bool = True,
    **search: object,
) -> DataFrame:
    """Return all document pairs within each collection whose cosine similarity meets the threshold.

    The output has the ``by`` columns, ``PAIR_COLUMNS``, any columns requested from ``find_pairs`` via ``search`` and,
    if ``include_lengths`` is set, ``length_a`` and ``length_b``. All collections are searched together, in balanced
    tiles regardless of collection size.
    """
    groups = CopyGroups(vectors, by)
    carry_cols = ["vector_length"] * include_lengths

    def flatten(pairs: DataFrame) -> DataFrame:
        return flat_pairs(
            pairs.drop("n_pairs").select("*", *[f"a.{name}" for name in by]), carry_cols
        )

    return _canonicalize_pairs(
        expand_flat_pairs(
            group_pairs(groups, threshold, flatten, by=by, **search),
            groups,
            groups,
            carry_cols,
        )
    )


def find_matching_documents(
    probes: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of a probe (``doc_id_a``) and a corpus document (``doc_id_b``) that meet the threshold."""
    probe_groups = CopyGroups(probes)
    corpus_groups = CopyGroups(corpus)
    matches = find_matches(
        probe_groups.originals, corpus_groups.originals, threshold, condense=flat_pairs
    )
    return expand_flat_pairs(matches, probe_groups, corpus_groups).select(*PAIR_COLUMNS)


def find_incremental_pairs(
    vectors: DataFrame, is_new_col: str, threshold: float
) -> DataFrame:
    """Return similar pairs with at least one document flagged by ``is_new_col``, without comparing old to old."""
    new_groups = CopyGroups(vectors.filter(is_new_col))
    all_groups = CopyGroups(vectors)
    matches = find_matches(
        new_groups.originals,
        all_groups.originals,
        threshold,
        condense=partial(flat_pairs, carry=[is_new_col]),
    )
    return deduplicate_pairs(
        expand_flat_pairs(matches, new_groups, all_groups, [is_new_col]),
        f"{is_new_col}_b",
    )


def deduplicate_pairs(matches: DataFrame, b_is_probe: str) -> DataFrame:
    """Deduplicate matches into pairs with ``doc_id_a < doc_id_b``.

    Two probes match in both directions, so only the match from the smaller id is kept.
    """
    return matches.filter(f"NOT {b_is_probe} OR doc_id_a < doc_id_b").withColumns(
        ordered_id_columns()
    )


def with_vector(df: DataFrame, vectors: DataFrame, name: str, **keys: str) -> DataFrame:
    """Add a ``struct(terms, weights)`` column. ``keys`` maps each join key in ``vectors`` to its column in ``df``."""
    key_cols = [F.col(vector_col).alias(df_col) for vector_col, df_col in keys.items()]
    return lookup(
        df,
        vectors.select(*key_cols, F.struct("terms", "weights").alias(name)),
        list(keys.values()),
    )


def score_pairs(
    pairs: DataFrame,
    vectors_a: DataFrame,
    keys_a: dict,
    vectors_b: DataFrame,
    keys_b: dict,
) -> DataFrame:
    """Add ``similarity`` and ``n_shared`` to the given pairs, with no threshold. See ``with_vector`` for the keys."""
    scored = repartition_for_compute(
        materialize(pairs), *keys_a.values(), *keys_b.values()
    )
    scored = with_vector(
        with_vector(scored, vectors_a, "vector_a", **keys_a),
        vectors_b,
        "vector_b",
        **keys_b,
    )
    scored = scored.select(
        *pairs.columns,
        F.map_values(term_contributions("vector_a", "vector_b")).alias("products"),
    )
    n_shared = F.size("products").cast("long").alias("n_shared")
    return scored.select(
        *pairs.columns, array_sum("products").alias("similarity"), n_shared
    )
