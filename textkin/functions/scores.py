"""Similarity score comparisons and expressions over stored vectors. Columns are passed as SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLDS = (0.3, 0.5, 0.7, 0.9)
MIN_LENGTH_RATIO = 0.5
# Smallest ratio that still exceeds MIN_LENGTH_RATIO after rounding to 9 decimals.
MIN_PASSING_LENGTH_RATIO = MIN_LENGTH_RATIO + 0.5e-9


def validate_thresholds(thresholds: Iterable[float]) -> list[float]:
    """Deduplicate thresholds, preserving order. Raise ``ValueError`` if there are none or any is outside (0, 1]."""
    distinct = list(dict.fromkeys(map(checked_threshold, thresholds)))
    if not distinct:
        raise ValueError("no threshold was given")
    return distinct


def checked_threshold(threshold: float) -> float:
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must lie in (0, 1], got {threshold}")
    return float(threshold)


def _round_score_sql(score: str) -> str:
    # Use plain arithmetic, because ``round`` allocates a decimal object for every value.
    return f"(floor(({score}) * 1e9 + 0.5D) / 1e9)"


def round_score(score: str) -> Column:
    """Round a weight or similarity to 9 decimals so that summation order does not affect comparisons."""
    return F.expr(_round_score_sql(score))


def meets_threshold(score: str, threshold: str | float) -> Column:
    """Return whether the rounded score is at least the threshold."""
    return F.expr(f"{_round_score_sql(score)} >= double({threshold})")


def explode_thresholds_met(score: str, thresholds: Iterable[float]) -> Column:
    """Explode into one ``threshold`` row for each threshold that the score meets."""
    thresholds_sql = ", ".join(
        f"{threshold}D" for threshold in validate_thresholds(thresholds)
    )
    return F.expr(
        f"explode(filter(array({thresholds_sql}), each -> {_round_score_sql(score)} >= each)) AS threshold"
    )


def passes_length_filter(length_a: str, length_b: str) -> Column:
    """Return whether the smaller vector length exceeds half of the larger."""
    return (
        round_score(f"least({length_a}, {length_b}) / greatest({length_a}, {length_b})")
        > MIN_LENGTH_RATIO
    )


def count_unordered_pairs(count: str) -> Column:
    """Return the number of unordered pairs among ``count`` items, using exact integer arithmetic."""
    return F.expr(f"{count} * ({count} - 1) div 2")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no rows."""
    return F.coalesce(F.sum(column), F.lit(0))


def array_sum(values: str) -> Column:
    """Sum an array of doubles in array order."""
    return F.expr(f"aggregate({values}, 0D, (so_far, value) -> so_far + value)")


def digest(*values: str) -> Column:
    """Return a 128-bit hex hash of the values, wide enough to avoid collisions across trillions of keys."""
    return F.expr(
        " || ".join(
            f"lpad(hex(xxhash64({seed}, {', '.join(values)})), 16, '0')"
            for seed in (1, 2)
        )
    )


def term_contributions(vector_a: str, vector_b: str) -> Column:
    """Map each term id shared by two ``struct(terms, weights)`` vectors to the product of its weights."""
    map_a, map_b = (
        f"map_from_arrays({vector}.terms, {vector}.weights)"
        for vector in (vector_a, vector_b)
    )
    return F.expr(
        f"map_filter(map_zip_with({map_a}, {map_b}, (id, x, y) -> x * y), (id, product) -> product IS NOT NULL)"
    )
