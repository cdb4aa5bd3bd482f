"""Top-k, row numbering and cumulative sums that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textkin.operators.joins import max_tasks, row_salt
from textkin.sources.scratch import materialize

# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_POSITION_BITS = 33


def top_k(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark limits each group to ``k`` rows on the map side, but only for ``k`` up to ``windowGroupLimitThreshold``.
    Above that, a salted first pass has the same effect.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = rows.withColumn(
            "salt", row_salt(rows, F.lit(max_tasks(rows.sparkSession)))
        )
        rows = _top_k_by_window(salted, [*by, "salt"], order, k, rank).drop(
            "salt", rank
        )
    return _top_k_by_window(rows, by, order, k, rank)


def _top_k_by_window(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    return rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(F.col(rank) <= k)


def latest(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values in each group."""
    return top_k(rows, by, [F.desc(name) for name in order], 1).drop("rank")


def add_row_index(
    rows: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index sorted by ``order``, which must have no ties."""
    sorted_df = _materialize_sorted_partitions(rows, order)
    (offset,) = _partition_offsets(sorted_df, [F.count("*")])
    return sorted_df.select(
        *rows.columns, (offset + F.col("place_in_part")).alias(index_col)
    )


def add_cumulative_sums(
    rows: DataFrame, order: Sequence[Column | str], count_cols: Sequence[str]
) -> DataFrame:
    """Replace each integer column in ``count_cols`` with its cumulative sum, including the current row."""
    sorted_df = _materialize_sorted_partitions(rows, order)
    window = (
        Window.partitionBy("part")
        .orderBy("place_in_part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _partition_offsets(sorted_df, [F.sum(name) for name in count_cols])
    cumulative_sums = {
        name: offset + F.sum(name).over(window)
        for name, offset in zip(count_cols, offsets, strict=True)
    }
    return sorted_df.withColumns(cumulative_sums).select(rows.columns)


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_POSITION_BITS) - 1)


def _materialize_sorted_partitions(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort across partitions and materialize the result, so each row's ``part`` and ``place_in_part`` are stable."""
    row_index = row_index_in_partition()
    return materialize(
        rows.orderBy(*order).withColumns(
            {"part": F.spark_partition_id(), "place_in_part": row_index}
        )
    )


def _partition_offsets(
    sorted_df: DataFrame, aggregates: Sequence[Column]
) -> list[Column]:
    """Return each aggregate's sum over all preceding partitions. Collects one row per partition to the driver."""
    totals = {
        partition_id: values
        for partition_id, *values in sorted_df.groupBy("part")
        .agg(*aggregates)
        .collect()
    }
    ordered_totals = [
        totals.get(partition_id, [0] * len(aggregates))
        for partition_id in range(max(totals, default=0) + 1)
    ]
    offsets = [
        ", ".join(f"{offset}L" for offset in accumulate(values, initial=0))
        for values in zip(*ordered_totals)
    ]
    return [F.expr(f"array({literals})[part]") for literals in offsets]
