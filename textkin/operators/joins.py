"""Skew-tolerant joins and repartitioning helpers."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from textkin.functions.scores import total
from textkin.session import with_settings
from textkin.sources.scratch import materialize

BROADCAST_BYTES = 48 << 20
BYTES_PER_TASK = 16 << 20
ROWS_PER_TASK = 1_000_000
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000

_MIN_BYTES_PER_TASK = 128 << 10
_SAMPLED_ROWS_PER_SALT = 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the on-disk size for materialized data, or a huge value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def max_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks a shuffle should use in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def items_per_task() -> int:
    """Return how many array elements a task should hold in memory. Each is about half the size of a narrow row."""
    return 2 * ROWS_PER_TASK


def scoped_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager:
    """Return a context manager that raises the shuffle partition count, if needed, to fit ``n_rows`` narrow rows."""
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return with_settings(
        spark,
        (
            {conf_key: n_partitions}
            if n_partitions > int(spark.conf.get(conf_key))
            else {}
        ),
    )


def _estimate_task_count(rows: DataFrame) -> int:
    tasks_by_size = min(
        -(-estimated_bytes(rows) // BYTES_PER_TASK), max_tasks(rows.sparkSession)
    )
    return max(tasks_by_size, rows.sparkSession.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into a few tasks.
    """
    return rows.repartition(_estimate_task_count(rows), *keys)


def repartition_sorted(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition and sort across all cores before a partitioned write.

    Large output partitions are split across tasks, while small ones are written as a single file.
    """
    return rows.repartitionByRange(
        _estimate_task_count(rows), *order
    ).sortWithinPartitions(*order)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that is too small to be read by all cores in parallel. Larger inputs are not shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    n_tasks = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(n_tasks, *keys)
        if n_tasks > 1 and size_bytes < n_cores * BYTES_PER_TASK
        else rows
    )


def row_salt(rows: DataFrame, n_salts: Column) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    Floating-point, array and map columns are excluded because their values may depend on aggregation order.
    """
    stable_cols = [
        name
        for name, dtype in rows.dtypes
        if not dtype.startswith(("double", "float", "array", "map"))
    ]
    return F.pmod(F.hash(*stable_cols), n_salts)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's in-memory size is at most ``BROADCAST_BYTES``.

    The on-disk size is only a pre-filter, since repeated values can compress a hundredfold.
    """
    if estimated_bytes(table) > BROADCAST_BYTES:
        return False
    sizes = table.select(
        _estimate_value_bytes(F.struct("*"), table.schema).alias("bytes")
    )
    # Skip the aggregation for a table built from literals, so it is measured without launching a job.
    if table._jdf.queryExecution().optimizedPlan().nodeName() != "LocalRelation":
        sizes = sizes.coalesce(1).agg(F.sum("bytes"))
    return sum(size or 0 for (size,) in sizes.collect()) <= BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in Spark's internal row format, in bytes."""
    word_size = F.lit(8).cast("long")
    match kind:
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                word_size,
            )
        case ArrayType(elementType=NumericType()):
            return word_size + word_size * F.zeroifnull(F.array_size(value))
        case ArrayType(elementType=element_type):
            return F.coalesce(
                F.aggregate(
                    value,
                    word_size,
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                ),
                word_size,
            )
        case StringType() | BinaryType() | MapType():
            return word_size + F.zeroifnull(F.octet_length(value.cast("string")))
    return word_size


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a non-skewed lookup ``table`` using null-safe equality.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The table is broadcast if its measured size allows it.
    Otherwise hot keys are salted, and their table rows are replicated once per salt.
    """
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), on, how)
    return _salted_join(rows, table, on, how)


def lookup_by_frequency(
    rows: DataFrame, table: DataFrame, on: Sequence[str], frequency_col: str
) -> DataFrame:
    """Perform a left ``lookup`` on a table with unique keys, whose ``frequency_col`` holds each key's frequency.

    If the table is too large to broadcast, the most frequent keys that fit are broadcast. Only rows with the
    remaining keys are shuffled, at the cost of an extra pass over ``rows``.
    """
    entries = table.drop(frequency_col)
    if fits_broadcast(entries):
        return _join(rows, F.broadcast(entries), on, "left")

    # There are at most 64 log2 frequency buckets, and only one size per bucket is collected to the driver.
    bucket = F.zeroifnull(F.floor(F.log2(frequency_col)))
    row_bytes = _estimate_value_bytes(F.struct(*entries.columns), entries.schema)
    bucket_sizes = dict(
        sorted(table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True)
    )
    broadcast_buckets = [
        bucket_id
        for bucket_id, cum_bytes in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if cum_bytes <= BROADCAST_BYTES
    ]
    frequent, rare = (
        table.filter(condition).drop(frequency_col)
        for condition in (
            bucket.isin(broadcast_buckets),
            ~bucket.isin(broadcast_buckets),
        )
    )
    matched, unmatched = (
        _join(rows, F.broadcast(frequent), on, how) for how in ("inner", "anti")
    )
    return matched.unionByName(_salted_join(unmatched, rare, on, "left"))


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    hot_keys = F.broadcast(_find_hot_keys(rows, on))
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_rows = _join(rows, hot_keys, on, "left").withColumn(
        "salt", row_salt(rows, n_salts)
    )
    salted_table = _join(table, hot_keys, on, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Force a sort-merge join; Spark might otherwise broadcast the table based on its on-disk size.
    salted_table = salted_table.drop("n_salts").hint("merge")
    return _join(salted_rows.drop("n_salts"), salted_table, [*on, "salt"], how).drop(
        "salt"
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the per-salt limit, with the ``n_salts`` each one needs.

    The limit grows with the input just enough that at most ``MAX_HOT_KEYS`` keys can exceed it. Sampling only
    affects partitioning; no rows are dropped from the join.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    counts = materialize(rows.select(*on).sample(fraction, seed=0).groupBy(*on).count())
    per_salt_limit = max(
        ROWS_PER_SALT * fraction, counts.agg(total("count")).first()[0] / MAX_HOT_KEYS
    )
    n_salts = F.ceil(F.col("count") / per_salt_limit).cast("int").alias("n_salts")
    return counts.filter(F.col("count") > per_salt_limit).select(*on, n_salts)


def join_many(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe many-to-many inner join that tolerates skew on both sides.

    A key that would produce more than ``ROWS_PER_SALT`` rows is split into a grid of smaller joins, each pairing one
    chunk of the left side with one of the right. These are distributed across tasks.
    """
    sides = {"left": left, "right": right}
    rows_per_part = math.isqrt(ROWS_PER_SALT)
    counts = _join(
        *(df.groupBy(*on).agg(F.count("*").alias(name)) for name, df in sides.items()),
        on,
        "inner",
    )
    n_parts = [
        F.ceil(F.col(name) / rows_per_part).cast("int").alias(f"{name}_parts")
        for name in sides
    ]
    grid_sizes = materialize(
        counts.filter(F.col("left") > ROWS_PER_SALT / F.col("right")).select(
            *on, *n_parts
        )
    )
    # Use an identical key type on both sides; a cast in the join would trigger another shuffle, sized by bytes.
    key_schema = left.selectExpr(
        *on, "0 AS left_part", "0 AS right_part"
    ).schema.toNullable()

    def partition_by_grid_key(side: str, other_side: str) -> DataFrame:
        rows = lookup(sides[side], grid_sizes, on, "left").fillna(
            1, ["left_parts", "right_parts"]
        )
        rows = rows.withColumn(
            f"{side}_part", row_salt(sides[side], F.col(f"{side}_parts"))
        )
        rows = rows.withColumn(
            f"{other_side}_part",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
        )
        keyed = rows.select(
            F.struct(*key_schema.names).cast(key_schema).alias("grid_key"),
            *sides[side].drop(*on).columns,
        )
        return keyed.repartition(max_tasks(left.sparkSession), "grid_key")

    joined = partition_by_grid_key("left", "right").join(
        partition_by_grid_key("right", "left").hint("merge"), "grid_key"
    )
    return joined.select("grid_key.*", *joined.drop("grid_key").columns).drop(
        "left_part", "right_part"
    )


def _join(rows: DataFrame, table: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    key_aliases = {key: f"table_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {table_key}" for key, table_key in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
