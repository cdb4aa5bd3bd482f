from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from textkin.operators import cleaning, joins
from textkin.operators.joins import (
    fits_broadcast,
    join_many,
    lookup,
    lookup_by_frequency,
)
from textkin.operators.ranking import add_row_index, add_cumulative_sums, top_k
from textkin.sources.literals import create_literal_df
from textkin.sources.scratch import materialize


@pytest.fixture
def nothing_is_small(monkeypatch, set_conf, many_partitions):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(cleaning, "MAX_INLINE_ENTRIES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def skewed(spark):
    """Return rows with IDs 0 to 299, of which 200 have a null join key."""
    return spark.range(300).selectExpr("id", "if(id < 200, NULL, id % 4) AS key")


@pytest.fixture
def names(spark):
    return create_literal_df(
        spark,
        [(None, "none"), (1, "one"), (1, "uno"), (9, "nine")],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, names, nothing_is_small, how):
    expected_df = skewed.join(names, skewed["key"].eqNullSafe(names["key"]), how).drop(
        names["key"]
    )
    assert_same_rows(lookup(skewed, names, ["key"], how), expected_df.collect())


def test_hot_key_is_spread_across_partitions(skewed, names, nothing_is_small, set_conf):
    set_conf("spark.sql.shuffle.partitions", 16)
    rows = (
        lookup(skewed, names, ["key"]).select("name", F.spark_partition_id()).collect()
    )
    assert len({partition_id for name, partition_id in rows if name == "none"}) >= 5


def test_skew_stays_bounded_when_hot_keys_exceed_salting_limit(
    spark, nothing_is_small, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 20)
    set_conf("spark.sql.shuffle.partitions", 64)
    df = spark.range(6000).selectExpr("id", "if(id < 3000, id % 3, id % 100) AS key")
    joined_df = lookup(df, spark.range(100).toDF("key"), ["key"]).select(
        "key", F.spark_partition_id().alias("task")
    )
    n_rows, max_group_rows = (
        joined_df.groupBy("key", "task")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert n_rows == 6000 and max_group_rows <= 2 * 6000 / 20


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark):
    vector_expr = "struct(sequence(1L, 100L) AS terms, array_repeat(0.1D, 100) AS weights) AS vector"
    lookup_df = materialize(spark.range(200_000).selectExpr("id", vector_expr))
    assert (
        joins.estimated_bytes(lookup_df) < 5 << 20
        and fits_broadcast(lookup_df.select("id"))
        and not fits_broadcast(lookup_df)
    )
    joined_df = lookup(spark.range(3), lookup_df, ["id"])
    assert (
        len(joined_df.collect()) == 3
        and "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "broadcast_bytes, shuffled_keys",
    [(0, {None, 0, 1, 2, 3}), (80, {0, 2, 3}), (200, set())],
)
def test_lookup_by_frequency_shuffles_only_rows_with_rare_keys(
    spark, skewed, monkeypatch, broadcast_bytes, shuffled_keys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        joins, "_salted_join", salted_join_spy := Mock(wraps=joins._salted_join)
    )
    entries = [(None, "none", 200), (1, "one", 25), (2, "two", 3), (9, "nine", 0)]
    lookup_df = create_literal_df(
        spark, entries, "key bigint, name string, uses bigint"
    )
    name_by_key = {key: name for key, name, _ in entries}
    expected = [(*row, name_by_key.get(row.key)) for row in skewed.collect()]
    assert_same_rows(lookup_by_frequency(skewed, lookup_df, ["key"], "uses"), expected)
    assert {
        row.key
        for call in salted_join_spy.call_args_list
        for row in call.args[0].collect()
    } == shuffled_keys


def test_many_to_many_join_matches_plain_join(skewed, nothing_is_small):
    right_df = skewed.filter("id % 9 = 0").toDF("other_id", "other_key")
    expected_df = skewed.join(right_df, F.expr("key <=> other_key")).select(
        "key", "id", "other_id"
    )
    assert_same_rows(
        join_many(skewed, right_df.toDF("other_id", "key"), ["key"]),
        expected_df.collect(),
    )


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 16)
    left_df, right_df = (
        spark.range(2000, numPartitions=1).selectExpr("'hub' AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_counts_df = (
        join_many(left_df, right_df, ["key"])
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    n_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert n_rows == 2000**2 and max_partition_rows < n_rows / 4


def test_top_k_above_window_group_limit_threshold(skewed, set_conf):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", 1)
    top_df = top_k(skewed.filter("key IS NULL OR key = 3"), ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df, [(199, None, 1), (198, None, 2), (299, 3, 1), (295, 3, 2)])


def test_row_index_and_cumulative_sums_continue_across_partitions(
    spark, many_partitions
):
    df = spark.range(100).selectExpr("id", "id AS amount")
    assert_same_rows(
        add_row_index(df, [F.desc("id")], "place"), [(n, n, 99 - n) for n in range(100)]
    )
    assert_same_rows(
        add_cumulative_sums(df, ["id"], ["amount"]),
        [(n, n * (n + 1) // 2) for n in range(100)],
    )
