"""Deduplicate documents with identical vectors before a search, and expand the groups only when results list documents.

This way, a text duplicated across a third of the corpus costs no more to search than any other.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.functions.scores import digest
from textkin.operators.joins import fits_broadcast, lookup, max_tasks
from textkin.operators.placement import side_struct_sql
from textkin.operators.ranking import top_k
from textkin.sources.scratch import materialize

# Groups are salted into buckets of about this many members, to spread a large group across many tasks.
_COPIES_PER_SALT = 200


class CopyGroups:
    """The non-empty documents of a stored vector table, grouped by vector and by the ``by`` columns.

    ``members`` has one row per document, with ``vector_key`` as the group key. Ids are unique within a group.
    """

    def __init__(self, vectors: DataFrame, by: Sequence[str] = ()):
        # Hashing skips nulls, so include a null flag for each column.
        key = (
            digest("vector_key", *by, *[f"isnull({name})" for name in by])
            if by
            else F.col("vector_key")
        )
        self.members = vectors.filter("n_terms > 0").withColumn("vector_key", key)

    @cached_property
    def _counted(self) -> DataFrame:
        """The members with their group's ``first_id`` and number of ``copies``.

        Most documents have no duplicates. Their vectors are read in place, without being shuffled or materialized.
        """
        group_sizes = self.members.groupBy("vector_key").agg(
            F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS copies")
        )
        duplicate_groups = materialize(group_sizes.filter("copies > 1"))
        columns = (
            *self.members.columns,
            "nvl(first_id, doc_id) AS first_id",
            "nvl(copies, 1) AS copies",
        )
        if fits_broadcast(duplicate_groups):
            return self.members.join(
                F.broadcast(duplicate_groups), "vector_key", "left"
            ).selectExpr(*columns)

        # 64-bit hashes fit far more groups in a broadcast. They only prefilter the members to join on the full key.
        key_hash = F.xxhash64("vector_key").alias("mark")
        members = self.members.select("*", key_hash)
        duplicate_hashes = duplicate_groups.select(key_hash)
        candidates, singletons = (
            lookup(members, duplicate_hashes, ["mark"], how).drop("mark")
            for how in ("semi", "anti")
        )
        counted = lookup(
            candidates, duplicate_groups, ["vector_key"], "left"
        ).selectExpr(*columns)
        first_only_columns = {
            name: F.expr(f"if(doc_id != first_id, NULL, {name})")
            for name in ("terms", "weights")
        }
        return materialize(counted.withColumns(first_only_columns)).union(
            singletons.selectExpr("*", "doc_id AS first_id", "1L")
        )

    @cached_property
    def originals(self) -> DataFrame:
        """Each group's representative (the member with the smallest id), with the group's number of ``copies``."""
        return self._counted.filter("doc_id = first_id").drop("first_id")

    def inner_pairs(self) -> DataFrame:
        """Pair each duplicate group with itself, using the search result schema."""
        sides = [f"{side_struct_sql(self.originals)} AS {side}" for side in "ab"]
        scores = (
            "1D AS similarity",
            "n_terms AS n_shared",
            "array_max(terms) AS last_term_id",
        )
        return self.originals.filter("copies > 1").selectExpr(*sides, *scores)

    def first_copies(self, k: int) -> DataFrame:
        """Return ``vector_key`` and ``doc_id`` for each duplicate group's ``k`` smallest ids, which suffice for top-k."""
        duplicates = self._counted.filter("copies > 1").select("vector_key", "doc_id")
        return top_k(duplicates, ["vector_key"], ["doc_id"], k).drop("rank")

    def portions(self, side: str, columns: Sequence[str]) -> DataFrame:
        """Collect a bounded-size ``members_<side>`` list for each duplicate group and salt."""
        salt = F.expr(f"pmod(hash(doc_id), {_salt_count_sql('copies')})")
        member_lists = (
            self._counted.filter("copies > 1")
            .groupBy("vector_key", salt)
            .agg(F.collect_list(F.struct(*columns)))
        )
        return member_lists.toDF(f"key_{side}", f"salt_{side}", f"members_{side}")


def _salt_count_sql(copies_col: str) -> str:
    return f"ceil({copies_col} / {_COPIES_PER_SALT})"


def same_group() -> Column:
    """Return whether a search result pairs a group with itself."""
    return F.expr("a.vector_key = b.vector_key")


def expand_to_document_pairs(
    pairs: DataFrame, side_a: CopyGroups, side_b: CopyGroups, carry: Sequence[str] = ()
) -> DataFrame:
    """Expand pairs of groups into pairs of their member documents.

    The structs ``a`` and ``b`` are replaced by ``same_group`` and each member's ``doc_id`` and ``carry`` columns,
    suffixed by side. Most pairs consist of two singletons and need no join. The rest are split into tiles of one salt
    bucket from each group, and the tiles are repartitioned across tasks before being exploded.
    """
    return expand_flat_pairs(
        materialize(flat_pairs(pairs, carry)), side_a, side_b, carry
    )


def flat_pairs(pairs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten group pairs to the columns that ``expand_flat_pairs`` needs. Keys are null for a pair of singletons."""
    flat_columns = [
        f"{side}.{name} AS {name}_{side}"
        for side in "ab"
        for name in ("copies", "doc_id", *carry)
    ]
    flat_columns += [
        f"if(a.copies > 1 OR b.copies > 1, {side}.vector_key, NULL) AS key_{side}"
        for side in "ab"
    ]
    return pairs.selectExpr(
        *pairs.drop("a", "b").columns,
        *flat_columns,
        "a.vector_key = b.vector_key AS same_group",
    )


def expand_flat_pairs(
    pairs: DataFrame, side_a: CopyGroups, side_b: CopyGroups, carry: Sequence[str] = ()
) -> DataFrame:
    """Expand the materialized output of ``flat_pairs`` into document pairs. See ``expand_to_document_pairs``."""
    columns = ("doc_id", *carry)
    tiles = pairs.filter("copies_a > 1 OR copies_b > 1")
    for side, groups in (("a", side_a), ("b", side_b)):
        tiles = tiles.selectExpr(
            "*",
            f"explode(sequence(0L, {_salt_count_sql(f'copies_{side}')} - 1)) AS salt_{side}",
        )
        tiles = tiles.join(
            groups.portions(side, columns), [f"key_{side}", f"salt_{side}"], "left"
        )
    tiles = tiles.repartition(
        max_tasks(pairs.sparkSession), "key_a", "salt_a", "key_b", "salt_b"
    )
    for side in "ab":
        side_columns = [f"{name}_{side}" for name in columns]
        singleton_fields = ", ".join(f"{name}_{side} AS {name}" for name in columns)
        members = F.inline(
            F.expr(
                f"if(copies_{side} = 1, array(struct({singleton_fields})), members_{side})"
            )
        )
        tiles = tiles.select(
            *tiles.drop(*side_columns).columns, members.alias(*side_columns)
        )
    singleton_pairs = pairs.filter("copies_a = 1 AND copies_b = 1")
    return singleton_pairs.union(tiles.select(singleton_pairs.columns)).drop(
        "key_a", "copies_a", "key_b", "copies_b"
    )
