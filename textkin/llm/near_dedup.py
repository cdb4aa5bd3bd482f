"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

1. Documents with identical shingle sets collapse to one node, indexed under each (coordinate, value) of its signature.
2. A node's prefix is its postings on the shortest posting lists. Two nodes with enough collisions must share a prefix
   list, so a node that is alone on all its prefix lists is pruned. This eliminates most of a corpus.
3. The remaining nodes are partitioned into blocks of bounded size, co-locating nodes that share lists. A task merges a
   block's prefix lists, counts collisions, and verifies the pairs that have enough against the full shingle sets.
4. When a list spans several blocks, one representative from each block probes the list's previous block. This connects
   a duplicate cluster of any size at linear cost.
5. Nodes still outside the largest component of one of their lists probe all of that list's blocks. Every pair that
   shares a prefix list has therefore been compared or is already connected, without ever materializing the pairs.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textkin.llm.arrays import Batches, split_batches_by_size, groups
from textkin.llm.frames import (
    BATCH_BYTES,
    id_sort_fields,
    map_texts,
    row_key,
    filter_by_row_keys,
    store,
    store_result,
)
from textkin.llm.minhash import MinHashBlockIndex, DocumentBatch, MinHash
from textkin.operators.graph import connected_components
from textkin.operators.joins import join_many, max_tasks
from textkin.operators.ranking import add_cumulative_sums, top_k

BLOCK_SHINGLES = 250_000

_LIST = ["coordinate", "value"]


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Assign each row to a near-duplicate group: its connected component in the graph of matching texts.

    Texts are ASCII-lowercased and split on ASCII whitespace. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    group's smallest id), ``group_size``, ``row_key`` and ``is_first``, which flags the row with the smallest id in each
    group. Null ids sort last, ties are broken by ``row_key``, and duplicate rows get the same result. A text that is
    null or has no words matches nothing. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    return store_result(
        docs.sparkSession, lambda: _grouped(docs, minhash, block_shingles)
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first row of each group found by ``find_near_duplicates``, with all its columns."""
    return filter_by_row_keys(
        docs, find_near_duplicates(docs, minhash).filter("is_first"), once=True
    )


def _grouped(docs: DataFrame, minhash: MinHash, block_shingles: int) -> DataFrame:
    texts = docs.select("doc_id", row_key(), "text")
    sketches = map_texts(
        texts,
        minhash.sketch,
        "n_shingles long, set_digest binary, signature array<long>",
    )
    sketches = store(sketches.withColumn("node", F.monotonically_increasing_id()))
    nodes = store(
        top_k(sketches.filter("n_shingles > 0"), ["set_digest"], ["node"], 1).drop(
            "rank", "doc_id"
        )
    )

    members = _assign_blocks(
        _with_prefixes(_prune_unmatchable_nodes(nodes, minhash), minhash),
        minhash,
        block_shingles,
    )
    deduped_texts = top_k(texts, ["row_key"], ["doc_id"], 1).select("row_key", "text")
    members = store(
        members.join(deduped_texts, "row_key").select(
            "node", "block", "signature", "prefix", "text"
        )
    )

    components = members.select("node", F.col("node").alias("component"))
    components = _merge_components(
        components,
        _links(
            members,
            components,
            _select_block_representatives(members),
            minhash,
            within_blocks=True,
        ),
    )
    if not (visits := _find_unmerged_nodes(members, components)).isEmpty():
        components = _merge_components(
            components,
            _links(members, components, visits, minhash, within_blocks=False),
        )

    labels = nodes.join(components, "node", "left").selectExpr(
        "set_digest", "coalesce(component, node) AS label"
    )
    return _with_group_representatives(sketches.join(labels, "set_digest", "left"))


def _build_postings(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.posexplode("signature").alias(*_LIST))


def _build_prefix_postings(members: DataFrame, *columns: str) -> DataFrame:
    postings_expr = "inline(transform(prefix, place -> struct(place AS coordinate, signature[place] AS value)))"
    return members.selectExpr("node", "block", *columns, postings_expr)


def _prune_unmatchable_nodes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop nodes that have too many singleton posting lists to reach ``min_matches`` collisions."""
    list_stats = (
        _build_postings(nodes)
        .groupBy(*_LIST)
        .agg(F.count("*").alias("length"), F.min("node").alias("node"))
    )
    unmatchable = (
        list_stats.filter("length = 1")
        .groupBy("node")
        .count()
        .filter(F.col("count") >= minhash.prefix_length)
    )
    return store(nodes.drop("set_digest").join(unmatchable, "node", "anti"))


def _with_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Add ``prefix`` (the coordinates of a node's shared prefix lists) and ``anchor`` (the smallest node on them)."""
    list_stats = (
        _build_postings(nodes)
        .groupBy(*_LIST)
        .agg(F.count("*").alias("length"), F.min("node").alias("least"))
    )
    shared = _build_postings(nodes).join(store(list_stats.filter("length > 1")), _LIST)
    ordered = shared.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(length, coordinate, least))) AS lists")
    )
    # Singleton lists sort first in a node's prefix, leaving this many slots for shared lists.
    n_slots = F.size("lists") - (minhash.min_matches - 1)
    prefixes = ordered.filter(n_slots > 0).select(
        "node", F.slice("lists", 1, n_slots).alias("lists")
    )
    prefixes = prefixes.selectExpr(
        "node", "lists.coordinate AS prefix", "array_min(lists.least) AS anchor"
    )
    return store(nodes.join(prefixes, "node"))


def _assign_blocks(
    nodes: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    sized = nodes.withColumn("size", F.col("n_shingles") + minhash.n_hashes)
    return add_cumulative_sums(sized, ["anchor", "node"], ["size"]).withColumn(
        "block", F.expr(f"size div {block_shingles}")
    )


def _select_block_representatives(members: DataFrame) -> DataFrame:
    """Select one ``node`` per posting list and block, with the list's previous block to probe as ``visits``."""
    sampled_node = F.min_by("node", F.xxhash64("node", "value")).alias("node")
    representatives = (
        _build_prefix_postings(members).groupBy(*_LIST, "block").agg(sampled_node)
    )
    prev_block = F.lag("block").over(Window.partitionBy(*_LIST).orderBy("block"))
    return (
        representatives.select("node", prev_block.alias("visits")).dropna().distinct()
    )


def _find_unmerged_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each ``node`` outside a posting list's largest component with the list's other blocks, as ``visits``."""
    postings = _build_prefix_postings(members.join(components, "node"), "component")
    component_stats = postings.groupBy(*_LIST, "component").agg(
        F.count("*").alias("size"),
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
    )
    list_stats = component_stats.groupBy(*_LIST).agg(
        F.max_by("component", "size").alias("largest"),
        ((F.count("*") > 1) & (F.min("first_block") < F.max("last_block"))).alias(
            "unsettled"
        ),
    )
    unresolved = store(postings.join(store(list_stats.filter("unsettled")), _LIST))
    blocks = store(unresolved.select(*_LIST, F.col("block").alias("visits")).distinct())
    visits = join_many(
        unresolved.filter("component != largest").select(*_LIST, "node", "block"),
        blocks,
        _LIST,
    )
    return store(visits.filter("visits != block").select("node", "visits").distinct())


def _links(
    members: DataFrame,
    components: DataFrame,
    visits: DataFrame,
    minhash: MinHash,
    within_blocks: bool,
) -> DataFrame:
    """Find edges between components. Each task indexes one block at a time and streams its probe rows against it."""

    def find_edges(batches: Batches) -> Batches:
        for group in groups(batches, "block"):
            build_batches, probe_batches = [], []
            for batch in group:
                n_build_rows = batch["is_visitor"].false_count
                build_batches.append(batch[:n_build_rows])
                if n_build_rows < len(batch):
                    probe_batches = split_batches_by_size(
                        chain([batch[n_build_rows:]], group), "text", BATCH_BYTES
                    )
                    break
            indexed_docs = DocumentBatch(pa.concat_batches(build_batches), minhash)
            index = MinHashBlockIndex(indexed_docs, minhash)
            for probes in chain(
                [indexed_docs] if within_blocks else [],
                (DocumentBatch(chunk, minhash) for chunk in probe_batches),
            ):
                edges = np.array(list(index.links(probes)), np.int64).reshape(-1, 2)
                yield pa.record_batch({"src": edges[:, 0], "dst": edges[:, 1]})

    build_df = members = members.join(components, "node")
    if not within_blocks:
        build_df = members.join(
            visits.select(F.col("visits").alias("block")).distinct(), "block", "semi"
        )
    probe_df = members.drop("block").join(
        visits.withColumnRenamed("visits", "block"), "node"
    )
    rows = build_df.withColumn("is_visitor", F.lit(False)).unionByName(
        probe_df.withColumn("is_visitor", F.lit(True))
    )
    rows = rows.repartition(max_tasks(rows.sparkSession), "block").sortWithinPartitions(
        "block", "is_visitor", "node"
    )
    return rows.mapInArrow(find_edges, "src long, dst long")


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    merged = components.join(
        connected_components(edges).toDF("component", "merged"), "component", "left"
    )
    return store(
        merged.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _with_group_representatives(labelled: DataFrame) -> DataFrame:
    """Identify each group by its first row's id. Rows with a null ``label`` have no words and form their own groups."""
    group_key = F.coalesce(F.concat(F.lit("#"), "label"), "row_key").alias("group")
    rows = store(labelled.select("doc_id", "row_key", "n_shingles", group_key))
    first_row = F.min(F.struct(*id_sort_fields(), "row_key")).alias("first")
    return rows.join(
        store(rows.groupBy("group").agg(first_row, F.count("*").alias("group_size"))),
        "group",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "group_size",
        "row_key",
        "row_key = first.row_key AS is_first",
    )
