"""Partition vectors across the tasks of the similarity join.

Sharding is based on prefix filtering. A vector's terms are sorted from most to least frequent, and the score of two
vectors is bounded by the product of their norms up to their rarest shared term. In a similar pair, both vectors must
therefore *index* that term: it lies at or beyond the point where the vector's cumulative norm reaches the threshold.
Terms are partitioned into shards, and a vector is sent only to the shards of its indexed terms. Its replication factor
is thus bounded by the number of those terms, regardless of corpus size.

A *cell* is one shard of one collection. A cell that is oversized because of a hot term is split into *tiles*: its
vectors are hashed into blocks, and the vectors that probe each block are hashed into stripes, both of bounded size.

A low threshold indexes most terms. If sharding would then replicate vectors more than tiling a single shard does, one
shard is used for all terms. If even that would shuffle too much data to disk, no tiles are shuffled: the blocks are
materialized once and *streamed* in a block nested-loop join.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.functions.scores import total
from textkin.functions.sparse import MARGIN
from textkin.operators.joins import lookup
from textkin.sources.literals import create_literal_df
from textkin.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_BLOCK_POSTINGS = 2_000_000
MIN_BLOCK_POSTINGS = 40_000
MAX_STRIPE_POSTINGS = 2 * MAX_BLOCK_POSTINGS
SHARD_POSTINGS = 250_000
# Sharding also prunes most dot products, so it is preferred at up to this many times the shuffle volume.
SHARD_ADVANTAGE = 2
# Stream the blocks if tiling would exceed both this number of shuffled postings and this replication factor.
MAX_SHUFFLED_POSTINGS = 30_000_000
MAX_COPIES = 3
# Streaming needs no shuffle space but takes quadratic time. Prefer sharding if it cuts replication by this factor.
STREAM_ADVANTAGE = 24
# Approximate number of vectors sampled to decide whether a sharded layout is worth planning.
JUDGED_VECTORS = 50_000

TILE_KEY = ["task", "collection", "shard", "tile"]

_CELL = ["collection", "shard"]


def side_struct_sql(vectors: DataFrame) -> str:
    """Return the SQL for the struct that represents a vector in results: all columns but ``terms`` and ``weights``."""
    return f"struct({', '.join(name for name in vectors.columns if name not in ('terms', 'weights'))})"


def choose_block_size(n_postings: int, n_cores: int) -> int:
    """Return a block size that spreads the postings across all cores, clamped to the block size limits."""
    return min(
        max(math.ceil(n_postings / n_cores), MIN_BLOCK_POSTINGS), MAX_BLOCK_POSTINGS
    )


@dataclass(frozen=True)
class _TileLayout:
    """A tiling plan and its shuffle cost.

    ``cells`` has ``n_blocks``, ``n_stripes`` and ``n_probe_blocks`` for each cell with vectors on both join sides.
    """

    n_shards: int
    cells: DataFrame
    n_tiles: int
    shuffled_postings: float
    is_streamed: bool = False


class TilePlacement:
    """Assigns vectors to tiles for a probe-to-corpus join, or for a corpus self-join if ``probes`` is None.

    Only vectors with equal ``by`` columns are compared. Pairs scoring below ``least_score`` may be pruned.
    """

    def __init__(
        self,
        corpus: DataFrame,
        probes: DataFrame | None,
        by: Sequence[str],
        least_score: float,
    ):
        self._self_join = probes is None
        self._least_score = least_score
        self._cores = corpus.sparkSession.sparkContext.defaultParallelism
        collection = F.xxhash64(F.lit(0), *by, *map(F.isnull, by)).alias("collection")

        def tag_join_side(
            vectors: DataFrame, side: str, is_corpus: bool, is_probe: bool
        ) -> DataFrame:
            side_cols = (
                F.lit(is_corpus).alias("holds"),
                F.lit(is_probe).alias("asks"),
                F.expr(side_struct_sql(vectors)).alias(side),
            )
            return vectors.select(
                collection, *side_cols, "vector_key", "n_terms", "terms", "weights"
            )

        self._vectors = tag_join_side(
            corpus, "b", is_corpus=True, is_probe=self._self_join
        )
        if probes is not None:
            probe_vectors = tag_join_side(probes, "a", is_corpus=False, is_probe=True)
            self._vectors = self._vectors.unionByName(
                probe_vectors, allowMissingColumns=True
            )
        self._layout = self._cheapest_layout()
        log.info("searching %d tiles of %d shards", self._layout.n_tiles, self.n_shards)

    @property
    def n_shards(self) -> int:
        return self._layout.n_shards

    @property
    def is_streamed(self) -> bool:
        """Whether the search should use ``blocks`` rather than ``tiles``."""
        return self._layout.is_streamed

    def blocks(self) -> DataFrame:
        """Return one row per vector with its ``block``, partitioned by ``task``.

        Corpus vectors (where ``holds`` is true) and probes are assigned to separate blocks.
        """
        cells = self._layout.cells
        n_blocks_sql = "n_blocks" if self._self_join else "n_blocks + n_probe_blocks"
        (n_tasks,) = cells.selectExpr(
            f"sum({n_blocks_sql} - 1) + least(count(*), {self._cores})"
        ).first()
        block_sql = "if(holds, pmod(hash(vector_key), n_blocks), n_blocks + pmod(hash(vector_key), n_probe_blocks))"
        return (
            lookup(self._in_shards(1), cells, _CELL)
            .withColumn("block", F.expr(block_sql))
            .selectExpr(
                f"int(pmod(pmod(collection, {n_tasks}) + block, {n_tasks})) AS task",
                *("collection", "holds", "block", "terms", "weights"),
                *(["b"] if self._self_join else ["a", "b"]),
            )
            .repartitionById(n_tasks, "task")
        )

    def tiles(self, tasks: int | None = None) -> DataFrame:
        """Return one row per vector and tile, partitioned by ``task``. ``tasks`` is the task count per collection.

        A vector's remaining columns are packed into struct ``b`` for the corpus and ``a`` for separate probes.
        """
        layout = self._layout
        # In a self-join, exactly one block of each pair probes the other, and each block is probed by half the rest.
        probe_condition = (
            "if((home + block) & 1 = 0, home < block, home > block)"
            if self._self_join
            else "asks"
        )
        home_tiles = (
            "if(holds, sequence(home, n_blocks * n_stripes - 1, n_blocks), array())"
        )
        probed_tiles = f"transform(filter(sequence(0, n_blocks - 1), block -> {probe_condition}), block -> block + first_tile)"
        task_offset = f"pmod(shard + tile, {tasks})" if tasks else "shard + tile"
        tasks_by_size = math.ceil(layout.shuffled_postings / MAX_BLOCK_POSTINGS)
        n_tasks = (
            max(tasks, self._cores)
            if tasks
            else min(layout.n_tiles, max(2 * self._cores, tasks_by_size)) or 1
        )
        return (
            lookup(self._in_shards(layout.n_shards), layout.cells, _CELL)
            .withColumn(
                "n_blocks",
                F.greatest(
                    "n_blocks", F.lit(math.ceil((tasks or 1) / layout.n_shards))
                ),
            )
            .withColumn("home", F.expr("pmod(hash(vector_key), n_blocks)"))
            .withColumn(
                "first_tile", F.expr("n_blocks * pmod(xxhash64(vector_key), n_stripes)")
            )
            .selectExpr(
                "*", f"posexplode({home_tiles} || {probed_tiles}) AS (place, tile)"
            )
            .selectExpr(
                f"int(pmod(pmod(collection, {n_tasks}) + {task_offset}, {n_tasks})) AS task",
                "holds AND place < n_stripes AS is_resident",
                f"{self._self_join} AND tile < n_blocks AS joins_itself",
                *(*_CELL, "tile", "terms", "weights"),
                *(["b"] if self._self_join else ["a", "b"]),
            )
            .repartitionById(n_tasks, "task")
        )

    def _cheapest_layout(self) -> _TileLayout:
        *sizes, n_vectors, min_collection, max_collection = self._vectors.agg(
            *_sizes(), F.count("*"), F.min("collection"), F.max("collection")
        ).first()
        n_postings = sizes[0] if self._self_join else sum(sizes)
        n_replicated = self._copied_postings(
            n_postings / JUDGED_VECTORS if n_vectors > JUDGED_VECTORS else 1
        )
        known_sizes = (
            [(min_collection, 0, *sizes)] if min_collection == max_collection else None
        )
        unsharded = self._laid_out(1, sizes[0], known_sizes)

        shuffle_budget = SHARD_ADVANTAGE * unsharded.shuffled_postings
        streaming_threshold = max(MAX_SHUFFLED_POSTINGS, MAX_COPIES * n_postings)
        if unsharded.shuffled_postings > streaming_threshold:
            unsharded = replace(unsharded, is_streamed=True)
        shuffle_budget = min(
            shuffle_budget,
            max(streaming_threshold, unsharded.shuffled_postings / STREAM_ADVANTAGE),
        )
        n_shards = math.ceil(
            n_replicated
            / min(SHARD_POSTINGS, choose_block_size(n_replicated, self._cores))
        )
        if n_shards < 2 or n_replicated > shuffle_budget:
            return unsharded
        sharded = self._laid_out(n_shards, 2 * n_replicated)
        return sharded if sharded.shuffled_postings <= shuffle_budget else unsharded

    def _copied_postings(self, sampling_threshold: float) -> int:
        """Estimate the total postings after sharding. Sampling only affects the layout; every vector is searched.

        Long vectors are replicated most, so each is sampled with probability ``min(1, n_terms / sampling_threshold)``.
        """
        sampled = self._vectors.filter(
            f"shiftrightunsigned(xxhash64(vector_key), 11) < n_terms * {2**53 / sampling_threshold}D"
        )
        weighted_postings = F.greatest("n_terms", F.lit(sampling_threshold)) * F.size(
            self._posted_terms()
        )
        return round(sampled.agg(total(weighted_postings)).first()[0])

    def _laid_out(
        self, n_shards: int, n_postings: int, known_sizes: list[tuple] | None = None
    ) -> _TileLayout:
        if known_sizes:
            schema = "collection long, shard long, held long, asking long"
            sizes = create_literal_df(self._vectors.sparkSession, known_sizes, schema)
        else:
            sizes = materialize(self._in_shards(n_shards).groupBy(_CELL).agg(*_sizes()))
        probe_postings = (
            "asking * (n_blocks - 1) / (2 * n_blocks)" if self._self_join else "asking"
        )
        cells = (
            sizes.filter("held > 0 AND asking > 0")
            .withColumn(
                "n_blocks",
                F.ceil(F.col("held") / choose_block_size(n_postings, self._cores)),
            )
            .withColumn(
                "n_stripes",
                F.expr(f"greatest(ceil({probe_postings} / {MAX_STRIPE_POSTINGS}), 1)"),
            )
            .withColumn("n_probe_blocks", F.ceil(F.col("asking") / MAX_BLOCK_POSTINGS))
        )
        costs = cells.selectExpr(
            "n_blocks * n_stripes AS tiles",
            f"held * n_stripes + {probe_postings} * n_blocks AS sent",
        )
        totals = (
            costs.collect()
            if known_sizes
            else costs.agg(total("tiles"), total("sent")).collect()
        )
        return _TileLayout(
            n_shards, cells.drop("held", "asking"), *(totals[0] if totals else (0, 0))
        )

    def _in_shards(self, n_shards: int) -> DataFrame:
        shards = F.array_distinct(
            F.transform(
                self._posted_terms(), lambda term: F.pmod(term, F.lit(n_shards))
            )
        )
        return self._vectors.withColumn(
            "shard", F.explode(shards) if n_shards > 1 else F.lit(0).cast("long")
        )

    def _posted_terms(self) -> Column:
        if self._least_score <= MARGIN:
            return F.col("terms")
        squared_norm = "so_far.squares + weight * weight"
        is_skipped = f"int({squared_norm} < {(self._least_score - MARGIN) ** 2}D)"
        merge_sql = f"(so_far, weight) -> struct({squared_norm} AS squares, so_far.n_skipped + {is_skipped} AS n_skipped)"
        n_skipped = F.expr(
            f"aggregate(weights, struct(0D AS squares, 0 AS n_skipped), {merge_sql}).n_skipped"
        )
        return F.slice("terms", n_skipped + 1, F.size("terms"))


def _sizes() -> list[Column]:
    """Return aggregates that count the postings of the corpus (``held``) and the probes (``asking``)."""
    side_flags = {"held": "holds", "asking": "asks"}
    return [
        total(F.when(F.col(flag_col), F.col("n_terms"))).alias(name)
        for name, flag_col in side_flags.items()
    ]
