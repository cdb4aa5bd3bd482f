"""Block nested-loop join over vector blocks, without writing a copy of a block to disk for each pair.

Each block is stored once, as a single row. Cross joining these rows needs no shuffle: a task keeps one resident block
in memory and streams the other blocks one at a time. Disk usage grows only with the vectors, and task memory is constant.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textkin.functions.tiles import pack_block
from textkin.operators.ranking import row_index_in_partition
from textkin.session import with_settings
from textkin.sources.files import TemporaryFolder
from textkin.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

# Collections are hash-partitioned into this many folders, and a task streams blocks only from its own folder.
_N_FOLDERS = 32
# A task indexes its resident block once, then streams at most this many block files.
_VISITORS_PER_TASK = 64
_TASKS_PER_CORE = 2
# Read each file as its own partition, and send large chunks of a block to Python one at a time.
_ONE_BY_ONE = {
    "spark.sql.files.openCostInBytes": 1 << 30,
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20,
}

# Reduces search results to the fewer or narrower rows a job needs. Must read its input once and not trigger a Spark job.
ResultReducer = Callable[[DataFrame], DataFrame]


class BlockCache:
    """On-disk cache of the blocks of a repeatedly searched corpus, populated by the first search that needs them."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)
        self._is_stored = False

    def with_probes(self, vectors: DataFrame) -> DataFrame:
        """Return the stored blocks for both the corpus and probe sides of ``Placement.blocks``."""
        if not self._is_stored:
            _store_blocks(vectors.filter("holds"), self._folder)
            self._is_stored = True
        probes = _store_blocks(
            vectors.filter("NOT holds"), create_scratch_folder(vectors.sparkSession)
        )
        return probes.union(
            vectors.sparkSession.read.schema(probes.schema).parquet(
                self._folder.literal
            )
        )


def map_block_pairs(
    vectors: DataFrame,
    self_join: bool,
    search: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
    tasks: int | None = None,
    probes_resident: bool = False,
    kept: BlockCache | None = None,
    condense: ResultReducer | None = None,
) -> DataFrame:
    """Apply ``search`` to each pair of blocks from ``Placement.blocks`` to be compared. Only the result stays on disk.

    For each ``collection`` and ``block`` in its ``task``, ``search`` first receives every packed ``piece`` flagged
    ``is_resident``, then those of the streamed blocks; a null piece denotes the resident block itself. ``tasks`` caps
    the number of tasks per collection. Resident blocks come from the corpus, or from the separate probes if
    ``probes_resident`` is set. If ``condense`` is given, it is applied to the results and only its output is stored.
    """
    spark = vectors.sparkSession
    output_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        blocks = (
            kept.with_probes(vectors)
            if kept
            else _store_blocks(vectors, create_scratch_folder(spark))
        )
        if probes_resident:
            blocks = blocks.withColumn("holds", ~F.col("holds"))
        counts = blocks.groupBy("folder", "holds").count().collect()
        n_resident = sum(n_blocks for _, is_resident, n_blocks in counts if is_resident)
        min_stripes = (
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / n_resident
        )

        def build_folder_pairs(folder: int, n_streamed: int) -> DataFrame:
            n_stripes = math.ceil(max(n_streamed / _VISITORS_PER_TASK, min_stripes))
            pairs = _build_block_pairs(
                blocks.filter(F.col("folder") == folder), self_join, n_stripes
            )
            return pairs.coalesce(tasks) if tasks else pairs

        with with_settings(spark, _ONE_BY_ONE):
            pairs = reduce(
                DataFrame.union,
                [
                    build_folder_pairs(folder, n)
                    for folder, is_resident, n in counts
                    if is_resident == self_join
                ],
            )
            results = pairs.withColumn("task", F.spark_partition_id()).mapInArrow(
                search, schema
            )
            return materialize(
                condense(results) if condense else results, output_folder
            )


def _store_blocks(vectors: DataFrame, folder: TemporaryFolder) -> DataFrame:
    spark = vectors.sparkSession
    key_columns = ["collection", "holds", "block"]

    def pack_into_row(rows: pa.Table) -> pa.Table:
        side = "b" if rows["holds"][0].as_py() else "a"
        packed = pack_block(rows.select([side, "terms", "weights"]))
        pa.default_memory_pool().release_unused()
        return rows[:1].select(key_columns).append_column("packed", packed)

    block_schema = "collection long, holds boolean, block long, packed array<binary>"
    blocks = vectors.groupBy("task", *key_columns).applyInArrow(
        pack_into_row, block_schema
    )
    blocks = blocks.withColumn("folder", F.pmod("collection", F.lit(_N_FOLDERS)))
    # Skip compression because blocks are read many times. Column statistics would duplicate each block in the file footer.
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled": False,
    }
    with eager_shuffle_cleanup(spark):
        blocks.write.options(**write_options).partitionBy("folder", "holds").parquet(
            folder.path
        )
    return spark.read.schema(blocks.schema).parquet(folder.literal)


def _build_block_pairs(blocks: DataFrame, self_join: bool, n_stripes: int) -> DataFrame:
    resident = blocks.filter("holds").selectExpr(
        "collection", "block", "packed AS residents"
    )
    streamed = blocks.filter(F.col("holds") == self_join).selectExpr(
        "collection AS origin", "block AS home", "packed"
    )
    # In a self-join, generate each unordered pair once. Parity balances the load: each block streams half of the others.
    pair_filter = (
        "if((home + block) & 1 = 0, home <= block, home > block)"
        if self_join
        else "true"
    )
    join_condition = f"origin = collection AND {pair_filter}"
    # A task buffers the right side and streams the left, whose first row triggers emitting the resident block up front.
    streamed = streamed.coalesce(n_stripes).withColumn(
        "is_first", row_index_in_partition() == 0
    )
    pairs = streamed.join(
        resident.hint("shuffle_replicate_nl"), F.expr(f"is_first OR {join_condition}")
    )
    pieces_sql = f"CASE WHEN is_resident THEN residents WHEN NOT ({self_join} AND home = block) THEN packed END"
    return (
        pairs.selectExpr("*", "explode(array(true, false)) AS is_resident")
        .filter(f"if(is_resident, is_first, {join_condition})")
        .selectExpr(
            "collection",
            "block",
            "is_resident",
            f"explode_outer({pieces_sql}) AS piece",
        )
    )
