"""DataFrame helpers shared by the operators: row keys, Arrow text processing and checkpointing."""

from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textkin.llm.arrays import Batches, split_batches_by_size
from textkin.operators.ranking import top_k
from textkin.session import with_settings
from textkin.sources.files import TemporaryFolder
from textkin.sources.scratch import materialize, create_scratch_folder, scratch_scope

BATCH_BYTES = 2 << 20
# Approximate size of each Arrow batch sent to Python. Both the JVM and Python hold several copies of it off-heap.
TRANSFER_BYTES = 8 << 20

_COMPACT_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": TRANSFER_BYTES,
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> Column:
    """Build a key that identifies a row even if its id is null or reused for another text. Identical rows share it."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    ).alias("row_key")


def id_sort_fields(col_name: str = "doc_id") -> list[Column]:
    """Return struct fields that sort by id ascending, nulls last."""
    return [F.isnull(col_name).alias("has_no_id"), F.col(col_name)]


def keyed(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``row_key`` and nest each row in a ``document`` struct to avoid name collisions with operator columns."""
    return docs.select(row_key(), F.struct("*").alias("document"), *extra_cols)


def filter_by_row_keys(
    docs: DataFrame, keys: DataFrame, *, once: bool = False
) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys``, unchanged.

    If ``once`` is set, return only the first row per key, ordered by the non-text columns.
    """
    non_text_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    keyed_df = keyed(docs, F.struct(*non_text_cols).cast("string").alias("others"))
    if once:
        keyed_df = top_k(keyed_df, ["row_key"], ["others"], 1)
    return keyed_df.join(keys.select("row_key"), "row_key", "semi").select("document.*")


def schema_with_doc_id(df: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema from the ``doc_id`` field of ``df`` followed by the fields in ``columns_ddl``."""
    return StructType([df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])


def map_texts(
    df: DataFrame, compute_metrics: Callable[[pa.Array], dict], metrics_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``metrics_ddl`` columns, calling ``compute_metrics`` on batches of a few megabytes."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(metrics_ddl)])
    col_names = schema.names

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            metrics = compute_metrics(batch["text"])
            yield pa.record_batch(
                {
                    name: metrics[name] if name in metrics else batch[name]
                    for name in col_names
                }
            )

    return df.withColumn("text", text_or_empty()).mapInArrow(process_batches, schema)


def text_metrics_column(
    compute_metrics: Callable[[pa.Array], dict], metrics_ddl: str
) -> Column:
    """Return the ``map_texts`` metrics as one struct. Only the text is sent to Python, so rows can keep all columns."""

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                pa.record_batch(compute_metrics(batch["text"])).to_struct_array()
                for batch in batches
            ]
        )

    return F.arrow_udf(process_texts, StructType.fromDDL(metrics_ddl))(text_or_empty())


def compact_write_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable zstd compression, small Arrow batches and shuffle file cleanup after each write."""
    return with_settings(spark, _COMPACT_WRITE_CONF)


def store(df: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Besides truncating lineage, this lets adaptive query execution split skewed partitions in a later join, which it
    cannot do when one side comes directly from an aggregation.
    """
    with compact_write_conf(df.sparkSession):
        return materialize(df, folder)


def store_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate checkpoints it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return store(build(), folder)
