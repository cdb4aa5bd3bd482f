"""Helpers for reading a table as a stream and processing all available micro-batches."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from textkin.operators.joins import BYTES_PER_TASK
from textkin.session import with_settings
from textkin.sources.files import Location
from textkin.sources.literals import create_literal_df
from textkin.sources.scratch import scratch_scope
from textkin.sources.store import StoredTable
from textkin.sources.tables import SCHEMAS, Tables, fingerprint

BATCHES = 3
MAX_BATCH_BYTES_PER_CORE = 256 << 20


def claim_stream_folder(folder: Location, *settings: object) -> Location:
    """Return the stream's folder after checking that its settings and inputs match those recorded on first use."""
    settings_file = folder / "settings"
    settings_fingerprint = fingerprint(*settings)
    if not settings_file.exists():
        settings_file.write_text(settings_fingerprint)
    if settings_file.read_text() != settings_fingerprint:
        raise ValueError(
            f"the stream in {folder} ran with other settings or word lists; give it a new output folder"
        )
    return folder


def arrivals(
    tables: Tables, name: str, folder: Location, batches: int = BATCHES
) -> DataFrame:
    """Stream a table's existing files in about ``batches`` micro-batches, or more if needed to cap the batch size.

    A folder is streamed in place, so later runs pick up newly added files. A single file must not change between
    runs, and is first split into smaller files under ``folder``.
    """
    source = tables.location(name)
    if not source.is_folder():
        staging_table = StoredTable(folder / "arrivals")
        source_fingerprint = tables.fingerprint(name)
        if any(
            version.facts["fingerprint"] != source_fingerprint
            for version in staging_table.versions()
        ):
            raise ValueError(
                f"{source} has changed since the stream in {folder} read it; stream a folder instead"
            )
        n_partitions = batches * math.ceil(
            source.total_bytes() / batches / BYTES_PER_TASK
        )
        source = staging_table.stage(
            source_fingerprint, lambda: tables[name].repartition(n_partitions)
        ).folder
    max_batch_bytes = (
        MAX_BATCH_BYTES_PER_CORE * tables.spark.sparkContext.defaultParallelism
    )
    batch_bytes = min(source.total_bytes() // batches + 1, max_batch_bytes)
    reader = tables.spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(source.literal)


def process_available_batches(
    stream: DataFrame,
    folder: Location,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    settings: Mapping[str, object] | None = None,
) -> None:
    """Call ``on_batch`` for each unprocessed micro-batch, checkpointing progress under ``folder``.

    After a restart, the in-flight batch is replayed with the same ID and rows. ``MergeOnReadTable.merge`` skips an ID
    it has already committed, which gives exactly-once semantics. If no data has ever arrived, an empty batch with ID
    -1 is processed so that the output tables exist. ``settings`` are Spark config overrides for this query only.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            on_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", (folder / "progress").path
    )
    # A streaming query copies the session config when it starts.
    with with_settings(stream.sparkSession, settings or {}):
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    if not (folder / "progress" / "commits").has_files():
        process_batch(
            create_literal_df(
                stream.sparkSession, [], stream.schema.toNullable().toDDL()
            ),
            -1,
        )
