"""Exact deduplication using an extendible hash index on shared storage. Uses only built-in Spark functions.

The index holds one entry per distinct text. A directory maps the leading bits of the text's hash to a bucket, so each
bucket covers a key range. When buckets overflow, the directory doubles as often as needed and only those buckets are
split. Each bucket is processed by a single task, which sorts it by key. This places texts with colliding hashes next
to each other, and the task resolves the collisions by comparing their bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.llm.frames import (
    id_sort_fields,
    compact_write_conf,
    row_key,
    filter_by_row_keys,
    store,
    store_result,
    text_or_empty,
)
from textkin.operators.joins import max_tasks
from textkin.sources.files import Location
from textkin.sources.scratch import create_scratch_folder
from textkin.sources.store import StoredTable

BUCKET_BYTES = 16 << 20
# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots; beyond that, buckets grow instead of splitting.
MAX_DEPTH = 20
# A key is hot if its row count exceeds both HOT_KEY_ROWS and total rows / MAX_HOT_KEYS, which caps the hot key count.
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 100_000

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_ENTRY_SCHEMA = "key long, content binary, keep_id long, n_chars int, group_size long, text_sha256 string, n_bytes int"
_ENTRY_OVERHEAD = 100


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, _WHITE_SPACE, "")


@dataclass(frozen=True)
class Directory:
    """Hash directory of ``2 ** depth`` rows, each with a ``slot`` and its bucket's ``local_depth`` and ``version``."""

    slots: DataFrame
    depth: int

    @property
    def buckets(self) -> DataFrame:
        """The slots with their ``bucket`` id: a leading 1 bit followed by the prefix shared by the bucket's keys."""
        bucket = f"shiftleft(1L, local_depth) + shiftright(slot, {self.depth} - local_depth) AS bucket"
        return self.slots.selectExpr("*", bucket)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key``."""
        slot = F.shiftright(_leading_bits("key"), MAX_DEPTH - self.depth)
        slots = F.broadcast(self.buckets.select("slot", "bucket"))
        return df.withColumn("slot", slot).join(slots, "slot", "left").drop("slot")

    def split(self, overfull_buckets: DataFrame) -> "Directory":
        """Split each overfull ``bucket`` on ``more_bits`` additional hash bits, doubling the directory as needed."""
        local_depth = F.least(
            F.col("local_depth") + F.coalesce("more_bits", F.lit(0)), F.lit(MAX_DEPTH)
        )
        slots = self.buckets.join(overfull_buckets, "bucket", "left").withColumn(
            "local_depth", local_depth
        )
        depth = slots.agg(F.max("local_depth")).first()[0]
        fanout = 1 << (depth - self.depth)
        expanded_slots = f"explode(sequence(slot * {fanout}, slot * {fanout} + {fanout - 1})) AS slot"
        return Directory(
            store(slots.selectExpr(expanded_slots, "local_depth", "version")), depth
        )


class HashIndex:
    """Incremental index of the distinct texts in all batches added so far, persisted in ``folder``.

    A batch rewrites only the affected buckets and is committed when its directory is written; an interrupted batch
    leaves the index unchanged. Always open an index with the same ``normalize`` and ``hash_key``.
    """

    def __init__(
        self,
        folder: Location,
        normalize: Callable[[Column], Column] = without_white_space,
        hash_key: Callable[[Column], Column] = F.xxhash64,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self._spark = folder.spark
        self._directories = StoredTable(folder / "directory")
        self._buckets = StoredTable(folder / "buckets")
        self._normalize = normalize
        self._hash_key = hash_key
        self._bucket_bytes = bucket_bytes

    def directory(self) -> Directory:
        if not self._directories.exists():
            initial_slot = self._spark.range(1, numPartitions=1)
            return Directory(
                initial_slot.selectExpr(
                    "id AS slot", "0 AS local_depth", "string(NULL) AS version"
                ),
                0,
            )
        latest = self._directories.latest()
        return Directory(latest.read(), latest.facts["depth"])

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with ``bucket``, ``key``, ``content``, ``keep_id`` and ``group_size``."""
        buckets = self.directory().buckets
        reader = self._spark.read.schema(f"{_ENTRY_SCHEMA}, bucket long")

        def read_live_entries(version: str) -> DataFrame:
            live_buckets = F.broadcast(buckets.filter(F.col("version") == version))
            return reader.parquet((self._buckets.folder / version).literal).join(
                live_buckets, "bucket", "semi"
            )

        versions = buckets.agg(F.collect_set("version")).first()[0]
        return reduce(
            DataFrame.unionByName,
            map(read_live_entries, versions),
            reader.parquet().limit(0),
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch and flag its duplicates against all rows added so far, as in ``find_exact_duplicates``."""
        return store_result(self._spark, lambda: self._add(docs))

    def _add(self, docs: DataFrame) -> DataFrame:
        content = self._normalize(text_or_empty()).cast("binary").alias("content")
        texts = docs.select(
            "doc_id", row_key(), F.length(text_or_empty()).alias("n_chars"), content
        )
        texts = texts.withColumn("key", self._hash_key(F.col("content")))
        batch_df = store(
            _with_digest(texts)
            .drop("content")
            .withColumn("row", F.monotonically_increasing_id())
        )

        existing = self.entries()
        group_cols = ["key", "text_sha256", "n_bytes"]
        keys = batch_df.select(*group_cols, F.lit(1).alias("n_new")).union(
            existing.select(*group_cols, F.lit(0))
        )
        keys = store(keys.groupBy(*group_cols).agg(F.sum("n_new").alias("n_new")))
        hot_keys = keys.filter(
            F.col("n_new") > max(HOT_KEY_ROWS, batch_df.count() // MAX_HOT_KEYS)
        ).select("key")

        self._rewrite(
            self._grown(keys),
            keys.filter("n_new > 0"),
            existing,
            _build_batch_entries(texts, F.broadcast(hot_keys)),
        )
        return _mark_kept_rows(batch_df, self.entries())

    def _grown(self, keys: DataFrame) -> Directory:
        """Return the directory after splitting overfull buckets until each one fits or cannot be split further."""
        load = (
            F.least(F.col("n_bytes") + _ENTRY_OVERHEAD, F.lit(self._bucket_bytes / 4))
            / self._bucket_bytes
        )
        is_splittable = (
            F.min(_leading_bits("key")) < F.max(_leading_bits("key"))
        ).alias("divisible")
        directory = self.directory()
        while True:
            loads = (
                directory.locate(keys)
                .groupBy("bucket")
                .agg(F.sum(load).alias("load"), is_splittable)
            )
            overfull = loads.filter("load > 1 AND divisible").selectExpr(
                "bucket", "int(ceil(log2(load))) AS more_bits"
            )
            if (overfull := store(overfull)).isEmpty():
                return directory
            directory = directory.split(overfull)

    def _rewrite(
        self,
        directory: Directory,
        new_keys: DataFrame,
        existing: DataFrame,
        incoming: DataFrame,
    ) -> None:
        """Rewrite the buckets that were split or received new rows, then commit by writing the directory."""
        split_buckets = directory.buckets.join(
            self.directory().buckets, "bucket", "anti"
        ).select("bucket")
        affected_buckets = F.broadcast(
            store(
                directory.locate(new_keys)
                .select("bucket")
                .union(split_buckets)
                .distinct()
            )
        )
        retained = directory.locate(existing.select(incoming.columns)).join(
            affected_buckets, "bucket", "semi"
        )
        partitioned = (
            directory.locate(incoming)
            .unionByName(retained)
            .repartition(max_tasks(self._spark), "bucket")
        )

        version = self._buckets.next_folder()
        version_updates = affected_buckets.withColumn(
            "new_version", F.lit(version.name)
        )
        slots = directory.buckets.join(version_updates, "bucket", "left")
        slots = slots.select(
            "slot", "local_depth", F.coalesce("new_version", "version").alias("version")
        )
        with compact_write_conf(self._spark):
            _with_digest(
                _merge_duplicate_entries(partitioned, "bucket")
            ).write.partitionBy("bucket").parquet(version.path)
            self._directories.write(slots, depth=directory.depth)


def _leading_bits(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"text_sha256": F.sha2("content", 256), "n_bytes": F.length("content")}
    )


def _build_batch_entries(texts: DataFrame, hot: DataFrame) -> DataFrame:
    """Convert a batch to index entries, pre-aggregating hot keys map-side so that they do not skew a single task."""
    entries = texts.selectExpr(
        "key", "content", "bigint(doc_id) AS keep_id", "n_chars", "1L AS group_size"
    )
    return entries.join(hot, "key", "anti").unionByName(
        _merge_duplicate_entries(entries.join(hot, "key", "semi"))
    )


def _merge_duplicate_entries(entries: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge entries that have the same key and content."""
    group_cols = [*partition_cols, "key", "content"]
    best = F.min(
        F.struct(-F.col("n_chars"), *id_sort_fields("keep_id"), "n_chars")
    ).alias("best")
    merged = entries.groupBy(*group_cols).agg(
        best, F.sum("group_size").alias("group_size")
    )
    return merged.select(*group_cols, "best.keep_id", "best.n_chars", "group_size")


def _mark_kept_rows(batch_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each row to its index entry and flag the rows to keep. Ties on length and id keep the first stored row."""
    entry_join_key = F.struct(
        "text_sha256", "n_chars", F.col("keep_id").alias("doc_id")
    ).alias("winner")
    row_join_key = F.struct(
        "text_sha256", "n_chars", F.col("doc_id").cast("long").alias("doc_id")
    ).alias("winner")
    first_rows = batch_df.groupBy(row_join_key).agg(
        F.min(F.struct("row_key", "row"))["row"].alias("keep_row")
    )
    groups = entries.select(
        entry_join_key, "text_sha256", "keep_id", "group_size"
    ).join(first_rows, "winner", "left")
    is_kept = F.col("row").eqNullSafe(F.col("keep_row")).alias("kept")
    return batch_df.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_key"
    )


def find_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Assign each row to a duplicate group of rows with the same normalised text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``row_key``.
    Exactly one row per group is kept: the one whose original text has the most code points, then the smallest id.
    Null ids sort last, and only one of several identical rows is kept. Null text is treated as empty, texts are
    compared without truncation, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    return store_result(
        spark, lambda: HashIndex(create_scratch_folder(spark), normalize).add(docs)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs, normalize).filter("kept"), once=True
    )
