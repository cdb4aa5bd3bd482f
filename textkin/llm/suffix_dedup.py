"""Exact substring deduplication using suffix arrays maintained by logarithmic (LSM-style) merging.

Each batch of documents gets a sparse suffix array (see ``suffixes``): a range-partitioned table sorted by suffix
prefix. A merge join against the existing levels finds the runs of suffixes that share a prefix. The batch then becomes
a new level, and levels of similar size are merged. Level sizes therefore grow geometrically, and each suffix is
rewritten only a logarithmic number of times.

Only the suffixes in those runs are compared further. The result is exact.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkin.llm.arrays import (
    SPAN_LIST_TYPE,
    Batches,
    split_batches_by_size,
    merge_spans,
    rebatch_by_key,
    without_spans,
)
from textkin.llm.frames import (
    BATCH_BYTES,
    compact_write_conf,
    map_texts,
    store,
    store_result,
    text_or_empty,
    schema_with_doc_id,
)
from textkin.llm.suffixes import SPAN_COLUMNS, SUFFIX_FIELDS, SuffixWindows
from textkin.operators.joins import max_tasks
from textkin.operators.ranking import top_k
from textkin.sources.files import Location, TemporaryFolder
from textkin.sources.scratch import create_scratch_folder, scratch_scope
from textkin.sources.store import StoredTable, read_all

N_BATCHES = 4
# A level is merged into the previous level unless that one is larger by more than this factor.
LEVEL_RATIO = 1.5
# A run with more suffixes than this is salted into several parts for comparison, to limit skew.
RUN_SUFFIXES = 20_000


@dataclass(frozen=True)
class IndexLevel:
    folder: Location
    n_suffixes: int

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(
            f"text_id binary, {SUFFIX_FIELDS}"
        ).parquet(self.folder.literal)


def _union_levels(levels: list[IndexLevel]) -> DataFrame:
    return reduce(DataFrame.union, map(IndexLevel.read, levels))


def _with_text_id(docs: DataFrame) -> DataFrame:
    """Add ``text_id``, a content hash that keeps the index independent of document ids."""
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(text_or_empty(), 256).substr(1, 32)).alias("text_id"),
        text_or_empty(),
    )


class SuffixIndex:
    """Suffix arrays for all documents added so far, stored in ``folder``. Always reopen with the same ``windows``.

    A batch is committed when its runs and the new list of levels are written; an interrupted batch has no effect.
    """

    def __init__(self, folder: Location, windows: SuffixWindows = SuffixWindows()):
        self._folder, self._windows = folder, windows
        self._runs = StoredTable(folder / "runs")
        self._made: dict[str, TemporaryFolder] = {}

    def levels(self) -> list[IndexLevel]:
        """Return the index levels, largest first."""
        entries = self._runs.latest().facts["levels"] if self._runs.exists() else []
        return [
            IndexLevel(self._folder / name, n_suffixes) for name, n_suffixes in entries
        ]

    def add(self, docs: DataFrame, n_batches: int = 1) -> None:
        """Index the documents in a single scan. More batches make each sort smaller."""
        texts = _with_text_id(docs).select(
            "text_id",
            F.pmod(F.hash("text_id"), F.lit(n_batches)).alias("batch"),
            "text",
        )
        sampled = map_texts(
            texts, self._windows.suffixes, f"suffixes array<struct<{SUFFIX_FIELDS}>>"
        )
        with scratch_scope(docs.sparkSession):
            suffixes = store(sampled.select("batch", "text_id", F.inline("suffixes")))
            for batch in range(n_batches):
                self._add_batch(suffixes.filter(F.col("batch") == batch).drop("batch"))

    def _add_batch(self, suffixes: DataFrame) -> None:
        levels = [*self.levels(), self._sorted(suffixes)]
        runs = _merge_scan(levels[-1], levels[:-1])
        while (
            len(levels) > 1
            and levels[-2].n_suffixes <= LEVEL_RATIO * levels[-1].n_suffixes
        ):
            levels[-2:] = [self._sorted(_union_levels(levels[-2:]))]
        with compact_write_conf(self._folder.spark):
            self._runs.write(
                runs, levels=[(level.folder.name, level.n_suffixes) for level in levels]
            )
        for name in self._made.keys() - {level.folder.name for level in levels}:
            self._made.pop(name).remove()

    def _sorted(self, suffixes: DataFrame) -> IndexLevel:
        folder = TemporaryFolder(self._folder, "level")
        self._made[folder.name] = folder
        return IndexLevel(
            folder,
            store(suffixes.orderBy("prefix", "text_id", "start"), folder).count(),
        )

    def repeated_spans(
        self, docs: DataFrame, run_suffixes: int = RUN_SUFFIXES
    ) -> DataFrame:
        """Return the ``spans`` covering duplicate windows per ``text_id``. ``docs`` must be all indexed documents."""
        return store_result(
            docs.sparkSession, lambda: self._compare(self._contexts(docs, run_suffixes))
        )

    def _contexts(self, docs: DataFrame, max_run_size: int) -> DataFrame:
        """Return the suffixes in runs with their window bytes. Duplicate texts yield one set, marked as repeated."""
        runs = store(
            read_all(list(self._runs.versions()))
            .groupBy("prefix")
            .agg(F.max("size").alias("size"))
        )
        n_parts = F.ceil(F.col("size") / max_run_size).alias("n_parts")
        suffix = F.struct("start", "lead", "n_windows", "repeats_to", n_parts)
        candidates = (
            _union_levels(self.levels()).join(runs, "prefix").groupBy("text_id")
        )
        candidates = candidates.agg(
            F.collect_set(suffix).alias("suffixes"), F.count("*").alias("n_found")
        )

        texts = _with_text_id(docs).select(
            "text_id", F.col("text").cast("binary"), "doc_id"
        )
        context_sql = f"substring(text, s.start + 1, s.n_windows + {self._windows.match_bytes - 1})"
        prefix_sql = f"substring(context, s.lead + 1, {self._windows.key_bytes})"
        return (
            top_k(texts, ["text_id"], ["doc_id"], 1)
            .join(store(candidates), "text_id")
            .withColumn("is_copy", F.col("n_found") > F.size("suffixes"))
            .selectExpr(
                "text_id",
                "is_copy",
                f"inline(transform(suffixes, s -> struct(s AS s, {context_sql} AS context)))",
            )
            .selectExpr(
                f"xxhash64({prefix_sql}, pmod(hash(text_id, s.start), s.n_parts)) AS part",
                "s.n_parts > 1 AS is_split",
                "greatest(s.repeats_to, if(is_copy, s.start + length(context), 0)) AS repeats_to",
                *("text_id", "context", "s.start", "s.lead", "s.n_windows"),
            )
        )

    def _compare(self, contexts: DataFrame) -> DataFrame:
        windows = self._windows

        def compare_partition(batches: Batches) -> Batches:
            for batch in rebatch_by_key(batches, "part"):
                yield from windows.repeated_spans(batch)

        partitioned = contexts.repartition(
            max_tasks(contexts.sparkSession), "part"
        ).sortWithinPartitions("part")
        results = store(partitioned.mapInArrow(compare_partition, SPAN_COLUMNS))
        window_digests = results.filter("window IS NOT NULL")
        cross_part_matches = window_digests.join(
            window_digests.groupBy("window").count().filter("count > 1"),
            "window",
            "semi",
        )
        spans = results.filter("window IS NULL").unionByName(cross_part_matches)
        return spans.groupBy("text_id").agg(
            F.collect_list(F.array("start", "stop")).alias("spans")
        )


def _merge_scan(new_level: IndexLevel, levels: list[IndexLevel]) -> DataFrame:
    """Return the ``prefix`` and ``size`` of each run a new suffix forms with others, or with itself in periodic text."""

    def count_by_prefix(level: IndexLevel, alias: str) -> DataFrame:
        return (
            level.read()
            .groupBy("prefix")
            .agg(F.expr(f"sum(if(repeats_to > 0, 2, 1)) AS {alias}"))
            .hint("merge")
        )

    def add_level_counts(runs: DataFrame, level: IndexLevel) -> DataFrame:
        return runs.join(count_by_prefix(level, "more"), "prefix", "left").selectExpr(
            "prefix", "size + nvl(more, 0) AS size"
        )

    return reduce(add_level_counts, levels, count_by_prefix(new_level, "size")).filter(
        "size > 1"
    )


def remove_repeated_strings(
    docs: DataFrame,
    windows: SuffixWindows = SuffixWindows(),
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Remove every byte within a substring of length ``match_bytes`` that also occurs elsewhere in the corpus.

    Texts are compared as UTF-8. Matches may overlap or occur within one document, but never cross document boundaries,
    and all occurrences are removed. For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start`` and ``stop`` in bytes) and the ``remaining`` bytes, which may start or end mid-character.

    Null text is treated as empty. Ids are only passed through, so they may be null or non-unique; a duplicate row
    counts as another occurrence of its text. Texts are never truncated, other columns are ignored, and an empty input
    returns no rows.
    """

    def find_repeated_spans() -> DataFrame:
        index = SuffixIndex(create_scratch_folder(docs.sparkSession), windows)
        index.add(docs, n_batches)
        return index.repeated_spans(docs)

    return remove_spans(docs, store_result(docs.sparkSession, find_repeated_spans))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans returned by ``SuffixIndex.repeated_spans``; see ``remove_repeated_strings``."""
    rows = (
        _with_text_id(docs)
        .join(spans, "text_id", "left")
        .select("doc_id", F.col("text").cast("binary"), "spans")
    )
    columns = (
        "n_bytes long, removed array<struct<start: long, stop: long>>, remaining binary"
    )
    return rows.mapInArrow(
        _remove_spans_from_batches, schema_with_doc_id(rows, columns)
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        texts = batch["text"].to_pylist()
        removed = [merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, SPAN_LIST_TYPE),
                "remaining": pa.array(map(without_spans, texts, removed), pa.binary()),
            }
        )
