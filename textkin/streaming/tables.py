"""Streaming jobs that incrementally update stored tables.

Results do not depend on arrival order or batch boundaries, and late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.text import MIN_WORDS, has_min_words, word_count
from textkin.operators.changes import latest_changes
from textkin.operators.cleaning import clean_documents
from textkin.operators.ingest import check_lines, good_lines, last_line_wins
from textkin.operators.joins import repartition_if_small
from textkin.operators.ranking import latest
from textkin.operators.tfidf import explode_term_counts, count_terms, smooth_idf
from textkin.plans.corpus_fit import filter_eligible_documents, load_lexicon
from textkin.sources.scratch import cached, materialize, resolve_output_folder
from textkin.sources.store import MergeOnReadTable
from textkin.sources.tables import WORD_LISTS, InputPaths, Tables
from textkin.streaming.feed import (
    BATCHES,
    arrivals,
    process_available_batches,
    claim_stream_folder,
)

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _make_sum_combiner(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in df.drop(key).columns]
    )


def stream_corpus_ingest(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest corpus lines into the ``documents`` and ``quarantine`` tables and return per-dataset statistics."""
    folder = resolve_output_folder(spark, output) / "stream_corpus_ingest"
    documents_table = MergeOnReadTable(folder / "documents", last_line_wins)
    quarantine_table = MergeOnReadTable(folder / "quarantine")
    line_counts_table = MergeOnReadTable(
        folder / "line_counts", _make_sum_combiner("dataset_name")
    )

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(check_lines(repartition_if_small(lines))) as validated:
            invalid_lines = validated.filter(F.col("reason").isNotNull()).select(
                "line_id", "dataset_name", "reason", "line"
            )
            count_exprs = F.count("*").alias("n_lines"), F.count("reason").alias(
                "n_bad"
            )
            documents_table.merge(
                batch_id, lambda: last_line_wins(good_lines(validated))
            )
            quarantine_table.merge(batch_id, lambda: invalid_lines)
            line_counts_table.merge(
                batch_id, lambda: validated.groupBy("dataset_name").agg(*count_exprs)
            )

    process_available_batches(
        arrivals(Tables(spark, data), "corpus_lines", folder, batches),
        folder,
        ingest_batch,
    )
    document_stats = (
        documents_table.read()
        .select("dataset_name", word_count().alias("n_words"))
        .groupBy("dataset_name")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.col("n_words") >= MIN_WORDS).alias("n_eligible"),
            F.sum("n_words").alias("total_words"),
        )
    )
    return (
        line_counts_table.read().join(document_stats, "dataset_name", "left").fillna(0)
    )


def stream_clean_text_upsert(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the cleaned text of each document's latest version, omitting deleted and ineligible documents."""
    tables = Tables(spark, data)
    folder = claim_stream_folder(
        resolve_output_folder(spark, output) / "stream_clean_text_upsert",
        tables.content_digest(*WORD_LISTS),
    )
    clean_text_table = MergeOnReadTable(folder / "clean_text", latest_changes)
    lexicon = load_lexicon(tables)

    def clean_updates(updates: DataFrame) -> DataFrame:
        # Store deletions and too-short versions as tombstones (null tokens) so that an older version cannot reappear.
        is_live = ~F.col("deleted") & has_min_words()
        changes = (
            latest_changes(updates)
            .withColumn("live", is_live)
            .drop("deleted", "source")
        )
        tokens = F.when(F.col("live"), F.array_join("cleaned", " ")).alias("tokens")
        return clean_documents(changes, lexicon).select(
            "doc_id", "update_id", "changed_at", tokens
        )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        clean_text_table.merge(batch_id, lambda: clean_updates(updates))

    process_available_batches(
        arrivals(tables, "corpus_updates", folder, batches), folder, upsert_batch
    )
    return (
        clean_text_table.read().filter(F.col("tokens").isNotNull()).drop("changed_at")
    )


def stream_document_frequency(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain per-term counts and the total document count. IDF depends on both, so it is computed at read time."""
    tables = Tables(spark, data)
    folder = claim_stream_folder(
        resolve_output_folder(spark, output) / "stream_document_frequency",
        tables.content_digest(*WORD_LISTS),
    )
    term_counts_table = MergeOnReadTable(
        folder / "term_counts", _make_sum_combiner("term")
    )
    lexicon = load_lexicon(tables)

    def merge_term_counts(documents: DataFrame, batch_id: int) -> None:
        by_term = explode_term_counts(
            count_terms(clean_documents(filter_eligible_documents(documents), lexicon))
        ).groupBy("term")
        term_counts_table.merge(
            batch_id,
            lambda: by_term.agg(
                F.count("*").alias("df"), F.sum("tf").alias("occurrences")
            ),
        )

    process_available_batches(
        arrivals(tables, "corpus", folder, batches), folder, merge_term_counts
    )
    term_counts = term_counts_table.read()
    n_docs = term_counts.filter(F.col("term").isNull()).select("df").scalar()
    return term_counts.filter(F.col("term").isNotNull()).withColumn(
        "idf", smooth_idf(F.col("df"), n_docs)
    )


def stream_run_monitor(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily timing statistics for parallel search runs.

    There is no watermark because late or duplicate records can arrive at any time, so every run ID stays in the
    deduplication state. The RocksDB state store keeps that state on disk rather than on the executor heap.
    """
    folder = resolve_output_folder(spark, output) / "stream_run_monitor"
    group_keys = ["run_date", "sample_name", "heuristic", "n_executors"]
    daily_stats_table = MergeOnReadTable(
        folder / "daily_times", lambda df: latest(df, group_keys, ["n_runs"])
    )
    daily_stats = (
        arrivals(Tables(spark, data), "parallel_runs", folder, batches)
        .dropDuplicates(["run_id"])
        .withColumn("run_date", F.col("finished_at").cast("date"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_runs"),
            F.count("total_time").alias("n_timed"),
            F.avg("total_time").alias("mean_time"),
            F.max("total_time").alias("max_time"),
        )
    )

    def upsert_batch(updated_stats: DataFrame, batch_id: int) -> None:
        # A replayed batch must be evaluated even if its write is skipped, or the state store would miss its updates.
        updated_stats = materialize(updated_stats)
        daily_stats_table.merge(batch_id, lambda: updated_stats)

    state_store_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    }
    process_available_batches(
        daily_stats, folder, upsert_batch, mode="update", settings=state_store_conf
    )
    return daily_stats_table.read()
