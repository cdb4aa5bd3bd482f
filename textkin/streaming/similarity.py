"""Streaming similarity search for incoming documents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import checked_threshold, round_score
from textkin.operators.block_pairs import BlockCache
from textkin.operators.copies import CopyGroups, expand_to_document_pairs
from textkin.operators.joins import lookup
from textkin.operators.pairs import PAIR_COLUMNS, deduplicate_pairs
from textkin.operators.search import find_matches
from textkin.plans.corpus_fit import (
    filter_eligible_documents,
    fit_corpus,
    fit_vocabulary,
    load_lexicon,
    vectorize,
)
from textkin.sources.scratch import materialize, resolve_output_folder
from textkin.sources.store import MergeOnReadTable
from textkin.sources.tables import WORD_LISTS, InputPaths, Tables
from textkin.streaming.feed import (
    BATCHES,
    arrivals,
    process_available_batches,
    claim_stream_folder,
)


class CorpusMatcher:
    """Matches document versions against a static corpus, prepared once. Duplicates are counted, never expanded."""

    def __init__(self, vectors: DataFrame, threshold: float):
        duplicate_groups = CopyGroups(vectors)
        # If a duplicate group's first document is a self-match, its second document is the best match.
        second_ids = (
            duplicate_groups.first_copies(2).groupBy("vector_key").agg(F.max("doc_id"))
        )
        self._seconds = materialize(second_ids.toDF("matched_key", "second_id"))
        self._corpus = duplicate_groups.originals
        self._blocks = BlockCache(vectors.sparkSession)
        self._own_keys = vectors.select("doc_id", F.col("vector_key").alias("own_key"))
        self._threshold = threshold

    def alerts(self, version_vectors: DataFrame) -> DataFrame:
        """Return the match count and best match for each ``update_id`` that has matches, excluding self-matches."""
        probes = CopyGroups(
            version_vectors.withColumn("doc_id", F.col("update_id"))
        ).originals
        matches = find_matches(probes, self._corpus, self._threshold, kept=self._blocks)
        matches = materialize(
            matches.selectExpr(
                "a.vector_key", "b.vector_key AS matched_key", "b", "similarity"
            )
        )
        matches = materialize(lookup(matches, self._seconds, ["matched_key"], "left"))
        joined = lookup(
            version_vectors.select("update_id", "doc_id", "vector_key"),
            self._own_keys,
            ["doc_id"],
            "left",
        )
        joined = lookup(joined, matches, ["vector_key"])

        n_matches = F.col("b.copies") - F.col("own_key").eqNullSafe(
            F.col("b.vector_key")
        ).cast("long")
        match_id = F.when(
            F.col("b.doc_id") == F.col("doc_id"), F.col("second_id")
        ).otherwise(F.col("b.doc_id"))
        best_match = F.min(
            F.struct(
                (-round_score("similarity")).alias("distance"),
                match_id.alias("best_doc_id"),
                "similarity",
            )
        )
        return (
            joined.filter(n_matches > 0)
            .groupBy("update_id", "doc_id")
            .agg(F.sum(n_matches).alias("n_matches"), best_match.alias("best"))
            .select(
                "update_id",
                "doc_id",
                "n_matches",
                "best.best_doc_id",
                "best.similarity",
            )
        )


def stream_similarity_alerts(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    threshold: float = 0.7,
    batches: int = BATCHES,
) -> DataFrame:
    """Append one alert for each incoming document version that is similar to another document in the corpus."""
    threshold = checked_threshold(threshold)
    tables = Tables(spark, data)
    root = resolve_output_folder(spark, output)
    folder = claim_stream_folder(
        root / "stream_similarity_alerts",
        threshold,
        tables.fingerprint("corpus", *WORD_LISTS),
    )
    fitted_corpus = fit_corpus(spark, data, root.path)
    lexicon = load_lexicon(tables)
    matcher = CorpusMatcher(fitted_corpus.vectors, threshold)
    alerts_table = MergeOnReadTable(folder / "alerts")

    def build_new_alerts(updates: DataFrame) -> DataFrame:
        versions = filter_eligible_documents(
            updates.filter(~F.col("deleted")), "update_id"
        ).dropDuplicates(["update_id"])
        if alerts_table.exists():
            versions = versions.join(alerts_table.read(), "update_id", "anti")
        return matcher.alerts(
            materialize(vectorize(versions, lexicon, fitted_corpus.vocabulary))
        )

    def process_batch(updates: DataFrame, batch: int) -> None:
        alerts_table.merge(batch, lambda: build_new_alerts(updates))

    process_available_batches(
        arrivals(tables, "corpus_updates", folder, batches), folder, process_batch
    )
    return alerts_table.read()


def _time_bucket(window: timedelta, shift: int = 0) -> Column:
    """Return the time bucket of a document's timestamp, offset by ``shift`` windows. A bucket spans four windows."""
    window_seconds = int(window.total_seconds())
    return F.floor(
        (F.col("seconds") + shift * window_seconds) / (4 * window_seconds)
    ).cast("long")


def find_recent_pairs(
    vectors_table: MergeOnReadTable, batch: int, threshold: float, window: timedelta
) -> DataFrame:
    """Find similar pairs that include a document from ``batch`` and whose ``seconds`` are at most ``window`` apart.

    Vectors are partitioned by time bucket (``period``). Each new document is compared only against the one or two
    buckets that its window overlaps; the other partitions are pruned.
    """
    overlapping_buckets = F.explode(
        F.sequence(_time_bucket(window, -1), _time_bucket(window, 1))
    )
    probes = vectors_table.read(batch=batch).withColumn("period", overlapping_buckets)
    candidates = vectors_table.read(
        period=set(probes.agg(F.collect_set("period")).first()[0])
    )
    probes, candidates = (
        CopyGroups(df.withColumn("is_new", F.col("batch") == batch), ["period"])
        for df in (probes, candidates)
    )

    matches = find_matches(
        probes.originals, candidates.originals, threshold, ["period"]
    )
    pairs = deduplicate_pairs(
        expand_to_document_pairs(matches, probes, candidates, ["seconds", "is_new"]),
        "is_new_b",
    )
    gap_seconds = F.abs(F.col("seconds_a") - F.col("seconds_b"))
    pairs_in_window = pairs.filter(gap_seconds <= int(window.total_seconds()))
    return pairs_in_window.select(
        *PAIR_COLUMNS, F.floor(gap_seconds).cast("long").alias("gap_seconds")
    )


def stream_recent_pairs(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    threshold: float = 0.7,
    days: int = 30,
    batches: int = BATCHES,
) -> DataFrame:
    """Append each similar pair published at most ``days`` apart, as soon as both documents have arrived.

    The vocabulary is fitted on the corpus during the first run and reused by later runs.
    """
    threshold = checked_threshold(threshold)
    tables = Tables(spark, data)
    root = resolve_output_folder(spark, output)
    folder = claim_stream_folder(
        root / "stream_recent_pairs",
        threshold,
        days,
        tables.content_digest(*WORD_LISTS),
    )
    lexicon = load_lexicon(tables)
    vocabulary = fit_vocabulary(spark, data, folder.path, refit=False)
    vectors_table = MergeOnReadTable(folder / "vectors")
    pairs_table = MergeOnReadTable(folder / "pairs")
    epoch_seconds = (F.col("published_at") - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(20, 6)"
    )

    def process_batch(documents: DataFrame, batch: int) -> None:
        dated_docs = documents.dropna(subset="published_at").withColumns(
            {"seconds": epoch_seconds, "batch": F.lit(batch)}
        )
        dated_docs = filter_eligible_documents(
            dated_docs, "seconds", "batch"
        ).withColumn("period", _time_bucket(timedelta(days)))
        vectors_table.merge(
            batch,
            lambda: vectorize(dated_docs, lexicon, vocabulary).hint(
                "rebalance", "period"
            ),
            ["period"],
        )
        pairs_table.merge(
            batch,
            lambda: find_recent_pairs(vectors_table, batch, threshold, timedelta(days)),
        )

    process_available_batches(
        arrivals(tables, "corpus", folder, batches), folder, process_batch
    )
    return pairs_table.read()
