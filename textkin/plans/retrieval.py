"""Query search over the corpus, and evaluation of similarity scores against relevance judgments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import (
    THRESHOLDS,
    validate_thresholds,
    explode_thresholds_met,
    count_unordered_pairs,
)
from textkin.operators.copies import CopyGroups
from textkin.operators.joins import join_many, lookup
from textkin.operators.neighbours import ranked_lists
from textkin.operators.pairs import group_pairs, score_pairs
from textkin.operators.ranking import top_k
from textkin.operators.search import find_nearest
from textkin.plans.corpus_fit import TfidfFit, fit_corpus, load_lexicon, vectorize
from textkin.plans.ingest import judgments
from textkin.sources.literals import create_thresholds_df
from textkin.sources.scratch import materialize
from textkin.sources.tables import InputPaths, Tables

RESULTS = 10
# Queries are hashed into pools of roughly this many judgments. Documents are only compared within a pool.
JUDGMENTS_PER_POOL = 5_000


def _vectorize_queries(tables: Tables, fit: TfidfFit) -> DataFrame:
    """Vectorize the search queries with the corpus vocabulary; ``doc_id`` holds the query ID."""
    queries = tables["search_queries"].withColumnRenamed("query_id", "doc_id")
    return materialize(vectorize(queries, load_lexicon(tables), fit.vocabulary))


def query_search(
    spark: SparkSession, data: InputPaths, output: str | None = None, k: int = RESULTS
) -> DataFrame:
    """Find the ``k`` documents most similar to each search query."""
    fit = fit_corpus(spark, data, output)
    return _results(_vectorize_queries(Tables(spark, data), fit), fit, k)


def _results(query_vectors: DataFrame, fit: TfidfFit, k: int) -> DataFrame:
    query_groups = CopyGroups(query_vectors)
    doc_groups = CopyGroups(fit.vectors)
    results = ranked_lists(
        find_nearest(query_groups.originals, doc_groups.originals, k),
        query_groups,
        doc_groups,
        k,
    )
    return results.toDF("query_id", "result_rank", "doc_id", "similarity")


def score_judgments(
    tables: Tables, fit: TfidfFit, split: str | None = None
) -> DataFrame:
    """Return judgments of eligible documents with query-document ``similarity`` and shared term count ``n_shared``."""
    judgments_df = judgments(tables, split)
    query_vectors = _vectorize_queries(tables, fit)
    return score_pairs(
        judgments_df,
        query_vectors,
        {"doc_id": "query_id"},
        fit.vectors,
        {"doc_id": "doc_id"},
    )


def judged_similarity(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    split: str = "test",
) -> DataFrame:
    """Score every judged query-document pair to show how similarity relates to the relevance grades."""
    return score_judgments(
        Tables(spark, data), fit_corpus(spark, data, output), split
    ).drop("split_name")


def retrieval_quality(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    split: str = "test",
) -> DataFrame:
    """Compute precision, recall, reciprocal rank and nDCG over the top 10 results of each query."""
    positive_judgments = judgments(Tables(spark, data), split).filter(
        F.col("score") > 0
    )
    relevant_docs = materialize(
        positive_judgments.select("query_id", "doc_id", "score")
    )
    discounted_gain = F.sum(F.col("score") / F.log2(F.col("rank") + 1))

    relevant_counts = relevant_docs.groupBy("query_id").agg(
        F.count("*").alias("n_relevant")
    )
    ideal_ranking = top_k(relevant_docs, ["query_id"], [F.desc("score")], RESULTS)
    ideal_dcg = ideal_ranking.groupBy("query_id").agg(
        discounted_gain.alias("ideal_gain")
    )
    fit = fit_corpus(spark, data, output)
    query_ids = materialize(relevant_counts.selectExpr("query_id AS doc_id"))
    query_vectors = materialize(
        lookup(
            _vectorize_queries(Tables(spark, data), fit), query_ids, ["doc_id"], "semi"
        )
    )
    hit_metrics = (
        _results(query_vectors, fit, RESULTS)
        .withColumnRenamed("result_rank", "rank")
        .join(relevant_docs, ["query_id", "doc_id"])
        .groupBy("query_id")
        .agg(
            F.count("*").alias("n_hits"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
            discounted_gain.alias("gain"),
        )
    )
    return (
        relevant_counts.join(ideal_dcg, "query_id")
        .join(hit_metrics, "query_id", "left")
        .fillna(0)
        .select(
            "query_id",
            "n_relevant",
            "n_hits",
            (F.col("n_hits") / RESULTS).alias("precision_at_10"),
            (F.col("n_hits") / F.col("n_relevant")).alias("recall_at_10"),
            "reciprocal_rank",
            (F.col("gain") / F.col("ideal_gain")).alias("ndcg_at_10"),
        )
    )


def pair_judgment_agreement(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
    split: str = "test",
) -> DataFrame:
    """Count, per threshold, how often two similar documents judged for the same query are both relevant."""
    thresholds = validate_thresholds(thresholds)
    judgments_df = materialize(judgments(Tables(spark, data), split))
    judgments_df = judgments_df.withColumn(
        "pool",
        F.pmod(
            F.hash("query_id"), F.lit(judgments_df.count() // JUDGMENTS_PER_POOL + 1)
        ),
    )
    doc_pools = materialize(judgments_df.select("doc_id", "pool").dropna().distinct())
    groups = CopyGroups(
        materialize(
            lookup(fit_corpus(spark, data, output).vectors, doc_pools, ["doc_id"])
        ),
        ["pool"],
    )
    is_relevant = F.col("score") > 0
    relevance_counts = materialize(
        lookup(
            judgments_df,
            groups.members.select("doc_id", "pool", "vector_key"),
            ["doc_id", "pool"],
        )
        .groupBy("query_id", "vector_key")
        .agg(F.count_if(is_relevant), F.count_if(~is_relevant))
    )
    key_columns = [F.col(f"{side}.vector_key").alias(f"key_{side}") for side in "ab"]
    pairs = group_pairs(
        groups,
        min(thresholds),
        lambda df: df.select(*key_columns, "similarity"),
        by=["pool"],
    )
    pairs = join_many(
        pairs, relevance_counts.toDF("query_id", "key_a", "yes_a", "no_a"), ["key_a"]
    )
    pairs = lookup(
        pairs,
        relevance_counts.toDF("query_id", "key_b", "yes_b", "no_b"),
        ["query_id", "key_b"],
    )

    is_same_group = F.col("key_a") == F.col("key_b")
    n_pos_a, n_neg_a, n_pos_b, n_neg_b = map(F.col, ("yes_a", "no_a", "yes_b", "no_b"))
    pair_counts = (
        pairs.select("*", explode_thresholds_met("similarity", thresholds))
        .groupBy("threshold")
        .agg(
            F.sum(
                F.when(is_same_group, count_unordered_pairs("yes_a")).otherwise(
                    n_pos_a * n_pos_b
                )
            ).alias("both_relevant"),
            F.sum(
                F.when(is_same_group, n_pos_a * n_neg_a).otherwise(
                    n_pos_a * n_neg_b + n_neg_a * n_pos_b
                )
            ).alias("one_relevant"),
            F.sum(
                F.when(is_same_group, count_unordered_pairs("no_a")).otherwise(
                    n_neg_a * n_neg_b
                )
            ).alias("none_relevant"),
        )
    )
    agreement = F.try_divide(
        "both_relevant", F.col("both_relevant") + F.col("one_relevant")
    )
    report = (
        create_thresholds_df(spark, thresholds)
        .join(pair_counts, "threshold", "left")
        .fillna(0)
    )
    return report.withColumn("agreement", agreement)
