"""Jobs that compute the corpus's term counts, vocabulary and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import round_score, total
from textkin.operators.joins import scoped_shuffle_partitions
from textkin.operators.ranking import add_row_index
from textkin.operators.tfidf import (
    explode_term_counts,
    count_terms,
    get_top_terms,
    decode_term_ids,
    postings,
)
from textkin.plans.corpus_fit import clean_corpus, fit_corpus, fit_vocabulary
from textkin.sources.scratch import materialize
from textkin.sources.tables import InputPaths, Tables


def term_frequency(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count the occurrences of each term in each eligible document."""
    return explode_term_counts(count_terms(clean_corpus(Tables(spark, data)))).filter(
        F.col("term").isNotNull()
    )


def vocabulary_idf(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Fit and store the vocabulary, and return each term's document frequency, IDF and rank."""
    return fit_vocabulary(spark, data, output).select("term", "df", "idf", "term_rank")


def tfidf_vectors(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Fit and store the L2-normalized TF-IDF vector of every eligible document, and return its term weights."""
    fit = fit_corpus(spark, data, output)
    return decode_term_ids(postings(fit.vectors, "doc_id"), fit.vocabulary).select(
        "doc_id", "term", "weight"
    )


def docs_by_vector_length(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Index the eligible documents from 0 by descending L1 norm (sum of weights), which the length filter compares."""
    vectors = fit_corpus(spark, data, output).vectors
    lengths = vectors.select("doc_id", "n_terms", "vector_length")
    return add_row_index(
        lengths, [round_score("vector_length").desc(), "doc_id"], "doc_index"
    )


def doc_keywords(
    spark: SparkSession, data: InputPaths, output: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms of each document by TF-IDF weight."""
    fit = fit_corpus(spark, data, output)
    with scoped_shuffle_partitions(
        spark, fit.vectors.agg(total(F.least("n_terms", F.lit(k)))).first()[0]
    ):
        keywords = get_top_terms(
            fit.vectors.select("doc_id", "terms", "weights"),
            fit.vocabulary,
            ["doc_id"],
            k,
        )
        return materialize(
            keywords.select(
                "doc_id", F.col("rank").alias("keyword_rank"), "term", "weight"
            )
        )
