"""Jobs on the raw texts: length statistics, eligibility, tokenization and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.text import MIN_WORDS, char_count, full_text, word_count
from textkin.operators.cleaning import Lexicon, cleaned_text_columns, clean_documents
from textkin.operators.joins import repartition_if_small
from textkin.operators.ranking import add_row_index, top_k
from textkin.plans.corpus_fit import load_lexicon
from textkin.sources.scratch import cached, resolve_output_folder
from textkin.sources.store import StoredTable
from textkin.sources.tables import WORD_LISTS, InputPaths, Tables


def _compute_text_lengths(spark: SparkSession, data: InputPaths, key: str) -> DataFrame:
    texts = repartition_if_small(Tables(spark, data)["corpus"].select(key, "text"))
    return texts.select(
        key, word_count().alias("n_words"), char_count().alias("n_chars")
    )


def doc_word_counts(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count the words and characters in each text, and flag the documents that are long enough to be compared."""
    return _compute_text_lengths(spark, data, "doc_id").withColumn(
        "eligible", F.col("n_words") >= MIN_WORDS
    )


def docs_by_length(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Assign a zero-based index to the eligible documents, ordered by descending character count."""
    with cached(doc_word_counts(spark, data)) as counts:
        indexed = add_row_index(
            counts.filter("eligible"), [F.desc("n_chars"), "doc_id"], "doc_index"
        )
    return indexed.select("doc_id", "doc_index", "n_chars", "n_words")


def length_preview(spark: SparkSession, data: InputPaths, k: int = 50) -> DataFrame:
    """Return the ``k`` longest and the ``k`` shortest eligible documents, to check both extremes before sampling."""
    candidates = (
        doc_word_counts(spark, data)
        .filter("eligible")
        .withColumn("end", F.explode(F.lit(["longest", "shortest"])))
    )
    longest_first = F.when(
        F.col("end") == "longest", F.struct(-F.col("n_chars"), "doc_id")
    )
    ranked = top_k(
        candidates, ["end"], [longest_first, "n_chars", F.desc("doc_id")], k, "place"
    )
    return ranked.select(
        F.col("end").alias("extreme"), "place", "doc_id", "n_chars", "n_words"
    )


def corpus_profile(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count the blank, short and eligible documents per source."""
    n_words = F.col("n_words")
    return (
        _compute_text_lengths(spark, data, "source")
        .groupBy("source")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(n_words == 0).alias("n_blank"),
            F.count_if(n_words.between(1, MIN_WORDS - 1)).alias("n_short"),
            F.count_if(n_words >= MIN_WORDS).alias("n_eligible"),
            F.sum(n_words).alias("total_words"),
            F.max("n_chars").alias("max_chars"),
        )
    )


def compact_documents(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return the tokenizer input for each document: its title and text, joined by a space."""
    return Tables(spark, data)["corpus"].select(
        "doc_id", full_text().alias("full_text")
    )


def _clean_documents(tables: Tables, lexicon: Lexicon | None) -> DataFrame:
    return clean_documents(tables["corpus"].select("doc_id", "title", "text"), lexicon)


def tokenize_documents(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Concatenate title and text, lowercase them and split them into tokens without punctuation."""
    return _clean_documents(Tables(spark, data), None).select(
        "doc_id", *cleaned_text_columns()
    )


def remove_stopwords(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Return each document's tokens with stop words removed, without lemmatizing them."""
    tables = Tables(spark, data)
    return _clean_documents(tables, Lexicon(tables["stopwords"])).select(
        "doc_id", *cleaned_text_columns()
    )


def clean_text(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Remove stop words from every document, lemmatize the remaining tokens and store them as ``clean_text``."""
    tables = Tables(spark, data)

    def build() -> DataFrame:
        return _clean_documents(tables, load_lexicon(tables)).select(
            "doc_id", *cleaned_text_columns()
        )

    table = StoredTable(resolve_output_folder(spark, output) / "clean_text")
    return table.stage(tables.fingerprint("corpus", *WORD_LISTS), build).read()


def token_cleaning_report(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Report each token's frequency and whether cleaning drops, lemmatizes or keeps it, for tuning the word lists."""
    tables = Tables(spark, data)
    # Append each document's distinct tokens to its full token list, so one pass counts both occurrences and documents.
    exploded = F.posexplode(F.concat("cleaned", F.array_distinct("cleaned"))).alias(
        "place", "token"
    )
    tokens = (
        _clean_documents(tables, None)
        .withColumn("n_words", F.size("cleaned"))
        .select("n_words", exploded)
    )
    counts = tokens.groupBy("token").agg(
        F.count_if(F.col("place") < F.col("n_words")).alias("occurrences"),
        F.count_if(F.col("place") >= F.col("n_words")).alias("n_docs"),
    )
    outcome = F.when(F.col("term").isNull(), "stopword").when(
        F.col("term") != F.col("token"), "lemmatized"
    )
    cleaned = load_lexicon(tables).with_terms(counts)
    return cleaned.select(
        *counts.columns, outcome.otherwise("kept").alias("outcome"), "term"
    )
