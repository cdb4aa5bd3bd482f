"""Fit TF-IDF on a whole corpus. This is the persisted stage that most jobs start from.

Jobs with the same output folder reuse the fit as long as the corpus and the word lists are unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from textkin.functions.scores import total
from textkin.functions.text import has_min_words
from textkin.operators.cleaning import Lexicon, clean_documents
from textkin.operators.joins import scoped_shuffle_partitions
from textkin.operators.tfidf import (
    build_vocabulary,
    compute_document_frequencies,
    count_terms_in_blocks,
    compute_tfidf_vectors,
)
from textkin.sources.files import Location
from textkin.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from textkin.sources.store import StoredTable
from textkin.sources.tables import WORD_LISTS, InputPaths, Tables


@dataclass(frozen=True)
class TfidfFit:
    """A persisted vocabulary and vector table, with the fingerprint of their inputs and the time taken to fit them."""

    vocabulary: DataFrame
    vectors: DataFrame
    fingerprint: str
    seconds: float


def load_lexicon(tables: Tables) -> Lexicon:
    """Load the English stop words and the lemmas from the input tables."""
    return Lexicon(tables["stopwords"], tables["lemmas"])


def filter_eligible_documents(documents: DataFrame, *carry: str) -> DataFrame:
    """Select the id, title, text and ``carry`` columns of the documents that meet the minimum word count."""
    return documents.filter(has_min_words()).select("doc_id", *carry, "title", "text")


def clean_corpus(tables: Tables, *carry: str) -> DataFrame:
    """Return the cleaned terms of the eligible documents in ``corpus``."""
    return clean_documents(
        filter_eligible_documents(tables["corpus"], *carry), load_lexicon(tables)
    )


def vectorize(
    documents: DataFrame, lexicon: Lexicon, vocabulary: DataFrame
) -> DataFrame:
    """Build the vector table for new documents using an already fitted vocabulary."""
    return compute_tfidf_vectors(
        materialize(count_terms_in_blocks(clean_documents(documents, lexicon))),
        vocabulary,
    )


def load_or_fit_tfidf(
    folder: Location,
    fingerprint: str,
    get_cleaned: Callable[[], DataFrame],
    by: Sequence[str] = (),
) -> TfidfFit:
    """Load ``vocabulary`` and ``vectors`` from the folder, fitting and persisting whichever is missing or stale."""
    vocabulary_table = StoredTable(folder / "vocabulary")
    vector_table = StoredTable(folder / "vectors")
    vocabulary = vocabulary_table.current(fingerprint)
    vectors = vector_table.current(fingerprint)
    if not (vocabulary and vectors):
        with scratch_scope(folder.spark), eager_shuffle_cleanup(folder.spark):
            counts = materialize(count_terms_in_blocks(get_cleaned(), by))
            vocabulary = vocabulary_table.stage(
                fingerprint,
                lambda: build_vocabulary(compute_document_frequencies(counts, by), by),
            )
            (n_postings,) = vocabulary.read().agg(total("df")).first()
            with scoped_shuffle_partitions(counts.sparkSession, n_postings):
                vectors = vector_table.stage(
                    fingerprint,
                    lambda: compute_tfidf_vectors(counts, vocabulary.read(), by),
                )
    return TfidfFit(
        vocabulary.read(),
        vectors.read(),
        fingerprint,
        vocabulary.facts["seconds"] + vectors.facts["seconds"],
    )


def fit_corpus(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    store_tokens: bool = False,
) -> TfidfFit:
    """Fit TF-IDF on all eligible documents and persist the result under ``tfidf``.

    With ``store_tokens``, the cleaned texts are also persisted as the intermediate stage ``tokens``.
    """
    tables = Tables(spark, data)
    folder = resolve_output_folder(spark, output)
    fingerprint = tables.fingerprint("corpus", *WORD_LISTS)

    def get_cleaned() -> DataFrame:
        if not store_tokens:
            return clean_corpus(tables)
        return (
            StoredTable(folder / "tokens")
            .stage(fingerprint, lambda: clean_corpus(tables))
            .read()
        )

    return load_or_fit_tfidf(folder / "tfidf", fingerprint, get_cleaned)


def fit_vocabulary(
    spark: SparkSession, data: InputPaths, output: str | None = None, refit: bool = True
) -> DataFrame:
    """Fit only the vocabulary of ``fit_corpus``. With ``refit=False``, reuse a persisted one even if it is stale."""
    tables = Tables(spark, data)

    def build() -> DataFrame:
        return build_vocabulary(
            compute_document_frequencies(count_terms_in_blocks(clean_corpus(tables)))
        )

    table = StoredTable(resolve_output_folder(spark, output) / "tfidf" / "vocabulary")
    if table.exists() and not refit:
        return table.read()
    return table.stage(tables.fingerprint("corpus", *WORD_LISTS), build).read()
