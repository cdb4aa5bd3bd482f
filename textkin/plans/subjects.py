"""Jobs that train unsupervised models on the corpus: clustering, latent semantic indexing and topic modeling.

Each model is stored as two tables: ``documents``, and ``terms`` with an array of ``values`` for each term. A model is
retrained only when the corpus, the word lists or ``k`` have changed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import round_score
from textkin.models.clusters import fit_clusters
from textkin.models.latent_space import fit_latent_space
from textkin.models.term_matrix import Factors, TermMatrix, project
from textkin.models.topics import fit_topics
from textkin.operators.copies import CopyGroups
from textkin.operators.joins import lookup
from textkin.operators.ranking import top_k
from textkin.plans.corpus_fit import TfidfFit, fit_corpus, load_lexicon, vectorize
from textkin.plans.updates import new_versions
from textkin.sources.literals import create_literal_df
from textkin.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    resolve_output_folder,
)
from textkin.sources.store import StoredTable
from textkin.sources.tables import InputPaths, Tables, fingerprint


@dataclass(frozen=True)
class _Model:
    fit: TfidfFit
    documents: DataFrame
    terms: DataFrame
    strengths: list[float]

    def project_changes(self, tables: Tables) -> DataFrame:
        return project(
            vectorize(new_versions(tables), load_lexicon(tables), self.fit.vocabulary),
            self.terms,
        )


def _load_or_train_model(
    spark: SparkSession,
    data: InputPaths,
    output: str | None,
    name: str,
    learn: Callable[[TermMatrix, int], Factors],
    k: int,
) -> _Model:
    folder = resolve_output_folder(spark, output)
    fit = fit_corpus(spark, data, folder.path)
    documents = StoredTable(folder / name / "documents")
    terms = StoredTable(folder / name / "terms")
    input_fingerprint = fingerprint(fit.fingerprint, k)

    def write_factors(factors: Factors) -> None:
        doc_vector_keys = fit.vectors.select("doc_id", "vector_key")
        doc_factors = lookup(
            doc_vector_keys, materialize(factors.by_vector), ["vector_key"]
        ).drop("vector_key")
        term_factors = fit.vocabulary.select("term_id", "term").join(
            factors.by_term, "term_id"
        )
        documents.write(doc_factors, fingerprint=input_fingerprint)
        terms.write(
            term_factors, fingerprint=input_fingerprint, strengths=factors.strengths
        )

    if not (documents.current(input_fingerprint) and terms.current(input_fingerprint)):
        if fit.vocabulary.isEmpty():
            write_factors(Factors.empty(spark))
        else:
            with TermMatrix.of(
                CopyGroups(fit.vectors).originals
            ) as matrix, eager_shuffle_cleanup(spark):
                write_factors(learn(matrix, k))
    return _Model(
        fit, documents.read(), terms.read(), terms.latest().facts["strengths"]
    )


def document_clusters(
    spark: SparkSession, data: InputPaths, output: str | None = None, k: int = 20
) -> DataFrame:
    """Assign every document with terms to one of ``k`` clusters, and store the centroids under ``clusters``."""
    assignments = _load_or_train_model(
        spark, data, output, "clusters", fit_clusters, k
    ).documents
    return assignments.selectExpr(
        "doc_id", "int(`values`[0]) AS cluster_id", "`values`[1] AS similarity"
    )


def assign_new_documents(
    spark: SparkSession, data: InputPaths, output: str | None = None, k: int = 20
) -> DataFrame:
    """Assign each new or revised document to the most similar stored cluster centroid."""
    similarities = _load_or_train_model(
        spark, data, output, "clusters", fit_clusters, k
    ).project_changes(Tables(spark, data))
    nearest_cluster = F.array_position("values", F.array_max("values")).cast("int") - 1
    return similarities.select(
        "doc_id",
        nearest_cluster.alias("cluster_id"),
        F.array_max("values").alias("similarity"),
    )


def latent_semantic_index(
    spark: SparkSession, data: InputPaths, output: str | None = None, k: int = 20
) -> DataFrame:
    """Fit a ``k``-dimensional space, store the coordinates under ``latent_space``, and return its singular values."""
    model = _load_or_train_model(
        spark, data, output, "latent_space", fit_latent_space, k
    )
    row_counts = model.documents.count(), model.terms.count()
    components = [
        (component, value, *row_counts)
        for component, value in enumerate(model.strengths, 1)
    ]
    return create_literal_df(
        spark,
        components,
        "component int, singular_value double, n_docs bigint, n_terms bigint",
    )


def place_new_documents(
    spark: SparkSession, data: InputPaths, output: str | None = None, k: int = 20
) -> DataFrame:
    """Project each new or revised document into the stored latent space and return its coordinates."""
    model = _load_or_train_model(
        spark, data, output, "latent_space", fit_latent_space, k
    )
    projected = model.project_changes(Tables(spark, data)).select(
        "doc_id", F.posexplode("values")
    )
    return projected.select(
        "doc_id",
        (F.col("pos") + 1).alias("component"),
        F.col("col").alias("coordinate"),
    )


def topic_model(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    k: int = 20,
    n_terms: int = 10,
) -> DataFrame:
    """Fit ``k`` topics, and store the document-topic mixtures and term probabilities under ``topics``.

    Returns one row per topic for each document with terms. ``share`` is the topic's proportion of the document (a
    document's shares sum to 1), and ``top_terms`` holds the topic's ``n_terms`` most probable terms, joined by spaces.
    """
    model = _load_or_train_model(spark, data, output, "topics", fit_topics, k)
    topic_terms = model.terms.select(
        "term", F.posexplode("values").alias("topic_id", "probability")
    )
    top_terms = top_k(
        topic_terms, ["topic_id"], [round_score("probability").desc(), "term"], n_terms
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    labels = materialize(
        top_terms.groupBy("topic_id").agg(
            F.array_join(sorted_terms, " ").alias("top_terms")
        )
    )
    shares = model.documents.select(
        "doc_id", F.posexplode("values").alias("topic_id", "share")
    )
    return lookup(shares, labels, ["topic_id"])
