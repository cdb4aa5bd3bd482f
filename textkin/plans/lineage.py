"""Jobs that trace the lineage of a document to an earlier document or to an earlier version of itself."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import meets_threshold, round_score
from textkin.operators.copies import CopyGroups
from textkin.operators.graph import trace_to_roots
from textkin.operators.joins import lookup
from textkin.operators.pairs import score_pairs
from textkin.operators.ranking import add_row_index
from textkin.operators.search import find_pairs
from textkin.plans.corpus_fit import fit_corpus, fit_vocabulary, load_lexicon, vectorize
from textkin.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    resolve_output_folder,
)
from textkin.sources.store import StoredTable
from textkin.sources.tables import WORD_LISTS, InputPaths, Tables

_TIME_DIGITS = 16


def _timestamp_prefixed_id() -> Column:
    """Prefix ``doc_id`` with the hex-encoded publication timestamp, so that ids sort chronologically."""
    micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', published_at)"
    return F.expr(
        f"lpad(hex({micros} ^ shiftleft(1L, 63)), {_TIME_DIGITS}, '0') || doc_id"
    )


def _strip_timestamp_prefix(prefixed_id: Column | str) -> Column:
    return F.substr(prefixed_id, F.lit(_TIME_DIGITS + 1))


def document_origins(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Trace each dated document to its origin by following the most similar earlier document at each step.

    ``parent_id`` is null for an origin, which has no earlier document that meets the threshold. Ties go to the earliest
    document, so only the first in a group of duplicates can be a parent, and pairs within a group are never generated.
    """
    dates = Tables(spark, data)["corpus"].select("doc_id", "published_at").dropna()
    dated_vectors = (
        fit_corpus(spark, data, output)
        .vectors.join(dates, "doc_id")
        .withColumn("doc_id", _timestamp_prefixed_id())
    )
    with eager_shuffle_cleanup(spark):
        dated_vectors = materialize(dated_vectors.drop("published_at"))
    distinct_vectors = CopyGroups(dated_vectors).originals

    pair_ids = F.col("a.doc_id"), F.col("b.doc_id")
    best_parent = F.min(
        F.struct(
            -round_score("similarity"), F.least(*pair_ids).alias("parent"), "similarity"
        )
    ).alias("link")
    parent_links = (
        find_pairs(distinct_vectors, threshold)
        .groupBy(F.greatest(*pair_ids).alias("first_id"))
        .agg(best_parent)
    )
    group_links = materialize(
        distinct_vectors.selectExpr("vector_key", "doc_id AS first_id").join(
            parent_links, "first_id", "left"
        )
    )

    # A later duplicate's parent is the first document in its group, unless that document's own parent is equally similar.
    parent_is_first = (F.col("doc_id") != F.col("first_id")) & ~meets_threshold(
        "nvl(link.similarity, 0)", 1.0
    )
    edges = lookup(
        dated_vectors.select("doc_id", "vector_key"),
        group_links,
        ["vector_key"],
        "left",
    ).select(
        F.col("doc_id").alias("node"),
        F.when(parent_is_first, F.col("first_id"))
        .otherwise(F.col("link.parent"))
        .alias("parent"),
        F.when(parent_is_first, 1.0)
        .otherwise(F.col("link.similarity"))
        .alias("similarity"),
    )
    id_cols = {"doc_id": "node", "parent_id": "parent", "origin_id": "root"}
    lineage = trace_to_roots(edges).withColumns(
        {
            name: _strip_timestamp_prefix(prefixed_id)
            for name, prefixed_id in id_cols.items()
        }
    )
    return lineage.select("doc_id", "parent_id", "similarity", "origin_id", "depth")


def revision_history(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Persist all document versions as ``history``, with their validity period and similarity to the previous version.

    Versions are numbered using one global sort, so a document with many versions does not skew a single task.
    """
    tables = Tables(spark, data)
    folder = resolve_output_folder(spark, output)

    def build() -> DataFrame:
        updates = tables["corpus_updates"].dropDuplicates(["update_id"])
        initial_versions = tables["corpus"].withColumn("deleted", F.lit(False))
        versions = updates.unionByName(initial_versions, allowMissingColumns=True)
        history = _build_version_history(
            versions.select("doc_id", "update_id", "changed_at", "deleted")
        )

        updated_doc_versions = lookup(
            versions,
            materialize(updates.select("doc_id").distinct()),
            ["doc_id"],
            "semi",
        )
        texts = updated_doc_versions.filter(~F.col("deleted")).select(
            "doc_id", "update_id", "title", "text"
        )
        vectors = materialize(
            vectorize(
                texts, load_lexicon(tables), fit_vocabulary(spark, data, folder.path)
            )
        )
        current_keys, previous_keys = (
            {"doc_id": "doc_id", "update_id": name}
            for name in ("update_id", "previous_update_id")
        )
        scored_revisions = score_pairs(
            history.filter("action = 'revised'"),
            vectors,
            current_keys,
            vectors,
            previous_keys,
        )
        scored_history = scored_revisions.unionByName(
            history.filter("action != 'revised'"), allowMissingColumns=True
        )
        return scored_history.drop("previous_update_id", "n_shared")

    fingerprint = tables.fingerprint("corpus", "corpus_updates", *WORD_LISTS)
    return StoredTable(folder / "history").stage(fingerprint, build).read()


def _build_version_history(versions: DataFrame) -> DataFrame:
    indexed = add_row_index(versions, ["doc_id", "changed_at", "update_id"], "place")
    doc_offsets = materialize(
        indexed.groupBy("doc_id").agg(F.min("place").alias("first_place"))
    )
    previous_versions = indexed.selectExpr(
        "doc_id",
        "place + 1 AS place",
        "update_id AS previous_update_id",
        "deleted AS was_gone",
    )
    next_versions = indexed.selectExpr(
        "doc_id", "place - 1 AS place", "changed_at AS valid_to"
    )
    joined = lookup(indexed, doc_offsets, ["doc_id"])
    for adjacent_versions in (previous_versions, next_versions):
        joined = joined.join(adjacent_versions, ["doc_id", "place"], "left")
    return materialize(
        joined.selectExpr(
            "doc_id",
            "place - first_place + 1 AS version",
            "update_id",
            "changed_at AS valid_from",
            "valid_to",
            "CASE WHEN deleted THEN 'deleted' WHEN NOT was_gone THEN 'revised' ELSE 'added' END AS action",
            "previous_update_id",
        )
    )
