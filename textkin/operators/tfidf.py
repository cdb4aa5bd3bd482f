"""TF-IDF weights with smoothed IDF and L2 normalization.

``by`` names the columns that group the documents into collections, each of which is fitted independently.

A vocabulary has the columns ``term``, ``df``, ``n_docs``, ``idf``, ``term_rank`` and ``term_id``. The rank is 1-based
within a collection, ordered by descending document frequency and then by term. The id increases with the rank and is
unique across collections.

A vector table has one row per document, even if it has no terms, with the document's columns and ``VECTOR_COLUMNS``.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textkin.functions.scores import array_sum, digest, round_score
from textkin.functions.term_blocks import (
    count_block_terms,
    split_into_blocks,
    compute_block_tfidf,
)
from textkin.operators.joins import items_per_task, lookup
from textkin.operators.ranking import add_row_index, top_k

# In order: hash shared by identical vectors, number of terms, sum of weights, ascending term ids, their weights.
VECTOR_COLUMNS = ("vector_key", "n_terms", "vector_length", "terms", "weights")

_BLOCK_COLUMNS = {
    "part": "int",
    "block": "int",
    "entries": "binary",
    "term": "string",
    "code": "int",
    "df": "long",
}
_WEIGHT_COLUMNS = {
    "vector_length": "double",
    "terms": "array<long>",
    "raw": "array<double>",
    "weights": "array<double>",
}


def smooth_idf(doc_freq: Column, n_docs: Column | int) -> Column:
    """Compute the IDF, smoothed as if one extra document contained every term. The result is at least 1."""
    return F.log((1 + n_docs) / (1 + doc_freq)) + 1


def count_terms(cleaned: DataFrame) -> DataFrame:
    """Replace ``cleaned`` with ``counts``, an array of (``term``, ``tf``), by run-length encoding the sorted terms."""
    key_cols = cleaned.drop("cleaned").columns
    run_ends = "filter(sequence(0, size(sorted)), i -> i > 0 AND NOT sorted[i - 1] <=> get(sorted, i))"
    runs = "transform(ends, (i, run) -> struct(sorted[i - 1] AS term, bigint(i - nvl(get(ends, run - 1), 0)) AS tf))"
    return (
        cleaned.selectExpr(*key_cols, "sort_array(cleaned) AS sorted")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(*key_cols, f"{runs} AS counts")
    )


def explode_term_counts(counts: DataFrame) -> DataFrame:
    """Explode ``count_terms`` output to one row per document and term, plus a null-term sentinel row per document."""
    explode_expr = "inline(counts || array(struct(string(NULL) AS term, 0L AS tf)))"
    return counts.selectExpr(*counts.drop("counts").columns, explode_expr)


def count_terms_in_blocks(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute dictionary-encoded term counts for the documents without a shuffle.

    Each input partition (``part``) is split into blocks of bounded size. A ``block`` has one row per document, in which
    ``entries`` replaces ``cleaned``, and one row per collection and ``term`` with its block-local ``code`` and ``df``.
    """
    schema = _extend_schema(cleaned.drop("cleaned"), _BLOCK_COLUMNS)
    tokens_per_block = items_per_task()
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, documents in enumerate(
            split_into_blocks(batches, tokens_per_block)
        ):
            for rows in count_block_terms(documents, by):
                block_key = {"part": TaskContext.get().partitionId(), "block": block_id}
                defaults = {
                    field.name: pa.repeat(
                        pa.scalar(block_key.get(field.name), field.type), len(rows)
                    )
                    for field in arrow_schema
                }
                yield from pa.table(
                    defaults | dict(zip(rows.column_names, rows.columns))
                ).cast(arrow_schema).to_batches()

    return cleaned.mapInArrow(count_partition, schema)


def _extend_schema(rows: DataFrame, column_types: dict[str, str]) -> StructType:
    return rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    ).schema.toNullable()


def compute_document_frequencies(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``df`` per collection and term from ``count_terms_in_blocks``. The null term holds the document count."""
    return (
        counts.where("code IS NOT NULL")
        .groupBy(*by, "term")
        .agg(F.sum("df").alias("df"))
    )


def build_vocabulary(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the vocabulary from the output of ``compute_document_frequencies``."""
    # The null term sorts first in each collection, so its row gives the document count and the id offset for ranks.
    indexed = add_row_index(frequencies, [*by, F.desc("df"), "term"], "term_id")
    sentinels = indexed.where(F.col("term").isNull()).select(
        *by, F.struct("df", "term_id").alias("head")
    )
    terms = indexed.where(F.col("term").isNotNull())
    terms = (
        lookup(terms, sentinels, by)
        if by
        else terms.withColumn("head", sentinels.scalar())
    )
    return terms.select(
        *indexed.columns,
        (F.col("term_id") - F.col("head.term_id")).alias("term_rank"),
        F.col("head.df").alias("n_docs"),
        smooth_idf(F.col("df"), F.col("head.df")).alias("idf"),
    )


def compute_tfidf_vectors(
    counts: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the vector table from materialized ``count_terms_in_blocks`` output, dropping out-of-vocabulary terms.

    Documents are not exploded. Each block runs in its own task and looks up each of its terms in the vocabulary once.
    """
    doc_keys = counts.drop(*_BLOCK_COLUMNS)
    schema = _extend_schema(doc_keys, _WEIGHT_COLUMNS)
    arrow_schema = to_arrow_schema(schema)
    n_partitions, n_blocks = counts.selectExpr(
        "nvl(max(part), 0) + 1", "nvl(max(block), 0) + 1"
    ).first()
    task_id = F.expr(f"part + block * {n_partitions}")
    documents = counts.where("code IS NULL").select(
        task_id.alias("task"), *doc_keys.columns, "entries"
    )
    block_terms = counts.where("term IS NOT NULL").select(
        task_id.alias("asker"), *by, "term", "code"
    )
    matched_terms = lookup(
        block_terms, vocabulary.select(*by, "term", "term_id", "idf"), [*by, "term"]
    ).drop(*by, "term")

    def vectorize_block(
        block_documents: pa.Table, block_vocabulary: pa.Table
    ) -> pa.Table:
        return (
            compute_block_tfidf(block_documents, block_vocabulary)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    documents, matched_terms = (
        rows.repartitionById(n_partitions * n_blocks, key).groupBy(key)
        for rows, key in ((documents, "task"), (matched_terms, "asker"))
    )
    vectors = documents.cogroup(matched_terms).applyInArrow(vectorize_block, schema)
    if (
        not counts.where("code IS NULL")
        .groupBy(doc_keys.columns)
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        vectors = _merge_vectors_by_key(vectors, doc_keys.columns)
    derived_cols = {
        "vector_key": digest("terms", "raw"),
        "n_terms": F.size("terms").cast("long"),
    }
    return vectors.withColumns(derived_cols).select(*doc_keys.columns, *VECTOR_COLUMNS)


def _merge_vectors_by_key(vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge rows with the same key into one document by concatenating their entries and renormalizing."""
    return (
        vectors.groupBy(*key_cols)
        .agg(
            F.sort_array(F.flatten(F.collect_list(F.arrays_zip("terms", "raw")))).alias(
                "entries"
            )
        )
        .select(*key_cols, "entries.terms", "entries.raw")
        .withColumn(
            "norm",
            F.expr(
                "sqrt(aggregate(raw, 0D, (so_far, value) -> so_far + value * value))"
            ),
        )
        .withColumn(
            "vector_length", F.zeroifnull(F.try_divide(array_sum("raw"), "norm"))
        )
        .withColumn("weights", F.expr("transform(raw, value -> value / norm)"))
    )


def build_indicator_vectors(term_sets: DataFrame) -> DataFrame:
    """Build a vector table with weight 1 for each id in ``terms``, so that a dot product counts the shared ids."""
    size = F.size("terms")
    return term_sets.withColumns(
        {
            "vector_key": digest("terms"),
            "n_terms": size.cast("long"),
            "vector_length": size.cast("double"),
            "weights": F.array_repeat(F.lit(1.0), size),
        }
    )


def postings(vectors: DataFrame, *key_cols: str) -> DataFrame:
    """Explode the vectors to long format: the key columns, ``term_id`` and ``weight``."""
    return vectors.select(
        *key_cols, F.inline(F.arrays_zip("terms", "weights")).alias("term_id", "weight")
    )


def decode_term_ids(
    rows: DataFrame,
    vocabulary: DataFrame,
    id_col: str = "term_id",
    term_col: str = "term",
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace a column of term ids with the corresponding terms, preserving nulls."""
    term_lookup = vocabulary.select(
        *by, F.col("term_id").alias(id_col), F.col("term").alias(term_col)
    )
    return lookup(rows, term_lookup, [*by, id_col], "left").drop(id_col)


def get_top_terms(
    vectors: DataFrame, vocabulary: DataFrame, key_cols: Sequence[str], k: int
) -> DataFrame:
    """Return ``rank``, ``term`` and ``weight`` for each vector's top ``k`` terms by weight, breaking ties by term.

    Terms below the ``k``-th largest weight are filtered out per row, before any join or shuffle.
    """
    passthrough_cols = vectors.drop("terms", "weights").columns
    kth_weight = F.coalesce(
        F.get(F.sort_array("weights"), F.size("weights") - k), F.lit(0.0)
    )
    entries = postings(
        vectors.withColumn("kth_weight", kth_weight), *passthrough_cols, "kth_weight"
    )
    candidates = entries.where(round_score("weight") >= round_score("kth_weight")).drop(
        "kth_weight"
    )
    return top_k(
        decode_term_ids(candidates, vocabulary),
        key_cols,
        [round_score("weight").desc(), "term"],
        k,
    )
