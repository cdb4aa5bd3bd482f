"""Convert raw text to terms: tokenize, remove stop words and lemmatize.

Documents are DataFrames with ``text`` and, optionally, ``title``. All other columns form the document's composite key
and are passed through.
"""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.functions.text import full_text, tokenize
from textkin.operators.joins import lookup, repartition_if_small

# Lexicons up to this size are inlined in the query plan, so cleaning needs neither a join nor a shuffle.
MAX_INLINE_ENTRIES = 50_000


class Lexicon:
    """Token lookup table. ``entries`` maps each token to a ``replacement``: empty for a stop word, else its shortest lemma."""

    def __init__(
        self,
        stopwords: DataFrame,
        lemmas: DataFrame | None = None,
        lang: str = "english",
    ):
        mappings = stopwords.filter(F.col("lang") == lang).selectExpr(
            "term", "string(NULL) AS lemma"
        )
        if lemmas is not None:
            mappings = mappings.union(lemmas.select("term", "lemma"))
        # Null sorts first, so a stop word is dropped even if it has a lemma.
        replacement = F.expr(
            "array_compact(array(min(struct(length(lemma), lemma)).lemma)) AS replacement"
        )
        self.entries = mappings.groupBy(F.col("term").alias("token")).agg(replacement)

    @cached_property
    def _buckets(self) -> list[dict] | None:
        """The entries as hash buckets, or None if too many to inline. Spark would scan a single large map linearly."""
        rows = self.entries.select("*", F.hash("token")).take(MAX_INLINE_ENTRIES + 1)
        if len(rows) > MAX_INLINE_ENTRIES:
            return None
        buckets = [{} for _ in range(len(rows) + 1)]
        for token, replacement, token_hash in rows:
            buckets[token_hash % len(buckets)][token] = replacement
        return buckets

    def with_terms(self, tokens: DataFrame) -> DataFrame:
        """Add a ``term`` column with the normalized form of each ``token``, or null for a stop word."""
        joined = lookup(tokens, self.entries, ["token"], "left")
        return joined.selectExpr(
            *tokens.columns, "get(nvl(replacement, array(token)), 0) AS term"
        )

    def replace_in(self, documents: DataFrame, tokens_col: str) -> DataFrame:
        """Convert a column of token arrays to term arrays, preserving order and duplicates."""
        if self._buckets is None:
            keys = documents.drop(tokens_col).columns
            terms = self.with_terms(
                documents.select(
                    *keys, F.posexplode_outer(tokens_col).alias("place", "token")
                )
            )
            positioned_term = F.when(
                F.col("term").isNotNull(), F.struct("place", "term")
            )
            return terms.groupBy(*keys).agg(
                F.sort_array(F.collect_list(positioned_term))["term"].alias(tokens_col)
            )

        buckets = F.from_json(
            F.lit(json.dumps(self._buckets, sort_keys=True)),
            "array<map<string, array<string>>>",
        )

        def lookup_replacement(token: Column) -> Column:
            return F.coalesce(
                buckets[F.pmod(F.hash(token), F.lit(len(self._buckets)))][token],
                F.array(token),
            )

        return documents.withColumn(
            tokens_col, F.flatten(F.transform(tokens_col, lookup_replacement))
        )


def clean_documents(documents: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Return one row per document, with its ordered terms in ``cleaned``. Without a lexicon, tokens are used as is."""
    keys = [name for name in documents.columns if name not in ("title", "text")]
    text = (
        full_text() if "title" in documents.columns else F.coalesce("text", F.lit(""))
    )
    tokens = repartition_if_small(documents, *keys).select(
        *keys, tokenize(text).alias("cleaned")
    )
    return lexicon.replace_in(tokens, "cleaned") if lexicon else tokens


def cleaned_text_columns() -> list[Column]:
    """Return the ``tokens`` (space-separated) and ``n_tokens`` columns derived from the ``cleaned`` array."""
    return [
        F.array_join("cleaned", " ").alias("tokens"),
        F.size("cleaned").cast("long").alias("n_tokens"),
    ]
