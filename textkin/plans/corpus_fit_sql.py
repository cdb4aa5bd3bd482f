"""DuckDB common table expressions shared by the other ``*_sql`` modules."""

THRESHOLDS_CTE = (
    "thresholds AS (SELECT unnest([0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS threshold)"
)

N_WORDS = r"coalesce(len(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')), 0)"
TOKENS = r"regexp_extract_all(lower(concat(title, ' ', text)), '[\p{L}\p{N}_]{2,}')"

LEXICON_CTES = """
stop_list AS (SELECT term FROM stopwords WHERE lang = 'english'),
base_forms AS (SELECT term AS token, first(lemma ORDER BY length(lemma), lemma) AS lemma FROM lemmas GROUP BY term)"""


def build_terms_sql(documents: str) -> str:
    """Build a query for ``doc_id``, ``place`` and ``term`` from a relation with ``doc_id``, ``title`` and ``text``."""
    return f"""
    SELECT doc_id, place, coalesce(lemma, token) AS term
    FROM (SELECT doc_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, {TOKENS} AS words FROM {documents}))
    LEFT JOIN base_forms USING (token)
    WHERE token NOT IN (FROM stop_list)"""


def build_weights_sql(terms_sql: str) -> str:
    """Build a query for ``doc_id``, ``term`` and ``weight`` from a terms query and the ``vocabulary`` relation."""
    return f"""
    SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight
    FROM (SELECT doc_id, term, count(*) * idf AS raw FROM ({terms_sql}) JOIN vocabulary USING (term)
          GROUP BY doc_id, term, idf)"""


def build_cleaned_text_sql(documents: str) -> str:
    """Build a query for ``doc_id``, ``tokens`` and ``n_tokens`` of every document, including those without terms."""
    return f"""
    SELECT doc_id, coalesce(string_agg(term, ' ' ORDER BY place), '') AS tokens, count(term) AS n_tokens
    FROM {documents} LEFT JOIN ({build_terms_sql(documents)}) USING (doc_id) GROUP BY doc_id"""


ELIGIBLE_CTE = f"eligible AS (FROM corpus WHERE {N_WORDS} >= 50)"

TFIDF_FROM_TERMS_CTES = f"""
vocabulary AS (
    SELECT term, df, ln((1 + (SELECT count(*) FROM eligible)) / (1 + df)) + 1 AS idf,
           row_number() OVER (ORDER BY df DESC, term) AS term_rank
    FROM (SELECT term, count(DISTINCT doc_id) AS df FROM terms GROUP BY term)),
weights AS ({build_weights_sql("FROM terms")})"""

TFIDF_CTES = f"{LEXICON_CTES}, {ELIGIBLE_CTE}, terms AS ({build_terms_sql('eligible')}), {TFIDF_FROM_TERMS_CTES}"

PAIRS_FROM_WEIGHTS_CTES = """
pairs AS (
    SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, sum(a.weight * b.weight) AS similarity,
           round(similarity, 9) AS rounded, count(*) AS n_shared
    FROM weights a JOIN weights b ON a.term = b.term AND a.doc_id < b.doc_id
    GROUP BY a.doc_id, b.doc_id)"""

PAIRS_CTES = f"""{TFIDF_CTES}, {PAIRS_FROM_WEIGHTS_CTES},
links AS (
    SELECT doc_id_a AS doc_id, doc_id_b AS neighbour_id, similarity, rounded FROM pairs
    UNION ALL SELECT doc_id_b, doc_id_a, similarity, rounded FROM pairs),
lengths AS (SELECT doc_id, sum(weight) AS vector_length FROM weights GROUP BY doc_id),
measured_pairs AS (
    SELECT pairs.*, a.vector_length AS length_a, b.vector_length AS length_b,
           round(least(length_a, length_b) / greatest(length_a, length_b), 9) > 0.5 AS kept
    FROM pairs JOIN lengths a ON a.doc_id = doc_id_a JOIN lengths b ON b.doc_id = doc_id_b
    WHERE rounded >= 0.3)"""

# Fits TF-IDF independently for each ``collection`` in the relation ``members`` (collection, doc_id, title, text).
COLLECTION_TFIDF_CTES = f"""
keyed AS (SELECT {{'collection': collection, 'id': doc_id}} AS doc_id, title, text FROM members),
own_counts AS (
    SELECT doc_id.collection AS collection, doc_id.id AS id, term, count(*) AS tf
    FROM ({build_terms_sql("keyed")}) GROUP BY ALL),
own_vocabulary AS (
    SELECT collection, term, ln((1 + n_docs) / (1 + df)) + 1 AS idf,
           row_number() OVER (PARTITION BY collection ORDER BY df DESC, term) AS term_rank
    FROM (SELECT collection, term, count(*) AS df FROM own_counts GROUP BY ALL)
    JOIN (SELECT collection, count(*) AS n_docs FROM members GROUP BY ALL) USING (collection)),
own_weights AS (
    SELECT collection, id AS doc_id, term, term_rank,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY collection, id)) AS weight
    FROM own_counts JOIN own_vocabulary USING (collection, term)),
own_pairs AS (
    SELECT collection, a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, sum(a.weight * b.weight) AS similarity,
           arg_max(term, a.term_rank) AS max_common_term
    FROM own_weights a JOIN own_weights b USING (collection, term)
    WHERE a.doc_id < b.doc_id GROUP BY ALL)"""
