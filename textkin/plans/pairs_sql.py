"""DuckDB reference queries for the ``pairs`` jobs."""

from textkin.plans.corpus_fit_sql import (
    COLLECTION_TFIDF_CTES,
    ELIGIBLE_CTE,
    TFIDF_FROM_TERMS_CTES,
    LEXICON_CTES,
    N_WORDS,
    PAIRS_CTES,
    PAIRS_FROM_WEIGHTS_CTES,
    THRESHOLDS_CTE,
    TOKENS,
)

SIMILAR_PAIRS = f"WITH {PAIRS_CTES} SELECT doc_id_a, doc_id_b, similarity FROM pairs WHERE rounded >= 0.5"

PREFIX_SIMILAR_PAIRS = f"""
WITH {PAIRS_CTES}
SELECT doc_id_a, doc_id_b, similarity, n_shared, arg_max(a.term, term_rank) AS max_common_term
FROM pairs JOIN weights a ON a.doc_id = doc_id_a JOIN weights b ON b.doc_id = doc_id_b AND b.term = a.term
JOIN vocabulary ON vocabulary.term = a.term
WHERE rounded >= 0.9 GROUP BY ALL
"""

SIMILAR_PAIRS_LENGTH_FILTERED = f"""
WITH {PAIRS_CTES} SELECT doc_id_a, doc_id_b, similarity, length_a, length_b FROM measured_pairs WHERE kept
"""

THRESHOLD_SWEEP = f"""
WITH {PAIRS_CTES}, {THRESHOLDS_CTE}
SELECT threshold, doc_id_a, doc_id_b, similarity FROM pairs JOIN thresholds ON rounded >= threshold
"""

SIMILAR_PAIRS_PER_SOURCE = f"""
WITH {LEXICON_CTES}, {ELIGIBLE_CTE},
members AS (SELECT *, dense_rank() OVER (ORDER BY source) AS collection FROM eligible), {COLLECTION_TFIDF_CTES}
SELECT source, doc_id_a, doc_id_b, similarity FROM own_pairs JOIN eligible ON doc_id = doc_id_a
WHERE round(similarity, 9) >= 0.5
"""

PLAIN_TEXT_SIMILAR_PAIRS = f"""
WITH eligible AS (SELECT doc_id, '' AS title, text FROM documents WHERE {N_WORDS} >= 50),
terms AS (SELECT doc_id, unnest({TOKENS}) AS term FROM eligible), {TFIDF_FROM_TERMS_CTES}, {PAIRS_FROM_WEIGHTS_CTES}
SELECT doc_id_a, doc_id_b, similarity FROM pairs WHERE rounded >= 0.5
"""
