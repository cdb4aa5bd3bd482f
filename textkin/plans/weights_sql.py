"""DuckDB SQL equivalents of the jobs in ``weights``."""

from textkin.plans.corpus_fit_sql import TFIDF_CTES

TERM_FREQUENCY = (
    f"WITH {TFIDF_CTES} SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL"
)

VOCABULARY_IDF = f"WITH {TFIDF_CTES} FROM vocabulary"

TFIDF_VECTORS = f"WITH {TFIDF_CTES} FROM weights"

DOCS_BY_VECTOR_LENGTH = f"""
WITH {TFIDF_CTES}
SELECT *, row_number() OVER (ORDER BY round(vector_length, 9) DESC, doc_id) - 1 AS doc_index
FROM (SELECT doc_id, count(term) AS n_terms, coalesce(sum(weight), 0) AS vector_length
      FROM eligible LEFT JOIN weights USING (doc_id) GROUP BY doc_id)
"""

DOC_KEYWORDS = f"""
WITH {TFIDF_CTES}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term)::INT AS keyword_rank,
       term, weight
FROM weights QUALIFY keyword_rank <= 10
"""
