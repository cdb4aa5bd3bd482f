"""DuckDB SQL equivalents of the jobs in ``updates``."""

from textkin.plans.corpus_fit_sql import (
    TFIDF_CTES,
    N_WORDS,
    build_terms_sql,
    build_weights_sql,
)

LATEST_CHANGES_CTE = """
changes AS (
    FROM corpus_updates QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

_UPDATED_CORPUS_CTES = f"""{LATEST_CHANGES_CTE},
updated AS (
    SELECT doc_id, title, text, source, NULL::BIGINT AS update_id, 'unchanged' AS status
    FROM corpus ANTI JOIN changes USING (doc_id)
    UNION ALL
    SELECT doc_id, title, text, source, update_id, if(doc_id IN (SELECT doc_id FROM corpus), 'revised', 'added')
    FROM changes WHERE NOT deleted)"""

_UPDATED_WEIGHTS_CTES = f"""{TFIDF_CTES}, {_UPDATED_CORPUS_CTES},
current AS (FROM updated WHERE {N_WORDS} >= 50),
current_weights AS (
    SELECT *, doc_id IN (SELECT doc_id FROM changes) AS changed FROM ({build_weights_sql(build_terms_sql("current"))}))"""

CORPUS_UPSERT = f"WITH {_UPDATED_CORPUS_CTES} FROM updated"

VECTORIZE_NEW_DOCUMENTS = f"WITH {_UPDATED_WEIGHTS_CTES} SELECT doc_id, term, weight FROM current_weights WHERE changed"

MATCH_NEW_DOCUMENTS = f"""
WITH {_UPDATED_WEIGHTS_CTES}
SELECT a.doc_id AS new_doc_id, b.doc_id AS corpus_doc_id, sum(a.weight * b.weight) AS similarity
FROM current_weights a JOIN weights b USING (term) WHERE changed AND a.doc_id <> b.doc_id
GROUP BY ALL HAVING round(similarity, 9) >= 0.5
"""

VOCABULARY_REFRESH = f"""
WITH {_UPDATED_WEIGHTS_CTES}
SELECT term, coalesce(df, 0) AS df_before, coalesce(new_df, 0) AS df_after, idf AS idf_before,
       ln((1 + (SELECT count(*) FROM current)) / (1 + new_df)) + 1 AS idf_after
FROM vocabulary
FULL JOIN (SELECT term, count(DISTINCT doc_id) AS new_df FROM ({build_terms_sql("current")}) GROUP BY term) USING (term)
"""

PAIRS_REFRESH = f"""
WITH {_UPDATED_WEIGHTS_CTES}
SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, sum(a.weight * b.weight) AS similarity,
       a.changed OR b.changed AS refreshed
FROM current_weights a JOIN current_weights b USING (term) WHERE a.doc_id < b.doc_id
GROUP BY ALL HAVING round(similarity, 9) >= 0.5
"""
