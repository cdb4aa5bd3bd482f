"""DuckDB reference queries for the output of the ``similarity`` streams once all input is processed."""

from textkin.plans.corpus_fit_sql import (
    TFIDF_CTES,
    N_WORDS,
    PAIRS_CTES,
    build_terms_sql,
    build_weights_sql,
)

STREAM_SIMILARITY_ALERTS = f"""
WITH {TFIDF_CTES},
versions AS (
    SELECT DISTINCT update_id AS doc_id, corpus_updates.doc_id AS own_id, title, text
    FROM corpus_updates WHERE NOT deleted AND {N_WORDS} >= 50),
matches AS (
    SELECT a.doc_id AS update_id, own_id, b.doc_id AS match_id, sum(a.weight * b.weight) AS similarity
    FROM ({build_weights_sql(build_terms_sql("versions"))}) a JOIN versions USING (doc_id) JOIN weights b USING (term)
    WHERE b.doc_id <> own_id GROUP BY ALL HAVING round(similarity, 9) >= 0.7)
SELECT update_id, own_id AS doc_id, count(*) OVER (PARTITION BY update_id) AS n_matches, match_id AS best_doc_id,
       similarity
FROM matches QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY round(similarity, 9) DESC, match_id) = 1
"""

STREAM_RECENT_PAIRS = f"""
WITH {PAIRS_CTES}
SELECT doc_id_a, doc_id_b, similarity, gap // 1000000 AS gap_seconds
FROM (SELECT pairs.*, abs(epoch_us(a.published_at) - epoch_us(b.published_at)) AS gap
      FROM pairs JOIN corpus a ON a.doc_id = doc_id_a JOIN corpus b ON b.doc_id = doc_id_b WHERE rounded >= 0.7)
WHERE gap <= epoch_us(INTERVAL 720 HOUR)
"""
