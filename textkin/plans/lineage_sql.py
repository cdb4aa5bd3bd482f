"""DuckDB reference queries for the ``lineage`` jobs."""

from textkin.plans.corpus_fit_sql import (
    TFIDF_CTES,
    PAIRS_CTES,
    build_terms_sql,
    build_weights_sql,
)

DOCUMENT_ORIGINS = f"""
WITH RECURSIVE {PAIRS_CTES},
dated AS (SELECT doc_id, published_at FROM eligible WHERE published_at IS NOT NULL),
parents AS MATERIALIZED (
    SELECT links.doc_id, neighbour_id AS parent_id, similarity
    FROM links JOIN dated own ON own.doc_id = links.doc_id JOIN dated other ON other.doc_id = neighbour_id
    WHERE rounded >= 0.5 AND (other.published_at, other.doc_id) < (own.published_at, own.doc_id)
    QUALIFY row_number() OVER (PARTITION BY links.doc_id ORDER BY rounded DESC, other.published_at, neighbour_id) = 1),
traced(doc_id, parent_id, similarity, origin_id, depth) AS (
    SELECT doc_id, NULL::VARCHAR, NULL::DOUBLE, doc_id, 0 FROM dated ANTI JOIN parents USING (doc_id)
    UNION ALL SELECT parents.*, origin_id, depth + 1 FROM parents JOIN traced ON traced.doc_id = parents.parent_id)
FROM traced
"""

REVISION_HISTORY = f"""
WITH {TFIDF_CTES},
versions AS MATERIALIZED (
    SELECT *, row_number() OVER own AS version, lead(changed_at) OVER own AS valid_to,
           CASE WHEN deleted THEN 'deleted' WHEN NOT lag(deleted) OVER own THEN 'revised' ELSE 'added' END AS action
    FROM (SELECT doc_id, title, text, false AS deleted FROM corpus
          UNION ALL BY NAME SELECT DISTINCT * FROM corpus_updates)
    WINDOW own AS (PARTITION BY doc_id ORDER BY changed_at NULLS FIRST, update_id)),
keyed AS (SELECT {{'id': doc_id, 'version': version}} AS doc_id, title, text FROM versions),
version_weights AS ({build_weights_sql(build_terms_sql("keyed"))}),
scores AS (
    SELECT a.doc_id.id AS doc_id, a.doc_id.version AS version, sum(a.weight * b.weight) AS score
    FROM version_weights a JOIN version_weights b
      ON a.term = b.term AND a.doc_id.id = b.doc_id.id AND a.doc_id.version = b.doc_id.version + 1
    GROUP BY ALL)
SELECT doc_id, version, update_id, changed_at AS valid_from, valid_to, action,
       CASE WHEN action = 'revised' THEN coalesce(score, 0) END AS similarity
FROM versions LEFT JOIN scores USING (doc_id, version)
"""
