"""DuckDB SQL equivalents of the ``retrieval`` jobs."""

from textkin.plans.corpus_fit_sql import (
    TFIDF_CTES,
    PAIRS_CTES,
    THRESHOLDS_CTE,
    build_terms_sql,
    build_weights_sql,
)
from textkin.plans.ingest_sql import JUDGMENTS_CTES

SCORED_QUERIES_CTES = f"""{TFIDF_CTES}, {JUDGMENTS_CTES},
queries AS (SELECT query_id AS doc_id, '' AS title, text FROM search_queries),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(q.weight * d.weight) AS similarity, count(*) AS n_shared
    FROM ({build_weights_sql(build_terms_sql("queries"))}) q JOIN weights d USING (term) GROUP BY ALL),
results AS (
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, doc_id)::INT AS result_rank,
           doc_id, similarity
    FROM scores QUALIFY result_rank <= 10),
examples AS (
    SELECT split_name, query_id, doc_id, score, coalesce(similarity, 0) AS similarity, coalesce(n_shared, 0) AS n_shared
    FROM all_judgments SEMI JOIN eligible USING (doc_id) LEFT JOIN scores USING (query_id, doc_id))"""

QUERY_SEARCH = f"WITH {SCORED_QUERIES_CTES} FROM results"

JUDGED_SIMILARITY = f"WITH {SCORED_QUERIES_CTES} SELECT * EXCLUDE (split_name) FROM examples WHERE split_name = 'test'"

RETRIEVAL_QUALITY = f"""
WITH {SCORED_QUERIES_CTES},
relevant AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC) AS ideal_rank
    FROM judgments WHERE score > 0)
SELECT query_id, count(*) AS n_relevant, count(result_rank) AS n_hits, n_hits / 10 AS precision_at_10,
       n_hits / n_relevant AS recall_at_10, coalesce(1 / min(result_rank), 0) AS reciprocal_rank,
       coalesce(sum(score / log2(result_rank + 1)), 0)
           / sum(score / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ndcg_at_10
FROM relevant LEFT JOIN results USING (query_id, doc_id) GROUP BY query_id
"""

PAIR_JUDGMENT_AGREEMENT = f"""
WITH {PAIRS_CTES}, {JUDGMENTS_CTES}, {THRESHOLDS_CTE},
cases AS (
    SELECT rounded, (a.score > 0)::INT + (b.score > 0)::INT AS n_relevant
    FROM measured_pairs JOIN judgments a ON a.doc_id = doc_id_a
    JOIN judgments b ON b.doc_id = doc_id_b AND b.query_id = a.query_id)
SELECT threshold, count(*) FILTER (n_relevant = 2) AS both_relevant, count(*) FILTER (n_relevant = 1) AS one_relevant,
       count(*) FILTER (n_relevant = 0) AS none_relevant,
       both_relevant / nullif(both_relevant + one_relevant, 0) AS agreement
FROM thresholds LEFT JOIN cases ON rounded >= threshold GROUP BY threshold
"""
