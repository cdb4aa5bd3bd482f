"""DuckDB reference queries for the ``pruning`` jobs."""

from textkin.plans.corpus_fit_sql import TFIDF_CTES, THRESHOLDS_CTE

_PREFIX_INDEX_CTES = f"""{TFIDF_CTES}, {THRESHOLDS_CTE},
maxima AS (SELECT term, max(weight) AS max_weight FROM weights GROUP BY term),
bounded AS (
    SELECT *, round(sum(weight * max_weight) OVER (PARTITION BY doc_id ORDER BY term_rank), 9) AS bound
    FROM weights JOIN maxima USING (term) JOIN vocabulary USING (term)),
posted AS (FROM bounded WHERE bound >= 0.9)"""

TERM_MAX_WEIGHT = f"""
WITH {TFIDF_CTES}
SELECT term, max(weight) AS max_weight, first(doc_id ORDER BY round(weight, 9) DESC, doc_id) AS doc_id
FROM weights GROUP BY term
"""

PREFIX_BOUNDS = f"""
WITH {_PREFIX_INDEX_CTES}
SELECT threshold, doc_id, arg_min(term, term_rank) FILTER (bound >= threshold) AS first_posted_term,
       coalesce(min(term_rank) FILTER (bound >= threshold) - 1, (SELECT count(*) FROM vocabulary)) AS bound_rank,
       count(*) FILTER (bound >= threshold) AS n_posted, count(*) FILTER (bound < threshold) AS n_skipped
FROM eligible LEFT JOIN bounded USING (doc_id), thresholds GROUP BY threshold, doc_id
"""

PREFIX_POSTINGS = f"""
WITH {_PREFIX_INDEX_CTES} SELECT term, doc_id, weight, count(*) OVER (PARTITION BY term) AS list_size FROM posted
"""

CANDIDATE_PAIRS = f"""
WITH {_PREFIX_INDEX_CTES}
SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, count(*) AS n_posted_shared,
       arg_max(term, a.term_rank) AS max_common_term
FROM posted a JOIN posted b USING (term) WHERE a.doc_id < b.doc_id GROUP BY ALL
"""

PRUNING_REPORT = f"""
WITH {_PREFIX_INDEX_CTES},
lists AS (SELECT threshold, term, df, count(*) FILTER (bound >= threshold) AS k FROM bounded, thresholds GROUP BY ALL)
SELECT threshold, coalesce(sum(df), 0)::BIGINT AS n_postings,
       coalesce(sum(df * (df - 1) // 2), 0)::BIGINT AS full_comparisons, coalesce(sum(k), 0)::BIGINT AS n_posted,
       coalesce(sum(k * (k - 1) // 2), 0)::BIGINT AS pruned_comparisons, coalesce(max(k), 0) AS longest_list
FROM thresholds LEFT JOIN lists USING (threshold) GROUP BY threshold
"""
