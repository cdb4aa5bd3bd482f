"""DuckDB reference queries for the ``pair_reports`` jobs."""

from textkin.plans.corpus_fit_sql import PAIRS_CTES, THRESHOLDS_CTE

LENGTH_FILTER_LOSS = f"""
WITH {PAIRS_CTES}, {THRESHOLDS_CTE}
SELECT threshold, count(similarity) AS pairs_count, count(*) FILTER (kept) AS kept_count,
       kept_count / nullif(pairs_count, 0) AS recall, max(similarity) FILTER (NOT kept) AS max_lost_similarity
FROM thresholds LEFT JOIN measured_pairs ON rounded >= threshold GROUP BY threshold
"""

SIMILARITY_HISTOGRAM = f"""
WITH {PAIRS_CTES}
SELECT step::INT AS threshold_percent, count(*) FILTER (rounded < (step + 1) / 100) AS pairs_in_bin,
       count(rounded) AS pairs_at_least
FROM range(30, 101) steps(step) LEFT JOIN measured_pairs ON rounded >= step / 100 GROUP BY step
"""

TOP_NEIGHBOURS = f"""
WITH {PAIRS_CTES}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY rounded DESC, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, similarity
FROM links WHERE rounded >= 0.3 QUALIFY neighbour_rank <= 10
"""

NEIGHBOUR_COUNTS = f"""
WITH {PAIRS_CTES}
SELECT doc_id, count(rounded) AS n_at_30, count(*) FILTER (rounded >= 0.5) AS n_at_50,
       count(*) FILTER (rounded >= 0.7) AS n_at_70, count(*) FILTER (rounded >= 0.9) AS n_at_90,
       max(similarity) AS max_similarity
FROM eligible LEFT JOIN (FROM links WHERE rounded >= 0.3) USING (doc_id) GROUP BY doc_id
"""

PAIR_SHARED_TERMS = f"""
WITH {PAIRS_CTES},
shared AS (
    SELECT doc_id_a, doc_id_b, a.term, a.weight * b.weight AS contribution, similarity
    FROM pairs JOIN weights a ON a.doc_id = doc_id_a JOIN weights b ON b.doc_id = doc_id_b AND b.term = a.term
    WHERE rounded >= 0.7)
SELECT doc_id_a, doc_id_b,
       row_number() OVER (PARTITION BY doc_id_a, doc_id_b ORDER BY round(contribution, 9) DESC, term)::INT
           AS contribution_rank,
       term, contribution, similarity
FROM shared QUALIFY contribution_rank <= 5
"""

SOURCE_OVERLAP = f"""
WITH {PAIRS_CTES}
SELECT sources[1] AS source_a, sources[2] AS source_b, count(*) AS pairs_count,
       len(list_distinct(list(doc_id_a) || list(doc_id_b))) AS n_docs, avg(similarity) AS mean_similarity
FROM (SELECT pairs.*, list_sort([a.source, b.source], 'ASC', 'NULLS FIRST') AS sources
      FROM pairs JOIN corpus a ON a.doc_id = doc_id_a JOIN corpus b ON b.doc_id = doc_id_b WHERE rounded >= 0.7)
GROUP BY sources
"""
