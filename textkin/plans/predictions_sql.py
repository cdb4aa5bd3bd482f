"""DuckDB reference queries for the ``predictions`` jobs that can be expressed in SQL."""

from textkin.plans.retrieval_sql import SCORED_QUERIES_CTES

THRESHOLD_CALIBRATION = f"""
WITH {SCORED_QUERIES_CTES},
cuts AS (SELECT DISTINCT round(similarity, 9) AS threshold FROM examples WHERE split_name = 'train'),
outcomes AS (
    SELECT split_name, threshold, count(*) AS n_examples, count(*) FILTER (score > 0) AS n_relevant,
           count(*) FILTER (round(similarity, 9) >= threshold) AS n_predicted,
           count(*) FILTER (round(similarity, 9) >= threshold AND score > 0) AS n_correct,
           coalesce(2 * n_correct / nullif(n_relevant + n_predicted, 0), 0) AS f1
    FROM examples, cuts GROUP BY split_name, threshold)
FROM outcomes
WHERE threshold = (SELECT first(threshold ORDER BY f1 DESC, threshold DESC) FROM outcomes WHERE split_name = 'train')
"""
