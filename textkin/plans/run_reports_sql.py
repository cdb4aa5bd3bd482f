"""DuckDB SQL equivalents of the ``run_reports`` jobs."""

_SETTING_COLUMNS = "experiment_id, sample_name, heuristic, threshold"

RUN_LOG_MERGE = """
SELECT run_kind, run_id, experiment_id, sample_name, sample_size, heuristic, threshold, n_executors, n_slices,
       pairs_count, tfidf_time, cosine_time, find_time, exec_time, total_time, finished_at
FROM (SELECT 'exact' AS run_kind, * FROM exact_runs UNION BY NAME SELECT 'parallel' AS run_kind, * FROM parallel_runs)
"""

EXACT_TIME_REPORT = """
SELECT DISTINCT run_id, experiment_id, sample_name || if(heuristic, ' (heuristic)', '') AS series, threshold, total_time
FROM exact_runs
"""

REPORT_THRESHOLDS = """
SELECT experiment_id, threshold, rank() OVER (PARTITION BY experiment_id ORDER BY threshold)::INT AS threshold_rank,
       in_plain, in_heuristic, bool_and(in_plain AND in_heuristic) OVER (PARTITION BY experiment_id) AS consistent
FROM (SELECT experiment_id, threshold, bool_or(NOT heuristic) AS in_plain, bool_or(heuristic) AS in_heuristic
      FROM parallel_runs GROUP BY ALL)
"""

PARALLEL_TIME_REPORT = f"""
SELECT {_SETTING_COLUMNS}, n_executors, sample_name || if(heuristic, '_h', '') AS series,
       count(total_time) AS n_runs, avg(total_time) AS total_time
FROM (SELECT DISTINCT * FROM parallel_runs)
WHERE experiment_id IN (SELECT experiment_id FROM ({REPORT_THRESHOLDS}) WHERE consistent)
GROUP BY ALL
"""

EXECUTOR_SPEEDUP = f"""
WITH means AS (
    SELECT {_SETTING_COLUMNS}, n_executors, avg(total_time) AS mean_time
    FROM (SELECT DISTINCT * FROM parallel_runs) WHERE total_time > 0 AND n_executors > 0 GROUP BY ALL),
bases AS (
    SELECT {_SETTING_COLUMNS}, min(n_executors) AS base_executors, arg_min(mean_time, n_executors) AS base_time
    FROM means GROUP BY ALL)
SELECT means.*, base_executors, base_time / mean_time AS speedup, speedup * base_executors / n_executors AS efficiency
FROM means JOIN bases USING ({_SETTING_COLUMNS})
"""

BEST_RUN_CONFIGURATION = f"""
WITH means AS (
    SELECT run_kind, {_SETTING_COLUMNS}, n_executors, n_slices, avg(total_time) AS mean_time
    FROM ({RUN_LOG_MERGE}) WHERE total_time > 0 GROUP BY ALL)
SELECT {_SETTING_COLUMNS}, p.n_executors, p.n_slices, p.mean_time AS parallel_time, e.mean_time AS exact_time,
       exact_time / parallel_time AS speedup
FROM (FROM means WHERE run_kind = 'parallel') p LEFT JOIN (FROM means WHERE run_kind = 'exact') e USING ({_SETTING_COLUMNS})
QUALIFY row_number() OVER (PARTITION BY {_SETTING_COLUMNS} ORDER BY round(p.mean_time, 9), p.n_executors, p.n_slices) = 1
"""

HEURISTIC_TIME_SAVING = f"""
WITH means AS (
    SELECT run_kind, {_SETTING_COLUMNS}, coalesce(n_executors, 0) AS executors, coalesce(n_slices, 0) AS slices,
           avg(total_time) AS mean_time, avg(pairs_count) AS mean_pairs
    FROM ({RUN_LOG_MERGE}) WHERE total_time NOTNULL AND pairs_count NOTNULL GROUP BY ALL)
SELECT run_kind, sample_name, threshold, count(*) AS n_cells,
       sum(h.mean_time) / nullif(sum(p.mean_time), 0) AS time_ratio,
       sum(h.mean_pairs) / nullif(sum(p.mean_pairs), 0) AS pairs_ratio
FROM means p JOIN means h USING (run_kind, experiment_id, sample_name, threshold, executors, slices)
WHERE h.heuristic AND NOT p.heuristic GROUP BY ALL
"""

RUN_COUNT_RECONCILIATION = f"""
SELECT *, CASE WHEN exact_min ISNULL AND parallel_min ISNULL THEN 'no_counts'
               WHEN parallel_min ISNULL THEN 'exact_only' WHEN exact_min ISNULL THEN 'parallel_only'
               WHEN exact_min = exact_max AND exact_min = parallel_min AND exact_min = parallel_max THEN 'agree'
               ELSE 'differ' END AS status
FROM (SELECT {_SETTING_COLUMNS}, min(pairs_count) AS exact_min, max(pairs_count) AS exact_max FROM exact_runs GROUP BY ALL)
FULL JOIN (SELECT {_SETTING_COLUMNS}, min(pairs_count) AS parallel_min, max(pairs_count) AS parallel_max
           FROM parallel_runs GROUP BY ALL) USING ({_SETTING_COLUMNS})
"""
