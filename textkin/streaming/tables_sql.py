"""DuckDB reference queries for the output of the ``tables`` streams once all input is processed."""

from textkin.plans.corpus_fit_sql import (
    TFIDF_CTES,
    LEXICON_CTES,
    N_WORDS,
    build_cleaned_text_sql,
)
from textkin.plans.ingest_sql import PARSED_LINES_CTES
from textkin.plans.updates_sql import LATEST_CHANGES_CTE

STREAM_CORPUS_INGEST = f"""
WITH {PARSED_LINES_CTES}
SELECT parsed.dataset_name, count(*) AS n_lines, count(*) FILTER (parsed.doc_id ISNULL) AS n_bad,
       count(loaded.doc_id) AS n_docs, count(*) FILTER ({N_WORDS} >= 50) AS n_eligible,
       sum({N_WORDS})::BIGINT AS total_words
FROM parsed LEFT JOIN loaded USING (line_id) GROUP BY ALL
"""

STREAM_CLEAN_TEXT_UPSERT = f"""
WITH {LEXICON_CTES}, {LATEST_CHANGES_CTE}, live AS (FROM changes WHERE NOT deleted AND {N_WORDS} >= 50)
SELECT doc_id, update_id, tokens FROM live JOIN ({build_cleaned_text_sql("live")}) USING (doc_id)
"""

STREAM_DOCUMENT_FREQUENCY = f"""
WITH {TFIDF_CTES} SELECT term, df, count(*) AS occurrences, idf FROM terms JOIN vocabulary USING (term) GROUP BY ALL
"""

STREAM_RUN_MONITOR = """
SELECT finished_at::DATE AS run_date, sample_name, heuristic, n_executors, count(*) AS n_runs,
       count(total_time) AS n_timed, avg(total_time) AS mean_time, max(total_time) AS max_time
FROM (SELECT DISTINCT * FROM parallel_runs) GROUP BY ALL
"""
