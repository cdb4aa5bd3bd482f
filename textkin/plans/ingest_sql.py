"""DuckDB reference queries for the ``ingest`` jobs."""

PARSED_LINES_CTES = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*[{]') THEN line END AS object
    FROM corpus_lines),
parsed AS (
    SELECT *, CASE WHEN doc_id NOTNULL THEN max(line_id) OVER (PARTITION BY dataset_name, doc_id) END AS winning_line_id
    FROM (SELECT *, nullif(object ->> '$._id', '') AS doc_id FROM objects)),
loaded AS (
    SELECT dataset_name, doc_id, object ->> '$.title' AS title, object ->> '$.text' AS text, line_id
    FROM parsed WHERE line_id = winning_line_id)"""

JUDGMENTS_CTES = """
all_judgments AS (
    SELECT split_name, query_id, doc_id, arg_max(score, line_id) AS score
    FROM qrels SEMI JOIN search_queries USING (query_id)
    WHERE doc_id NOTNULL AND score NOTNULL GROUP BY ALL),
judgments AS (SELECT query_id, doc_id, score FROM all_judgments WHERE split_name = 'test')"""

CORPUS_INGEST = f"WITH {PARSED_LINES_CTES} FROM loaded"

CORPUS_QUARANTINE = rf"""
WITH {PARSED_LINES_CTES}
SELECT line_id, dataset_name,
       CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank' WHEN object ISNULL THEN 'malformed'
            WHEN doc_id ISNULL THEN 'no_id' ELSE 'superseded' END AS reason,
       doc_id, winning_line_id, line
FROM parsed WHERE line_id IS DISTINCT FROM winning_line_id
"""

JUDGMENTS_INGEST = f"""
WITH {JUDGMENTS_CTES}
SELECT query_id, doc_id, score, text AS query_text, doc_id IN (SELECT doc_id FROM corpus) AS in_corpus
FROM judgments JOIN search_queries USING (query_id)
"""
