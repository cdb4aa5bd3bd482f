"""DuckDB SQL equivalents of the jobs in ``texts``."""

from textkin.plans.corpus_fit_sql import (
    LEXICON_CTES,
    N_WORDS,
    TOKENS,
    build_cleaned_text_sql,
)

_LENGTHS_SUBQUERY = f"(SELECT doc_id, source, {N_WORDS} AS n_words, coalesce(length(text), 0) AS n_chars FROM corpus)"

DOC_WORD_COUNTS = f"SELECT doc_id, n_words, n_chars, n_words >= 50 AS eligible FROM {_LENGTHS_SUBQUERY}"

DOCS_BY_LENGTH = f"""
SELECT doc_id, row_number() OVER (ORDER BY n_chars DESC, doc_id) - 1 AS doc_index, n_chars, n_words
FROM {_LENGTHS_SUBQUERY} WHERE n_words >= 50
"""

LENGTH_PREVIEW = f"""
WITH numbered AS (SELECT *, count(*) OVER () AS n_docs FROM ({DOCS_BY_LENGTH}))
SELECT 'longest' AS extreme, (doc_index + 1)::INT AS place, doc_id, n_chars, n_words FROM numbered WHERE place <= 50
UNION ALL
SELECT 'shortest', (n_docs - doc_index)::INT AS place, doc_id, n_chars, n_words FROM numbered WHERE place <= 50
"""

CORPUS_PROFILE = f"""
SELECT source, count(*) AS n_docs, count(*) FILTER (n_words = 0) AS n_blank,
       count(*) FILTER (n_words BETWEEN 1 AND 49) AS n_short, count(*) FILTER (n_words >= 50) AS n_eligible,
       sum(n_words)::BIGINT AS total_words, max(n_chars) AS max_chars
FROM {_LENGTHS_SUBQUERY} GROUP BY source
"""

COMPACT_DOCUMENTS = "SELECT doc_id, concat(title, ' ', text) AS full_text FROM corpus"

TOKENIZE_DOCUMENTS = f"""
SELECT doc_id, coalesce(array_to_string(words, ' '), '') AS tokens, len(words) AS n_tokens
FROM (SELECT doc_id, {TOKENS} AS words FROM corpus)
"""

REMOVE_STOPWORDS = f"""
WITH lemmas AS (SELECT '' AS term, '' AS lemma WHERE false), {LEXICON_CTES} {build_cleaned_text_sql("corpus")}
"""

CLEAN_TEXT = f"WITH {LEXICON_CTES} {build_cleaned_text_sql('corpus')}"

TOKEN_CLEANING_REPORT = f"""
WITH {LEXICON_CTES},
counts AS (
    SELECT token, count(*) AS occurrences, count(DISTINCT doc_id) AS n_docs, token IN (FROM stop_list) AS dropped
    FROM (SELECT doc_id, unnest({TOKENS}) AS token FROM corpus) GROUP BY token)
SELECT token, occurrences, n_docs,
       CASE WHEN dropped THEN 'stopword' WHEN lemma <> token THEN 'lemmatized' ELSE 'kept' END AS outcome,
       CASE WHEN NOT dropped THEN coalesce(lemma, token) END AS term
FROM counts LEFT JOIN base_forms USING (token)
"""
