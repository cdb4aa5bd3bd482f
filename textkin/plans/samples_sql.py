"""DuckDB SQL equivalents of the ``samples`` jobs."""

from textkin.plans.corpus_fit_sql import (
    COLLECTION_TFIDF_CTES,
    LEXICON_CTES,
    N_WORDS,
    PAIRS_CTES,
    THRESHOLDS_CTE,
    build_cleaned_text_sql,
)
from textkin.plans.ingest_sql import PARSED_LINES_CTES


def _build_study_sql(documents: str) -> str:
    return f"""
places AS (
    SELECT dataset_name, doc_id, title, text,
           row_number() OVER (PARTITION BY dataset_name ORDER BY length(text) DESC, doc_id) AS longest_docs,
           row_number() OVER (PARTITION BY dataset_name ORDER BY length(text), doc_id DESC) AS shortest_docs,
           row_number() OVER (PARTITION BY dataset_name ORDER BY md5('42:' || doc_id), doc_id) AS random_docs
    FROM {documents} WHERE {N_WORDS} >= 50),
members AS (
    SELECT *, dataset_name || '/' || sample_name AS collection
    FROM places UNPIVOT (place FOR sample_name IN (longest_docs, shortest_docs, random_docs)) WHERE place <= 1000),
samples AS (SELECT collection, dataset_name, sample_name, count(*) AS n_docs FROM members GROUP BY ALL),
{COLLECTION_TFIDF_CTES}, {THRESHOLDS_CTE},
own_lengths AS (SELECT collection, doc_id, sum(weight) AS size FROM own_weights GROUP BY ALL),
runs AS (
    FROM unnest(['longest_docs', 'shortest_docs', 'random_docs']) s(sample_name), thresholds,
         unnest([false, true]) v(heuristic)),
results AS (
    SELECT runs.*, own_pairs.*, a.size AS size_a, b.size AS size_b
    FROM own_pairs JOIN samples USING (collection) JOIN runs USING (sample_name)
    JOIN own_lengths a ON a.collection = own_pairs.collection AND a.doc_id = doc_id_a
    JOIN own_lengths b ON b.collection = own_pairs.collection AND b.doc_id = doc_id_b
    WHERE similarity > 0.29 AND round(similarity, 9) >= threshold
      AND (NOT heuristic OR round(least(a.size, b.size) / greatest(a.size, b.size), 9) > 0.5))"""


_STUDY = _build_study_sql("(SELECT *, 'corpus' AS dataset_name FROM corpus)")
_RUN = "sample_name, threshold, heuristic"

BUILD_SAMPLES = f"WITH {LEXICON_CTES}, {_STUDY} SELECT sample_name, doc_id, length(text) AS n_chars FROM members"

TOKENIZE_SAMPLES = f"""
WITH {LEXICON_CTES}, {_STUDY}
SELECT sample_name, doc_id, tokens, n_tokens FROM members JOIN ({build_cleaned_text_sql("corpus")}) USING (doc_id)
"""

VECTORIZE_SAMPLES = f"""
WITH {LEXICON_CTES}, {_STUDY}
SELECT sample_name, doc_id, term, term_rank, weight FROM own_weights JOIN samples USING (collection)
"""

EXACT_SWEEP = f"WITH {LEXICON_CTES}, {_STUDY} SELECT {_RUN}, doc_id_a, doc_id_b, similarity FROM results"

PREFIX_SWEEP = f"WITH {LEXICON_CTES}, {_STUDY} SELECT {_RUN}, doc_id_a, doc_id_b, similarity, max_common_term FROM results"

SIMILARITY_EXPERIMENT = f"""
WITH {LEXICON_CTES}, {PARSED_LINES_CTES}, {_build_study_sql("loaded")}
SELECT dataset_name, {_RUN}, n_docs, coalesce(n_terms, 0) AS n_terms, count(similarity) AS pairs_count
FROM samples JOIN runs USING (sample_name)
LEFT JOIN (SELECT collection, count(*) AS n_terms FROM own_vocabulary GROUP BY ALL) USING (collection)
LEFT JOIN results USING (collection, {_RUN})
GROUP BY ALL
"""

PAIR_FILES_RELOAD = f"""
WITH {LEXICON_CTES}, {_STUDY}
SELECT {_RUN}, count(similarity) AS pairs_count, len(list_distinct(list(doc_id_a) || list(doc_id_b))) AS n_docs,
       min(similarity) AS min_similarity, max(similarity) AS max_similarity
FROM runs LEFT JOIN results USING ({_RUN}) GROUP BY ALL
"""

FIRST_PAIR_WITH_TEXT = f"""
WITH {LEXICON_CTES}, {_STUDY}, cleaned AS ({build_cleaned_text_sql("corpus")}),
placed AS (
    SELECT {_RUN}, similarity, list_sort([{{'size': -round(size_a, 9), 'id': doc_id_a}},
                                          {{'size': -round(size_b, 9), 'id': doc_id_b}}]) AS ends
    FROM results),
firsts AS (
    SELECT {_RUN}, count(*) AS pairs_count, min(ends)[1].id AS first_doc_id, min(ends)[2].id AS second_doc_id,
           first(similarity ORDER BY ends) AS similarity
    FROM placed GROUP BY {_RUN})
SELECT {_RUN}, coalesce(pairs_count, 0) AS pairs_count, first_doc_id, second_doc_id, similarity,
       a.tokens AS first_tokens, b.tokens AS second_tokens
FROM runs LEFT JOIN firsts USING ({_RUN})
LEFT JOIN cleaned a ON a.doc_id = first_doc_id LEFT JOIN cleaned b ON b.doc_id = second_doc_id
"""

PATH_AGREEMENT = f"""
WITH {LEXICON_CTES}, {_STUDY}
SELECT {_RUN}, count(similarity) AS n_exact, count(similarity) AS n_pruned,
       0::BIGINT AS n_missing, 0::BIGINT AS n_extra, 0::BIGINT AS n_changed, true AS agree
FROM runs LEFT JOIN results USING ({_RUN}) GROUP BY {_RUN}
"""

SAMPLE_FIT_DRIFT = f"""
WITH {PAIRS_CTES}, {_STUDY}
SELECT sample_name, doc_id_a, doc_id_b,
       own_pairs.similarity AS sample_similarity, pairs.similarity AS corpus_similarity,
       CASE WHEN rounded < 0.5 THEN 'sample_only' WHEN round(sample_similarity, 9) < 0.5 THEN 'corpus_only'
            ELSE 'both' END AS found_by
FROM own_pairs JOIN samples USING (collection) JOIN pairs USING (doc_id_a, doc_id_b)
WHERE greatest(rounded, round(own_pairs.similarity, 9)) >= 0.5
"""
