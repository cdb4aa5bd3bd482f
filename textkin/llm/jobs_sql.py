"""DuckDB reference queries for the ``jobs`` that can be expressed in SQL. Input tables must have unique ids."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[i + 1:i + 3] FOR i IN range(greatest(len(words) - 2, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT *, doc_id = component_id AS kept, count(*) OVER (PARTITION BY component_id) AS group_size
FROM sizes JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(concat(text)) AS n_chars,
             regexp_replace(concat(text), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
"""

WEB_ARCHIVE = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i + 1:i + 5])::INT]
                        FOR i IN range(0, 160, 5)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, concat(html) AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
             min(page_id) OVER (PARTITION BY payload) AS first_id
      FROM pages)
"""
