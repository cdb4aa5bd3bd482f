"""DuckDB reference queries for the ``families`` jobs that can be expressed in SQL."""

from textkin.plans.corpus_fit_sql import PAIRS_CTES, THRESHOLDS_CTE
from textkin.plans.ingest_sql import JUDGMENTS_CTES

_COMPONENTS_CTES = f"""{PAIRS_CTES}, {THRESHOLDS_CTE},
edges AS MATERIALIZED (SELECT threshold, doc_id, neighbour_id FROM links JOIN thresholds ON rounded >= threshold),
reachable(threshold, doc_id, origin) AS (
    SELECT threshold, doc_id, doc_id FROM edges GROUP BY ALL HAVING doc_id < min(neighbour_id)
    UNION SELECT threshold, neighbour_id, origin FROM reachable JOIN edges USING (threshold, doc_id)
          WHERE origin < neighbour_id),
components AS (SELECT threshold, doc_id, min(origin) AS component_id FROM reachable GROUP BY ALL)"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE {_COMPONENTS_CTES}
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT doc_id, coalesce(component_id, doc_id) AS component_id
      FROM eligible LEFT JOIN (FROM components WHERE threshold = 0.5) USING (doc_id))
"""

CLUSTER_HIERARCHY = f"""
WITH RECURSIVE {_COMPONENTS_CTES},
families AS (
    SELECT threshold, component_id, count(DISTINCT doc_id) AS n_docs, count(*) // 2 AS n_pairs
    FROM components JOIN edges USING (threshold, doc_id) GROUP BY ALL)
SELECT families.*, below.component_id AS parent_id
FROM families LEFT JOIN components below
  ON below.doc_id = families.component_id AND below.threshold = round(families.threshold - 0.2, 1)
"""

RELEVANCE_HOPS = f"""
WITH RECURSIVE {PAIRS_CTES}, {JUDGMENTS_CTES},
edges AS MATERIALIZED (FROM links WHERE rounded >= 0.5),
reached(query_id, doc_id, hops, start_doc_id) USING KEY (query_id, doc_id) AS (
    SELECT query_id, doc_id, 0, doc_id FROM judgments WHERE score > 0
    UNION ALL
    SELECT reached.query_id, neighbour_id, min(reached.hops) + 1, min(reached.start_doc_id)
    FROM reached JOIN edges USING (doc_id)
    ANTI JOIN recurring.reached known ON known.query_id = reached.query_id AND known.doc_id = neighbour_id
    GROUP BY ALL)
FROM reached ANTI JOIN judgments USING (query_id, doc_id)
"""
