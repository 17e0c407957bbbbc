"""Reference SQL (DuckDB dialect) for the link-graph queries.

Over views ``title_lines`` and ``link_lines``, each constant states what the
matching query in ``plans.link_graph`` returns.
"""

from __future__ import annotations

_CTL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

GRAPH_CTE = rf"""
WITH pages AS (
  SELECT CAST(line_no AS BIGINT) AS page_id, regexp_replace(line, {_CTL}, '', 'g') AS title
  FROM title_lines
),
split_lines AS (
  SELECT CAST(line_no AS BIGINT) AS line_no,
         regexp_replace(split_part(line, ':', 1), {_CTL}, '', 'g') AS src_text,
         string_split(regexp_replace(split_part(line, ':', 2), {_CTL}, '', 'g'), ' ') AS tokens
  FROM link_lines
),
adjacency AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(src_text, '[0-9]+') THEN TRY_CAST(src_text AS BIGINT) END AS src,
         list_filter(
           list_transform(tokens, lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END),
           lambda x: x IS NOT NULL) AS targets
  FROM split_lines
),
valid AS (SELECT * FROM adjacency WHERE src IS NOT NULL),
edges AS (SELECT src, unnest(targets) AS dst FROM valid)
"""

READ_ADJACENCY_SQL = GRAPH_CTE + "SELECT line_no, src, targets FROM valid"

TO_EDGES_SQL = GRAPH_CTE + "SELECT src, dst FROM edges"

NO_OUTLINK_IDS_SQL = GRAPH_CTE + "SELECT page_id FROM pages WHERE page_id NOT IN (SELECT src FROM valid)"

NO_OUTLINK_TITLES_SQL = GRAPH_CTE + "SELECT title FROM pages WHERE page_id NOT IN (SELECT src FROM valid)"

NO_OUTLINK_IDS_STRICT_SQL = GRAPH_CTE + """
SELECT page_id FROM pages WHERE page_id NOT IN (SELECT src FROM valid WHERE len(targets) > 0)
"""

NO_INLINK_IDS_SQL = GRAPH_CTE + "SELECT page_id FROM pages WHERE page_id NOT IN (SELECT dst FROM edges)"

NO_INLINK_TITLES_SQL = GRAPH_CTE + "SELECT title FROM pages WHERE page_id NOT IN (SELECT dst FROM edges)"

ISOLATED_PAGES_SQL = GRAPH_CTE + """
SELECT page_id, title FROM pages
WHERE page_id NOT IN (SELECT src FROM valid) AND page_id NOT IN (SELECT dst FROM edges)
"""

OUT_DEGREE_SQL = GRAPH_CTE + """
SELECT p.page_id, CAST(coalesce(sum(len(v.targets)), 0) AS BIGINT) AS out_links
FROM pages p LEFT JOIN valid v ON v.src = p.page_id GROUP BY p.page_id
"""

IN_DEGREE_SQL = GRAPH_CTE + """
SELECT p.page_id, CAST(coalesce(c.links, 0) AS BIGINT) AS in_links
FROM pages p LEFT JOIN (SELECT dst, count(*) AS links FROM edges GROUP BY dst) c ON c.dst = p.page_id
"""

TOP_LINKED_PAGES_SQL = GRAPH_CTE + """
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, page_id) AS INTEGER) AS rank, page_id, title, in_links
FROM (
  SELECT p.page_id, p.title, CAST(coalesce(c.links, 0) AS BIGINT) AS in_links
  FROM pages p LEFT JOIN (SELECT dst, count(*) AS links FROM edges GROUP BY dst) c ON c.dst = p.page_id
)
ORDER BY in_links DESC, page_id LIMIT 10
"""

DANGLING_TARGETS_SQL = GRAPH_CTE + """
SELECT dst, count(*) AS links FROM edges WHERE dst NOT IN (SELECT page_id FROM pages) GROUP BY dst
"""
