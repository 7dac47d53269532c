"""Reference SQL for search term overlap."""

from caselake.plans.shared_sql import PAGES_CTE

SEARCH_TERM_OVERLAP_SQL = f"""WITH {PAGES_CTE},
found AS (
    SELECT search_term, list(DISTINCT id) AS ids
    FROM (SELECT search_term, unnest(results) ->> '$.safetyreportid' AS id
        FROM pages WHERE http_status = 200)
    WHERE id IS NOT NULL GROUP BY search_term)
SELECT a.search_term AS term_a, b.search_term AS term_b, len(a.ids) AS reports_a,
    len(b.ids) AS reports_b, len(list_intersect(a.ids, b.ids)) AS shared_reports,
    shared_reports / (reports_a + reports_b - shared_reports) AS jaccard
FROM found a JOIN found b ON a.search_term < b.search_term"""
