"""Reference SQL for validating the final output of the append-mode streams."""

from caselake.plans.shared_sql import PAGES_CTE, warehouse

STREAM_INGEST_PAGES_SQL = f"""WITH {PAGES_CTE},
unwrapped AS (
    SELECT pull_id, search_term, page_skip, fetched_at, generate_subscripts(results, 1) AS place,
        unnest(results) AS element
    FROM pages WHERE http_status = 200)
SELECT pull_id, search_term, page_skip, place::INTEGER AS position,
    element ->> '$.safetyreportid' AS safety_report_id,
    coalesce(element::VARCHAR, 'null') AS record_json, fetched_at AS loaded_at
FROM unwrapped"""

STREAM_WAREHOUSE_SQL = f"WITH {warehouse()} SELECT * FROM warehouse"
