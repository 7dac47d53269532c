"""Cross-check SQL for report versions."""

from caselake.plans.shared_sql import CASES_CTES, seriousness

CURRENT_REPORTS_SQL = f"""WITH {CASES_CTES},
counts AS (
    SELECT id, count(*) AS n, count(DISTINCT safetyreportversion) AS versions
    FROM deliveries GROUP BY id)
SELECT id AS safety_report_id, record_id, safetyreportversion AS report_version, published_at,
    received AS receive_date, {seriousness("serious")} AS seriousness, n AS deliveries, versions
FROM cases JOIN counts USING (id)"""

REPORT_VERSION_HISTORY_SQL = """WITH ranked AS (
    SELECT record_id, safetyreportid AS safety_report_id, safetyreportversion AS report_version,
        published_at AS valid_from,
        row_number() OVER (ORDER BY safetyreportversion NULLS FIRST, record_id) AS standing
    FROM safety_reports WHERE safetyreportid IS NOT NULL),
takeovers AS (
    SELECT * EXCLUDE (standing) FROM ranked QUALIFY standing = max(standing) OVER (
        PARTITION BY safety_report_id ORDER BY valid_from, record_id))
SELECT *,
    lead(valid_from) OVER (
        PARTITION BY safety_report_id ORDER BY valid_from, record_id) AS valid_to,
    valid_to IS NULL AS is_current
FROM takeovers"""

FOLLOWUP_CHANGES_SQL = f"""WITH {CASES_CTES},
versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY safetyreportversion) AS step
    FROM deliveries WHERE id IS NOT NULL AND safetyreportversion IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, safetyreportversion))
SELECT b.id AS safety_report_id, b.safetyreportversion AS report_version,
    a.safetyreportversion AS previous_version,
    len([x FOR x IN b.terms IF x NOT IN a.terms])::INTEGER AS terms_added,
    len([x FOR x IN a.terms IF x NOT IN b.terms])::INTEGER AS terms_removed,
    len([x FOR x IN b.products IF x NOT IN a.products])::INTEGER AS products_added,
    len([x FOR x IN a.products IF x NOT IN b.products])::INTEGER AS products_removed,
    b.is_serious AND NOT a.is_serious AS became_serious
FROM versions a JOIN versions b ON a.id = b.id AND a.step + 1 = b.step"""
