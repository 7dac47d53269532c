"""Cross-check SQL for ingestion. ``record_json`` matches as parsed JSON; formatting may differ."""

from caselake.plans.shared_sql import BRANDS, MATCHES_CTE, PAGES_CTE, TARGETS

COLLECTED_CTES = f"""{PAGES_CTE},
walk(pull_id, search_term, pages_read, held_before, held, outcome) AS (
    SELECT DISTINCT pull_id, search_term, 0, 0::BIGINT, 0::BIGINT, NULL::VARCHAR FROM pages
    UNION ALL
    SELECT w.pull_id, w.search_term, pages_read + (page_skip IS NOT NULL)::INTEGER, held,
        held + CASE WHEN http_status < 400 THEN len(results) ELSE 0 END,
        CASE WHEN page_skip IS NULL THEN 'missing_page'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT readable THEN 'bad_body'
            WHEN len(results) = 0 THEN 'empty'
            WHEN held + len(results) >= 500 THEN 'cap' END
    FROM walk w LEFT JOIN pages p
        ON p.pull_id = w.pull_id AND p.search_term = w.search_term AND page_skip = 100 * pages_read
    WHERE outcome IS NULL),
fetches AS (
    SELECT pull_id, search_term, outcome, pages_read, least(held, 500)::INTEGER AS records,
        bool_or(outcome IN ('http_error', 'bad_body')) OVER (PARTITION BY pull_id) AS pull_failed
    FROM walk WHERE outcome IS NOT NULL),
reached AS (
    SELECT p.*, held_before FROM walk JOIN pages p USING (pull_id, search_term)
    WHERE pages_read > 0 AND page_skip = 100 * (pages_read - 1)
        AND outcome IS DISTINCT FROM 'missing_page'),
collected AS (
    SELECT pull_id, search_term, seq::INTEGER AS seq,
        element ->> '$.safetyreportid' AS safety_report_id,
        coalesce(element::VARCHAR, 'null') AS record_json
    FROM (
        SELECT pull_id, search_term, held_before + generate_subscripts(results, 1) AS seq,
            unnest(results) AS element
        FROM reached WHERE http_status < 400)
    WHERE seq <= 500 AND pull_id NOT IN (SELECT pull_id FROM fetches WHERE pull_failed))"""

FETCH_FROM_SERVICE_SQL = f"""WITH RECURSIVE {COLLECTED_CTES}
SELECT pull_id, search_term, page_skip, http_status, body, fetched_at FROM reached"""

FETCH_OUTCOMES_SQL = f"WITH RECURSIVE {COLLECTED_CTES} SELECT * FROM fetches"

INGEST_REPORTS_SQL = f"WITH RECURSIVE {COLLECTED_CTES} SELECT * FROM collected"

SEARCH_REPORTS_SQL = f"""WITH {MATCHES_CTE}
SELECT search_term, record_id, safetyreportid AS safety_report_id, matching_entries,
    len(patient.drug)::INTEGER AS drug_entries
FROM matches JOIN safety_reports USING (record_id) WHERE search_term IN {TARGETS}"""

INGEST_FROM_CORPUS_SQL = f"""WITH {MATCHES_CTE}
SELECT search_term, row_number() OVER (PARTITION BY search_term ORDER BY record_id)::INTEGER AS seq,
    record_id, safetyreportid AS safety_report_id,
    to_json(struct_pack(safetyreportid, safetyreportversion, receivedate, primarysourcecountry,
        serious, senderorganization, companynumb, duplicatenumb, patient))::VARCHAR AS record_json
FROM matches JOIN safety_reports USING (record_id) WHERE search_term IN {BRANDS}
QUALIFY seq <= 500"""
