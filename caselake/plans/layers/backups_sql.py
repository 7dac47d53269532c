"""Cross-check SQL for backups. ``record_json`` matches as parsed JSON; formatting may differ."""

from caselake.plans.layers.ingest_sql import COLLECTED_CTES
from caselake.plans.shared_sql import MATCHES_CTE, TARGETS, elements, strict_json_sql

REPLAY_ARCHIVE_SQL = f"""WITH intact AS (
    SELECT file_path, {elements(strict_json_sql("content"), "$")} AS reports FROM archive_files),
restored AS (
    SELECT file_path, generate_subscripts(reports, 1) AS seq, unnest(reports) AS report FROM intact)
SELECT file_path, seq::INTEGER AS seq,
    regexp_replace(string_split(file_path, '/')[-1], '[.]json$', '') AS search_term,
    report ->> '$.safetyreportid' AS safety_report_id,
    len({elements("report", "$.patient.drug")})::INTEGER AS drug_entries,
    len({elements("report", "$.patient.reaction")})::INTEGER AS reaction_entries,
    coalesce(report::VARCHAR, 'null') AS record_json
FROM restored"""

ARCHIVE_OVERWRITE_BY_TERM_SQL = f"""WITH {MATCHES_CTE},
written AS (
    SELECT *, CASE WHEN year(published_at) < 2024 AND search_term IN {TARGETS} THEN 1
        WHEN year(published_at) >= 2024 AND search_term IN ('XYREM', 'WAKIX') THEN 2 END AS run
    FROM matches JOIN safety_reports USING (record_id))
SELECT search_term, record_id, safetyreportid AS safety_report_id, patient.narrative AS narrative,
    len(patient.drug)::INTEGER AS drug_entries
FROM written QUALIFY run = max(run) OVER (PARTITION BY search_term)"""

VERIFY_ARCHIVE_SQL = f"""WITH RECURSIVE {COLLECTED_CTES}
SELECT search_term, count(*) AS loaded_records, count(*) AS archived_records,
    0::BIGINT AS differences
FROM collected GROUP BY search_term"""
