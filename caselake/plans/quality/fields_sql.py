"""Cross-check SQL for field quality, sender quality and the JSON inventory."""

from caselake.plans.shared_sql import (
    parse_date_sql,
    records,
    round_to_int_sql,
    seriousness,
    sex,
)

CLEAN_REPORT_FIELDS_SQL = f"""WITH {records()}
SELECT id AS safety_report_id, {parse_date_sql("receivedate")} AS receive_date,
    year(receive_date)::INTEGER AS receive_year,
    record_json ->> '$.primarysourcecountry' AS source_country,
    {seriousness("serious")} AS seriousness, {round_to_int_sql("patientonsetage")} AS patient_age,
    {sex("patientsex")} AS patient_sex, receivedate AS raw_receivedate, serious AS raw_serious,
    patientonsetage AS raw_patientonsetage, patientsex AS raw_patientsex, loaded_at
FROM records"""

AGE_UNIT_AUDIT_SQL = f"""WITH {records()},
ages AS (
    SELECT record_json ->> '$.patient.patientonsetageunit' AS unit_code,
        {round_to_int_sql("patientonsetage")}::DOUBLE AS age,
        CASE unit_code WHEN '800' THEN age * 10 WHEN '801' THEN age WHEN '802' THEN age / 12
            WHEN '804' THEN age / 365.25 END AS in_years
    FROM records)
SELECT unit_code, count(*) AS records,
    count(*) FILTER (age BETWEEN 0 AND 120 AND abs(in_years - age) >= 1) AS misleading_records,
    avg(age) AS mean_stored_age, avg(in_years) AS mean_age_in_years
FROM ages WHERE age IS NOT NULL GROUP BY unit_code"""

FIELD_QUALITY_SQL = f"""WITH {records()},
judged AS (
    SELECT 'receivedate' AS field_name, receivedate AS raw_text,
        year({parse_date_sql("receivedate")}) BETWEEN 2000 AND 2025 AS plausible FROM records
    UNION ALL SELECT 'serious', serious, if(serious IN ('1', '2'), true, NULL) FROM records
    UNION ALL SELECT 'patientsex', patientsex, if(patientsex IN ('1', '2'), true, NULL) FROM records
    UNION ALL SELECT 'patientonsetage', patientonsetage,
        {round_to_int_sql("patientonsetage")} BETWEEN 0 AND 120 FROM records),
counted AS (
    SELECT field_name, raw_text, count(*) AS n,
        CASE WHEN raw_text IS NULL THEN 'missing' WHEN plausible IS NULL THEN 'invalid'
            WHEN plausible THEN 'valid' ELSE 'implausible' END AS status
    FROM judged GROUP BY ALL)
SELECT field_name, status, sum(n)::BIGINT AS records, count(raw_text) AS distinct_values,
    first(raw_text ORDER BY n DESC, raw_text) AS top_value
FROM counted GROUP BY field_name, status"""

SENDER_QUALITY_SQL = f"""WITH {records()},
timed AS (SELECT *, (loaded_at::DATE - {parse_date_sql("receivedate")})::INTEGER AS delay FROM records),
senders AS (
    SELECT record_json ->> '$.senderorganization' AS sender, count(*) AS records,
        count(DISTINCT id) AS reports,
        count(*) FILTER (patientsex IN ('1', '2')) / count(*) AS sex_known_share,
        count(delay) AS dated_records, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM timed GROUP BY sender)
SELECT * EXCLUDE (delays), delays[(dated_records + 1) // 2] AS median_delay,
    delays[(9 * dated_records + 9) // 10] AS p90_delay
FROM senders"""

JSON_SCHEMA_DRIFT_SQL = """WITH RECURSIVE nodes(record, loaded_at, path, node) AS (
    SELECT row_number() OVER (), loaded_at, '$', record_json::JSON FROM raw_adverse_events
    UNION ALL
    SELECT record, loaded_at, path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'ARRAY', json_extract(node, '$[*]'), json_extract(node, '$.*')))
    FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
SELECT path,
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
    count(*) AS occurrences, count(DISTINCT record) AS records,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM nodes WHERE path <> '$' GROUP BY 1, 2"""
