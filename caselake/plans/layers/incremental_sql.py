"""Cross-check SQL that computes the final state of each incremental table in a single query."""

from caselake.plans.shared_sql import clean_product_sql, warehouse

MERGE_WAREHOUSE_LOADS_SQL = f"""WITH newest AS (
    SELECT DISTINCT * FROM raw_adverse_events
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY record_json ->> '$.safetyreportid')),
{warehouse("newest")}
SELECT * FROM warehouse"""

MERGE_DRUG_DIMENSION_SQL = f"""WITH mentioned AS (
    SELECT {clean_product_sql("entry.medicinalproduct")} AS drug_name,
        min(CASE WHEN published < 2020 THEN 1 WHEN published < 2024 THEN 2 ELSE 3 END) AS batch,
        max(entry.openfda.generic_name[1]) AS generic_name,
        max(entry.openfda.manufacturer_name[1]) AS manufacturer_name
    FROM (SELECT year(published_at) AS published, unnest(patient.drug) AS entry FROM safety_reports)
    GROUP BY ALL)
SELECT drug_name, row_number() OVER (ORDER BY batch, drug_name) AS drug_id, batch AS first_batch,
    generic_name, manufacturer_name
FROM mentioned WHERE drug_name <> ''"""

BACKFILL_LATE_YEARS_SQL = f"""WITH {warehouse()}
SELECT receive_year, count(*) FILTER (year(loaded_at) < 2026) AS rows_before,
    count(*) AS rows_after, bool_or(year(loaded_at) >= 2026) AS touched
FROM warehouse GROUP BY ALL"""
