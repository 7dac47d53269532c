"""Cross-check SQL for the case-level star schema."""

from caselake.plans.cases.duplicates_sql import DUPLICATE_CASE_CLUSTERS_SQL
from caselake.plans.quality.drug_names_sql import RESOLVE_DRUG_NAMES_SQL
from caselake.plans.shared_sql import CASES_CTES, round_to_int_sql, seriousness, sex

BUILD_CASE_STAR_SQL = f"""WITH {CASES_CTES},
members AS ({DUPLICATE_CASE_CLUSTERS_SQL}),
resolved AS ({RESOLVE_DRUG_NAMES_SQL}),
speakers AS (
    SELECT * FROM cases JOIN members ON id = safety_report_id
    QUALIFY row_number() OVER (
        PARTITION BY case_id ORDER BY published_at DESC, record_id DESC) = 1),
taken AS (
    SELECT DISTINCT case_id, upper(brand_name) AS drug_name
    FROM (SELECT case_id, unnest(patient.drug).medicinalproduct AS product_text FROM speakers)
    JOIN resolved USING (product_text) WHERE brand_name IS NOT NULL)
SELECT case_id, drug_name, unnest(terms) AS reaction_term, case_size, safety_report_id,
    received AS receive_date, primarysourcecountry AS source_country,
    {seriousness("serious")} AS seriousness, {round_to_int_sql("patient.patientonsetage")} AS patient_age,
    {sex("patient.patientsex")} AS patient_sex
FROM speakers JOIN taken USING (case_id)"""
