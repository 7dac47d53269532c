"""Cross-check SQL for the gold layer."""

from caselake.plans.shared_sql import warehouse

_ATTRIBUTES = (
    "receive_date",
    "source_country",
    "seriousness",
    "patient_age",
    "patient_sex",
)
_CONFLICTING_ATTRIBUTES = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _ATTRIBUTES
)

GOLD_CTES = f"""conflicts AS (
    SELECT safety_report_id, count(DISTINCT row({", ".join(_ATTRIBUTES)})) AS variants,
        count(*) AS warehouse_rows, concat_ws(',', {_CONFLICTING_ATTRIBUTES}) AS differing
    FROM warehouse GROUP BY safety_report_id HAVING variants > 1),
star_view AS (
    SELECT row_number() OVER (
            ORDER BY safety_report_id, drug_name, reaction_term, drug_indication) AS reaction_id,
        safety_report_id, receive_date, receive_year::INTEGER AS receive_year, source_country,
        seriousness, patient_age, patient_sex,
        dense_rank() OVER (ORDER BY drug_name)::INTEGER AS drug_id, drug_name,
        max(generic_name) OVER (PARTITION BY drug_name) AS generic_name,
        max(manufacturer_name) OVER (PARTITION BY drug_name) AS manufacturer_name,
        drug_indication, reaction_term
    FROM warehouse ANTI JOIN conflicts USING (safety_report_id))"""

BUILD_GOLD_SQL = f"WITH {warehouse()}, {GOLD_CTES} SELECT * FROM star_view"

BUILD_GOLD_STRICT_SQL = f"WITH {warehouse()}, {GOLD_CTES} SELECT * FROM conflicts"

GOLD_DRUGS_SQL = f"""WITH {warehouse()}, {GOLD_CTES}
SELECT DISTINCT drug_id, drug_name, generic_name, manufacturer_name FROM star_view"""

GOLD_REPORTS_SQL = f"""WITH {warehouse()}, {GOLD_CTES}
SELECT DISTINCT * EXCLUDE (reaction_id, drug_id, drug_name, generic_name, manufacturer_name,
    drug_indication, reaction_term)
FROM star_view"""

GOLD_REACTIONS_SQL = f"""WITH {warehouse()}, {GOLD_CTES}
SELECT reaction_id, safety_report_id, drug_id, reaction_term, drug_indication FROM star_view"""
