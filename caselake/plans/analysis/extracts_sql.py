"""Cross-check SQL for the feature table."""

from caselake.plans.shared_sql import STAR_VIEW_CTE

REPORT_FEATURE_TABLE_SQL = f"""WITH {STAR_VIEW_CTE},
counts AS (
    SELECT reaction_term, count(*) AS n FROM star_view WHERE reaction_term IS NOT NULL GROUP BY 1),
ranking AS (
    SELECT coalesce(list(reaction_term ORDER BY n DESC, reaction_term), [])[:10] AS top_ten
    FROM counts),
reports AS (
    SELECT safety_report_id,
        max(MAP {{'Serious': 1, 'Non-serious': 0}}[seriousness]) AS is_serious,
        max(MAP {{'Female': 1, 'Male': 0}}[patient_sex]) AS is_female,
        max(patient_age) FILTER (patient_age BETWEEN 0 AND 120) AS patient_age,
        min(receive_year) AS receive_year, count(DISTINCT reaction_term)::INTEGER AS term_count,
        list(drug_name) AS drugs, list(reaction_term) AS terms
    FROM star_view GROUP BY safety_report_id)
SELECT reports.* EXCLUDE (drugs, terms),
    list_contains(drugs, 'XYREM')::INTEGER AS has_xyrem,
    list_contains(drugs, 'XYWAV')::INTEGER AS has_xywav,
    list_contains(drugs, 'WAKIX')::INTEGER AS has_wakix,
    list_contains(drugs, 'SUNOSI')::INTEGER AS has_sunosi,
    [list_contains(terms, term)::INTEGER FOR term IN top_ten] AS top_reactions
FROM reports, ranking"""
