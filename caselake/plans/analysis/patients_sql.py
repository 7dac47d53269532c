"""Cross-check SQL for the breakdowns by sex and age."""

from caselake.plans.shared_sql import STAR_VIEW_CTE

DEMOGRAPHIC_CUBE_SQL = f"""WITH {STAR_VIEW_CTE},
banded AS (
    SELECT *, CASE WHEN patient_age BETWEEN 0 AND 17 THEN '0-17'
        WHEN patient_age BETWEEN 18 AND 44 THEN '18-44'
        WHEN patient_age BETWEEN 45 AND 64 THEN '45-64'
        WHEN patient_age BETWEEN 65 AND 120 THEN '65-120' ELSE 'Unknown' END AS age_band
    FROM star_view)
SELECT grouping(drug_name, patient_sex, age_band)::INTEGER AS rolled_up, drug_name, patient_sex,
    age_band, count(DISTINCT safety_report_id) AS reports,
    count(DISTINCT safety_report_id) FILTER (seriousness = 'Serious') AS serious_reports,
    serious_reports / reports AS serious_share
FROM banded GROUP BY CUBE (drug_name, patient_sex, age_band) HAVING count(*) > 0"""

APPROX_AGE_QUANTILES_SQL = f"""WITH {STAR_VIEW_CTE},
listed AS (
    SELECT reaction_term, count(*) AS n, list(patient_age ORDER BY patient_age) AS ages
    FROM star_view WHERE reaction_term IS NOT NULL AND patient_age BETWEEN 0 AND 120
    GROUP BY reaction_term)
SELECT reaction_term, n AS row_count, ages[(n + 9) // 10] AS age_p10,
    ages[(n + 1) // 2] AS age_p50, ages[(9 * n + 9) // 10] AS age_p90
FROM listed"""
