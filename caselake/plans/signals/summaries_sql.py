"""Reference SQL for cross-checking the periodic safety report tables."""

from caselake.plans.shared_sql import CASES_CTES, TARGETS

PERIODIC_SAFETY_SUMMARY_SQL = f"""WITH {CASES_CTES},
known AS (
    SELECT DISTINCT ON (id) * FROM deliveries WHERE id IS NOT NULL AND year(published_at) <= 2025
    ORDER BY safetyreportversion DESC NULLS LAST, record_id DESC)
SELECT drug_name, reaction_term, count(*) FILTER (year(received) = 2025) AS period_reports,
    count(*) FILTER (year(received) = 2025 AND is_serious) AS period_serious,
    count(*) AS cumulative_reports, count(*) FILTER (is_serious) AS cumulative_serious,
    period_reports = cumulative_reports AS is_new
FROM known, unnest(products) AS x(drug_name), unnest(terms) AS y(reaction_term)
WHERE drug_name IN {TARGETS} AND year(received) <= 2025 GROUP BY drug_name, reaction_term"""

REACTION_OUTCOMES_SQL = f"""WITH {CASES_CTES},
coded AS (
    SELECT drug_name, entry.reactionmeddrapt AS reaction_term, list(entry.reactionoutcome) AS codes
    FROM cases, unnest(products) AS x(drug_name), unnest(patient.reaction) AS y(entry)
    WHERE drug_name IN {TARGETS} AND reaction_term IS NOT NULL GROUP BY id, 1, 2),
gravest AS (
    SELECT *, [c FOR c IN ['5', '4', '3', '2', '1'] IF list_contains(codes, c)][1] AS code
    FROM coded)
SELECT drug_name, reaction_term, count(*) AS reports, count(*) - count(code) AS outcome_unknown,
    count(*) FILTER (code = '1') AS recovered, count(*) FILTER (code = '2') AS recovering,
    count(*) FILTER (code = '3') AS not_recovered, count(*) FILTER (code = '4') AS lasting_harm,
    count(*) FILTER (code = '5') AS fatal
FROM gravest GROUP BY drug_name, reaction_term"""
