"""Reference SQL for profile similarity and heavy-hitter pairs."""

from caselake.plans.shared_sql import CASES_CTES, TARGETS, clean_product_sql

PROFILE_SIMILARITY_SQL = f"""WITH {CASES_CTES},
mentions AS (
    SELECT * FROM case_products JOIN case_terms USING (id)
    QUALIFY count(DISTINCT id) OVER (PARTITION BY drug_name) >= 20),
profiles AS (
    SELECT drug_name, map(list(reaction_term), list(n)) AS counts, sqrt(sum(n * n)) AS norm
    FROM (SELECT drug_name, reaction_term, count(*) AS n FROM mentions GROUP BY ALL) GROUP BY 1),
compared AS (
    SELECT t.drug_name, o.drug_name AS other_drug, t.norm * o.norm AS norms,
        [cell.value * t.counts[cell.key] FOR cell IN map_entries(o.counts)] AS parts
    FROM profiles t JOIN profiles o ON t.drug_name <> o.drug_name WHERE t.drug_name IN {TARGETS})
SELECT drug_name, other_drug, list_count(parts) AS shared_terms,
    coalesce(list_sum(parts), 0) / norms AS cosine
FROM compared"""

APPROX_FREQUENT_PAIRS_SQL = f"""WITH occurrences AS (
    SELECT {clean_product_sql("d.medicinalproduct")} AS drug_name, r.reactionmeddrapt AS reaction_term
    FROM safety_reports, unnest(patient.drug) AS x(d), unnest(patient.reaction) AS y(r)
    WHERE drug_name <> '' AND reaction_term IS NOT NULL)
SELECT drug_name, reaction_term, count(*) AS approx_count FROM occurrences
GROUP BY ALL HAVING 2000 * count(*) >= (SELECT count(*) FROM occurrences)"""
