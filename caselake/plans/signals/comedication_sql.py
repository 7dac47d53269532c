"""Reference SQL for the co-medication analysis."""

from caselake.plans.shared_sql import CASES_CTES, TARGETS, clean_product_sql

DRUG_ROLE_SHARES_SQL = f"""WITH {CASES_CTES}
SELECT {clean_product_sql("entry.medicinalproduct")} AS drug_name, count(DISTINCT id) AS reports,
    count(DISTINCT id) FILTER (entry.drugcharacterization = '1') AS as_suspect,
    count(DISTINCT id) FILTER (entry.drugcharacterization = '2') AS as_concomitant,
    count(DISTINCT id) FILTER (entry.drugcharacterization = '3') AS as_interacting,
    as_suspect / reports AS suspect_share
FROM (SELECT id, unnest(patient.drug) AS entry FROM cases)
WHERE drug_name IN {TARGETS} GROUP BY drug_name"""

COMEDICATION_RANKING_SQL = f"""WITH {CASES_CTES},
named AS (SELECT *, count(*) OVER (PARTITION BY drug_name) AS n FROM case_products)
SELECT t.drug_name,
    row_number() OVER (PARTITION BY t.drug_name ORDER BY count(*) DESC, o.drug_name)::INTEGER
        AS comedication_rank,
    o.drug_name AS other_drug, count(*) AS shared_reports, count(*) / t.n AS share,
    count(*) / t.n / (o.n / (SELECT count(DISTINCT id) FROM named)) AS lift
FROM named t JOIN named o ON t.id = o.id AND t.drug_name <> o.drug_name
WHERE t.drug_name IN {TARGETS}
GROUP BY t.drug_name, t.n, o.drug_name, o.n QUALIFY comedication_rank <= 20"""

INTERACTION_SCREEN_SQL = f"""WITH {CASES_CTES},
triples AS (
    SELECT t.drug_name, o.drug_name AS other_drug, reaction_term, count(*) AS reports
    FROM case_products t JOIN case_products o USING (id) JOIN case_terms USING (id)
    WHERE t.drug_name IN {TARGETS} AND o.drug_name NOT IN {TARGETS}
    GROUP BY ALL HAVING reports >= 3),
exposures AS (
    SELECT triples.*, drug_name IN products AS has_target, other_drug IN products AS has_other,
        (reaction_term IN terms)::DOUBLE AS has_term
    FROM triples, cases WHERE len(terms) > 0)
SELECT drug_name, other_drug, reaction_term, reports,
    count(*) FILTER (has_target AND has_other) AS pair_reports, reports / pair_reports AS rate_both,
    avg(has_term) FILTER (has_target AND NOT has_other) AS rate_target_only,
    avg(has_term) FILTER (has_other AND NOT has_target) AS rate_other_only,
    rate_both / nullif(greatest(rate_target_only, rate_other_only), 0) AS rate_ratio
FROM exposures GROUP BY 1, 2, 3, 4"""
