"""Cross-check SQL for duplicate detection: full transitive closure and all-pairs comparison."""

from caselake.plans.shared_sql import CASES_CTES

DUPLICATE_CASE_CLUSTERS_SQL = """WITH RECURSIVE
named AS (
    SELECT safetyreportid AS id, companynumb, duplicatenumb FROM safety_reports WHERE id <> ''),
citations AS (
    SELECT citing.id AS one, named.id AS other
    FROM (SELECT id, unnest(duplicatenumb) AS cited FROM named) citing
    JOIN named ON cited = companynumb AND cited <> ''),
links AS (SELECT DISTINCT unnest([one, other]) AS id, unnest([other, one]) AS peer FROM citations),
reach(origin, id) AS (
    SELECT id, id FROM named UNION SELECT origin, peer FROM reach JOIN links USING (id))
SELECT origin AS safety_report_id, min(id) AS case_id, count(*) AS case_size
FROM reach GROUP BY origin"""

SIMILAR_REPORT_PAIRS_SQL = f"""WITH {CASES_CTES},
comparable AS (
    SELECT id, age, patient.patientsex AS sex, products, terms, len(products) + len(terms) AS items
    FROM cases WHERE sex IN ('1', '2') AND items >= 6),
compared AS (
    SELECT a.id AS report_a, b.id AS report_b, a.items + b.items AS items,
        len(list_intersect(a.products, b.products)) + len(list_intersect(a.terms, b.terms)) AS n
    FROM comparable a JOIN comparable b ON a.age = b.age AND a.sex = b.sex AND a.id < b.id)
SELECT report_a, report_b, n / (items - n) AS jaccard
FROM compared WHERE 5 * n >= 4 * (items - n)"""
