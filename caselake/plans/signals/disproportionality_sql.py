"""Reference SQL for the disproportionality measures."""

from caselake.plans.shared_sql import CASES_CTES, TARGETS

_ELIGIBLE_CASES_CTES = f"""{CASES_CTES},
used AS (SELECT * FROM cases WHERE len(products) > 0 AND len(terms) > 0),
pairs AS (
    SELECT drug_name, reaction_term, count(*) AS together
    FROM case_products JOIN case_terms USING (id) GROUP BY ALL HAVING together >= 3)"""

_CONTINGENCY_CELLS = """count(*) FILTER (drug_name IN products AND reaction_term IN terms) AS a,
    count(*) FILTER (drug_name IN products AND reaction_term NOT IN terms) AS b,
    count(*) FILTER (drug_name NOT IN products AND reaction_term IN terms) AS c,
    count(*) FILTER (drug_name NOT IN products AND reaction_term NOT IN terms) AS d"""

DISPROPORTIONALITY_SIGNALS_SQL = f"""WITH {_ELIGIBLE_CASES_CTES},
drugs AS (SELECT drug_name, count(*) AS n FROM case_products SEMI JOIN used USING (id) GROUP BY 1),
terms AS (SELECT reaction_term, count(*) AS n FROM case_terms SEMI JOIN used USING (id) GROUP BY 1),
cells AS (
    SELECT drug_name, reaction_term, together AS a, drugs.n - a AS b, terms.n - a AS c,
        (SELECT count(*) FROM used) - a - b - c AS d
    FROM pairs JOIN drugs USING (drug_name) JOIN terms USING (reaction_term))
SELECT *, (a / (a + b)) / (nullif(c, 0) / (c + d)) AS prr, a * d / nullif(b * c, 0) AS ror,
    ror * exp(-1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0)))
        AS ror_low95,
    (a + b + c + d) * pow(a * d - b * c, 2)
        / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM cells"""

STRATIFIED_SIGNALS_SQL = f"""WITH {_ELIGIBLE_CASES_CTES},
cells AS (
    SELECT drug_name, reaction_term, count(*) AS n, {_CONTINGENCY_CELLS}
    FROM pairs, used WHERE drug_name IN {TARGETS}
    GROUP BY drug_name, reaction_term, year(received),
        if(patient.patientsex IN ('1', '2'), patient.patientsex, NULL))
SELECT drug_name, reaction_term, sum(a)::BIGINT AS reports, sum((a + b) * (a + c) / n) AS expected,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_ror
FROM cells GROUP BY ALL"""

SIGNAL_FIRST_DETECTION_SQL = f"""WITH {_ELIGIBLE_CASES_CTES},
quarters AS (
    SELECT drug_name, reaction_term, date_trunc('quarter', received)::DATE AS start, {_CONTINGENCY_CELLS}
    FROM pairs, used WHERE drug_name IN {TARGETS} AND year(received) BETWEEN 2000 AND 2025
    GROUP BY 1, 2, 3),
running AS (
    SELECT drug_name, reaction_term, start, sum(a) OVER w AS a, sum(b) OVER w AS b,
        sum(c) OVER w AS c, sum(d) OVER w AS d
    FROM quarters WINDOW w AS (PARTITION BY drug_name, reaction_term ORDER BY start)),
judged AS (SELECT *, a >= 3 AND c >= 1 AND a * (c + d) >= 2 * c * (a + b) AS signals FROM running)
SELECT drug_name, reaction_term, min(start) FILTER (signals) AS first_quarter,
    (arg_min(a, start) FILTER (signals))::BIGINT AS reports_then,
    arg_max(a, start)::BIGINT AS reports_now, arg_max(signals, start) AS still_signal
FROM judged GROUP BY ALL HAVING bool_or(signals)"""
