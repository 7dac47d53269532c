"""Cross-check SQL for the pairwise tests, which sums both hypergeometric tails in full."""

from caselake.plans.shared_sql import STAR_VIEW_CTE, TARGET_ROWS, TARGETS


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


PROFILE_DIFFERENCE_TESTS_SQL = f"""WITH {STAR_VIEW_CTE},
mentions AS (
    SELECT DISTINCT safety_report_id AS id, drug_name, reaction_term FROM star_view
    WHERE drug_name IN {TARGETS}),
duels AS (
    SELECT least(drug_name, target) AS drug_a, greatest(drug_name, target) AS drug_b, reaction_term,
        if(drug_name < target, id, NULL) AS id_a, if(drug_name > target, id, NULL) AS id_b
    FROM mentions m, {TARGET_ROWS}
    WHERE NOT EXISTS (FROM mentions o WHERE o.id = m.id AND o.drug_name = target)),
sizes AS (
    SELECT drug_a, drug_b, count(DISTINCT id_a) AS total_a, count(DISTINCT id_b) AS total_b
    FROM duels GROUP BY ALL),
cells AS (
    SELECT drug_a, drug_b, reaction_term, count(id_a) AS reports_a, total_a,
        count(id_b) AS reports_b, total_b
    FROM duels JOIN sizes USING (drug_a, drug_b)
    WHERE reaction_term IS NOT NULL AND total_a > 0 AND total_b > 0 GROUP BY ALL),
chances AS (
    SELECT *, exp({_log_choose("total_a", "k")}
        + {_log_choose("total_b", "reports_a + reports_b - k")}
        - {_log_choose("total_a + total_b", "reports_a + reports_b")}) AS chance
    FROM (
        SELECT *, unnest(generate_series(greatest(reports_a + reports_b - total_b, 0),
            least(reports_a + reports_b, total_a))) AS k FROM cells)),
tests AS (
    SELECT * EXCLUDE (k, chance), greatest(1e-300, least(1, 2 * sum(chance) FILTER (k <= reports_a),
        2 * sum(chance) FILTER (k >= reports_a))) AS p_value
    FROM chances GROUP BY ALL)
SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC) AS q_value
FROM (
    SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS scaled
    FROM tests)"""
