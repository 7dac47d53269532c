"""Cross-check SQL for the reaction rankings, crosstabs and profiles."""

from caselake.plans.shared_sql import STAR_VIEW_CTE, TARGETS

_PRODUCTS = ("XYREM", "XYWAV", "WAKIX", "SUNOSI")
_COUNTS = ", ".join(
    f"count(*) FILTER (drug_name = '{p}') AS {p.lower()}" for p in _PRODUCTS
)
_PERCENTAGES = ", ".join(f"""if(sum({p}) OVER () > 0, round_even(
    {p} / (SELECT count(*) FROM star_view WHERE drug_name = '{p}') * 100 * 10, 0) / 10, NULL
    ) AS {p.lower()}""" for p in _PRODUCTS)
_TOP_TEN_CTE = f"""top_ten AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, reaction_term)::INTEGER AS reaction_rank,
        reaction_term, count(*) AS total_rows, {_COUNTS}
    FROM star_view WHERE reaction_term IS NOT NULL
    GROUP BY reaction_term QUALIFY reaction_rank <= 10)"""

PROFILE_QUERY_BODY = (
    f"{_TOP_TEN_CTE} SELECT reaction_rank, reaction_term, {_PERCENTAGES} FROM top_ten"
)

REACTION_PROFILE_SQL = f"WITH {STAR_VIEW_CTE}, {PROFILE_QUERY_BODY}"

PIVOT_REACTION_DRUG_SQL = f"WITH {STAR_VIEW_CTE}, {_TOP_TEN_CTE} SELECT * FROM top_ten"

TOP_REACTION_ROWS_SQL = f"""WITH {STAR_VIEW_CTE}, {_TOP_TEN_CTE}
SELECT reaction_rank, star_view.* FROM star_view JOIN top_ten USING (reaction_term)"""

PIVOT_YEAR_DRUG_SQL = f"""WITH {STAR_VIEW_CTE}
SELECT receive_year, {_COUNTS} FROM star_view
WHERE receive_year IS NOT NULL AND drug_name IS NOT NULL GROUP BY receive_year"""

TOP_REACTIONS_FOR_DRUG_SQL = f"""WITH {STAR_VIEW_CTE},
counts AS (SELECT drug_name, reaction_term, count(*) AS n FROM star_view GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n DESC, reaction_term NULLS LAST)::INTEGER AS reaction_rank, *
FROM counts WHERE drug_name = 'XYREM' QUALIFY reaction_rank <= 10"""

DRUG_REACTION_COUNTS_SQL = f"""WITH {STAR_VIEW_CTE}
SELECT drug_name, reaction_term, count(*) AS n, count(DISTINCT safety_report_id) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY drug_name) * 100 AS pct_of_drug
FROM star_view GROUP BY drug_name, reaction_term"""

REPORT_LEVEL_PROFILE_SQL = f"""WITH {STAR_VIEW_CTE},
mentions AS (
    SELECT DISTINCT safety_report_id AS id, drug_name, reaction_term
    FROM star_view WHERE drug_name IN {TARGETS}),
top_ten AS (
    SELECT reaction_term,
        row_number() OVER (ORDER BY count(DISTINCT id) DESC, reaction_term)::INTEGER AS place
    FROM mentions WHERE reaction_term IS NOT NULL GROUP BY reaction_term QUALIFY place <= 10)
SELECT t.reaction_term, drug_name, place AS reaction_rank,
    count(*) FILTER (m.reaction_term = t.reaction_term) AS reports,
    count(DISTINCT id) AS drug_reports, reports / drug_reports * 100 AS pct
FROM top_ten t, mentions m GROUP BY 1, 2, 3"""

INDICATION_PROFILE_SQL = f"""WITH {STAR_VIEW_CTE},
mentions AS (
    SELECT safety_report_id AS id, drug_name, reaction_term,
        nullif(upper(trim(drug_indication, ' ')), '') AS indication,
        count(DISTINCT id) OVER (PARTITION BY drug_name, indication) AS indication_reports
    FROM star_view WHERE drug_name IS NOT NULL)
SELECT drug_name, indication,
    row_number() OVER (PARTITION BY drug_name, indication
        ORDER BY count(DISTINCT id) DESC, reaction_term)::INTEGER AS reaction_rank,
    reaction_term, count(DISTINCT id) AS reports, indication_reports,
    reports / indication_reports AS share
FROM mentions WHERE reaction_term IS NOT NULL
GROUP BY drug_name, indication, reaction_term, indication_reports QUALIFY reaction_rank <= 3"""
