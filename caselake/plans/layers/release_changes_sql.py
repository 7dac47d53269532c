"""Cross-check SQL for the comparison of gold releases."""

from caselake.plans.layers.gold_sql import GOLD_CTES
from caselake.plans.shared_sql import warehouse


def _pair_counts_sql(condition: str) -> str:
    return f"""WITH {warehouse(f"raw_adverse_events WHERE {condition}")}, {GOLD_CTES}
    SELECT drug_name, [reaction_term] AS term, count(*) AS n,
        list(DISTINCT safety_report_id) AS ids
    FROM star_view GROUP BY 1, 2"""


COMPARE_GOLD_RELEASES_SQL = f"""
SELECT drug_name, term[1] AS reaction_term,
    coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
    rows_before / sum(b.n) OVER (PARTITION BY drug_name) * 100 AS pct_before,
    rows_after / sum(a.n) OVER (PARTITION BY drug_name) * 100 AS pct_after,
    len(list_distinct(list_concat(a.ids, b.ids))) - coalesce(len(b.ids), 0) AS reports_added,
    len(list_distinct(list_concat(a.ids, b.ids))) - coalesce(len(a.ids), 0) AS reports_removed
FROM ({_pair_counts_sql("year(loaded_at) < 2024")}) b
FULL JOIN ({_pair_counts_sql("true")}) a USING (drug_name, term)"""
