"""Reference SQL for reaction pairs, frequent reaction sets and the term hierarchy rollup."""

from caselake.plans.shared_sql import CASES_CTES

REACTION_PAIRS_SQL = f"""WITH {CASES_CTES},
named AS (SELECT *, count(*) OVER (PARTITION BY reaction_term) AS n FROM case_terms)
SELECT a.reaction_term AS term_a, b.reaction_term AS term_b, count(*) AS shared_reports,
    a.n AS reports_a, b.n AS reports_b,
    count(*) * (SELECT count(DISTINCT id) FROM named) / (a.n * b.n) AS lift,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM named a JOIN named b ON a.id = b.id AND a.reaction_term < b.reaction_term
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5"""


def _extend_itemsets_sql(previous_cte: str) -> str:
    return f"""SELECT id, list_append(s.terms, reaction_term) AS terms
    FROM {previous_cte} s JOIN case_terms USING (id) WHERE reaction_term > s.terms[-1]
    QUALIFY count(*) OVER (PARTITION BY s.terms, reaction_term)
        >= (SELECT greatest(5, n / 2000) FROM base)"""


FREQUENT_REACTION_SETS_SQL = f"""WITH {CASES_CTES},
base AS (SELECT count(DISTINCT id) AS n FROM case_terms),
ones AS (SELECT id, [reaction_term] AS terms FROM case_terms),
twos AS ({_extend_itemsets_sql("ones")}), threes AS ({_extend_itemsets_sql("twos")}), fours AS ({_extend_itemsets_sql("threes")})
SELECT s.terms, len(s.terms)::INTEGER AS set_size, count(*) AS reports,
    count(*) / (SELECT n FROM base) AS support, count(*) FILTER (is_serious) AS serious_reports
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) s JOIN cases USING (id)
GROUP BY s.terms"""

REACTION_HIERARCHY_ROLLUP_SQL = f"""WITH RECURSIVE {CASES_CTES},
chains(origin, name, term_id, parent_id) AS (
    SELECT term_id, upper(trim(term_name, ' ')), term_id, parent_id FROM reaction_terms
    UNION
    SELECT origin, name, t.term_id, t.parent_id
    FROM chains c JOIN reaction_terms t ON t.term_id = c.parent_id),
depths AS (SELECT origin AS term_id, count(*)::INTEGER - 1 AS depth FROM chains GROUP BY origin),
counts AS (
    SELECT term_id, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (is_serious) AS grave
    FROM cases JOIN case_terms USING (id) JOIN chains ON name = upper(trim(reaction_term, ' '))
    GROUP BY term_id)
SELECT term_id, term_name, depth, coalesce(n, 0) AS reports, coalesce(grave, 0) AS serious_reports
FROM reaction_terms JOIN depths USING (term_id) LEFT JOIN counts USING (term_id)"""

UNLISTED_REACTION_TERMS_SQL = f"""WITH {CASES_CTES}
SELECT reaction_term, count(*) AS reports, min(received) AS first_received
FROM cases JOIN case_terms USING (id)
WHERE upper(trim(reaction_term, ' '))
    NOT IN (SELECT upper(trim(term_name, ' ')) FROM reaction_terms)
GROUP BY reaction_term"""
