"""Reference SQL for validating the final state of the running counts."""

from caselake.plans.shared_sql import TARGETS, parse_date_sql, records, warehouse

STREAM_REACTION_PROFILE_SQL = f"""WITH {warehouse()},
top_ten AS (
    SELECT reaction_term, row_number() OVER (ORDER BY count(*) DESC, reaction_term) AS place
    FROM warehouse WHERE reaction_term IS NOT NULL GROUP BY reaction_term QUALIFY place <= 10)
SELECT t.reaction_term, drug_name, place::INTEGER AS reaction_rank,
    count(*) FILTER (w.reaction_term = t.reaction_term) AS n, count(*) AS drug_rows,
    n / drug_rows * 100 AS pct
FROM top_ten t, warehouse w GROUP BY 1, 2, 3"""

STREAM_MONTHLY_COUNTS_SQL = f"""WITH {records()},
named AS (
    SELECT id, serious, loaded_at, {parse_date_sql("receivedate")} AS received,
        unnest(list_distinct(drug_names)) AS drug_name
    FROM records)
SELECT drug_name, date_trunc('month', received)::DATE AS month_start, count(*) AS records,
    count(*) FILTER (serious = '1') AS serious_records,
    count(*) FILTER (loaded_at::DATE - received > 90) AS late_records
FROM named WHERE id IS NOT NULL AND received IS NOT NULL AND drug_name IN {TARGETS} GROUP BY ALL"""
