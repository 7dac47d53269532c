"""Reference SQL for cross-checking monthly spikes and reporting delays."""

from caselake.plans.shared_sql import (
    BRANDS,
    CASES_CTES,
    parse_date_sql,
    clean_product_sql,
)

MONTHLY_REPORT_SPIKES_SQL = f"""WITH {CASES_CTES},
counts AS (
    SELECT drug_name, date_trunc('month', received)::DATE AS month_start, count(*) AS n
    FROM cases JOIN case_products USING (id)
    WHERE drug_name IN {BRANDS} AND year(received) BETWEEN 2000 AND 2025 GROUP BY ALL),
calendar AS (
    SELECT drug_name,
        unnest(generate_series(min(c.month_start), max(c.month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM counts c GROUP BY drug_name)
SELECT drug_name, month_start, coalesce(n, 0) AS reports,
    if(count(*) OVER w = 12, sum(coalesce(n, 0)) OVER w / 12, NULL) AS baseline,
    coalesce(reports >= 5 AND reports > 2 * baseline, false) AS is_spike
FROM calendar LEFT JOIN counts USING (drug_name, month_start)
WINDOW w AS (
    PARTITION BY drug_name ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)"""

THERAPY_TO_REPORT_DAYS_SQL = f"""WITH {CASES_CTES},
delays AS (
    SELECT {clean_product_sql("entry.medicinalproduct")} AS drug_name,
        (received - min({parse_date_sql("entry.drugstartdate")}))::INTEGER AS delay
    FROM (SELECT id, received, unnest(patient.drug) AS entry FROM cases)
    WHERE entry.drugcharacterization = '1' GROUP BY id, received, drug_name),
listed AS (
    SELECT drug_name, count(*) AS n, list(delay ORDER BY delay) AS ordered,
        count(*) FILTER (delay <= 30) AS within_30_days
    FROM delays WHERE drug_name <> '' AND delay >= 0 GROUP BY drug_name)
SELECT drug_name, n AS reports, ordered[(n + 3) // 4] AS q1_days,
    ordered[(n + 1) // 2] AS median_days, ordered[(3 * n + 3) // 4] AS q3_days, within_30_days
FROM listed"""
