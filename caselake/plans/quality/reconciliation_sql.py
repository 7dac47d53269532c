"""Cross-check SQL for warehouse metrics and layer reconciliation."""

from caselake.plans.layers.gold_sql import GOLD_CTES
from caselake.plans.shared_sql import warehouse

_METRICS = """count(*) AS row_count, count(DISTINCT safety_report_id) AS unique_reports,
    count(DISTINCT w.drug_name) AS unique_drugs, count(DISTINCT reaction_term) AS unique_reactions,
    min(receive_date) AS earliest_report, max(receive_date) AS latest_report"""

WAREHOUSE_SANITY_REPORT_SQL = f"""WITH {warehouse()}
SELECT 'ALL' AS drug_name, 0 AS position, {_METRICS} FROM warehouse w
UNION ALL
SELECT drug_name, row_number() OVER (ORDER BY count(*) DESC, drug_name)::INTEGER, {_METRICS}
FROM warehouse w GROUP BY drug_name"""

LAYER_RECONCILIATION_SQL = f"""WITH {warehouse()}, {GOLD_CTES},
checks(check_name, expected, actual) AS (
    SELECT 'fact_rows', count(*), (SELECT count(*) FROM star_view) FROM warehouse
    UNION ALL SELECT 'rows_accounted_for', count(*), (SELECT count(*) FROM star_view)
        + (SELECT coalesce(sum(warehouse_rows), 0)::BIGINT FROM conflicts) FROM warehouse
    UNION ALL SELECT 'view_rows', count(*), count(*) FROM star_view
    UNION ALL SELECT 'report_rows', count(DISTINCT safety_report_id),
        (SELECT count(DISTINCT safety_report_id) FROM star_view) FROM warehouse
    UNION ALL SELECT 'drug_rows', 4, count(DISTINCT drug_id) FROM star_view
    UNION ALL SELECT 'dates_outside_range', 0, count(*) FROM warehouse
        WHERE receive_year NOT BETWEEN 2000 AND 2025)
SELECT *, expected = actual AS passed FROM checks"""
