"""Cross-check SQL for the warehouse."""

from caselake.plans.shared_sql import BRANDS, warehouse

BUILD_WAREHOUSE_SQL = f"WITH {warehouse()} SELECT * FROM warehouse"

REBUILD_WAREHOUSE_FOR_CATALOG_SQL = f"""WITH {warehouse(targets=BRANDS)}
SELECT drug_name, count(*) AS row_count, count(DISTINCT safety_report_id) AS unique_reports,
    count(DISTINCT reaction_term) AS unique_reactions, max(generic_name) AS generic_name,
    max(manufacturer_name) AS manufacturer_name
FROM warehouse GROUP BY ALL"""
