"""Cross-check SQL for end-to-end refreshes."""

from caselake.plans.analysis.reactions_sql import PROFILE_QUERY_BODY
from caselake.plans.layers.gold_sql import GOLD_CTES
from caselake.plans.layers.ingest_sql import COLLECTED_CTES
from caselake.plans.shared_sql import warehouse

REFRESH_ALL_LAYERS_SQL = f"""WITH RECURSIVE {COLLECTED_CTES},
{warehouse("(SELECT record_json, NULL AS loaded_at FROM collected)")}, {GOLD_CTES}, {PROFILE_QUERY_BODY}"""

RESUME_REFRESH_SQL = f"""WITH {warehouse()}, {GOLD_CTES}
SELECT 'raw_adverse_events' AS table_name, count(*) AS row_count FROM raw_adverse_events
UNION ALL SELECT 'warehouse_adverse_events', count(*) FROM warehouse
UNION ALL SELECT 'gold_drugs', count(DISTINCT drug_name) FROM star_view
UNION ALL SELECT 'gold_reports', count(DISTINCT safety_report_id) FROM star_view
UNION ALL SELECT 'gold_reactions', count(*) FROM star_view
UNION ALL SELECT 'gold_analysis_view', count(*) FROM star_view"""
