"""Reference SQL for validating the streaming jobs over the corpus.

The alert counts assume a single micro-batch; with multiple batches, streaming counts may be lower.
"""

from caselake.plans.shared_sql import (
    CASES_CTES,
    TARGETS,
    round_to_int_sql,
    seriousness,
    sex,
)

STREAM_UPSERT_REPORTS_SQL = f"""WITH {CASES_CTES}
SELECT id AS safety_report_id, received AS receive_date, year(received)::INTEGER AS receive_year,
    primarysourcecountry AS source_country, {seriousness("serious")} AS seriousness,
    {round_to_int_sql("patient.patientonsetage")} AS patient_age, {sex("patient.patientsex")} AS patient_sex,
    safetyreportversion AS report_version, record_id
FROM cases"""

STREAM_PAIR_ALERTS_SQL = f"""WITH {CASES_CTES}
SELECT drug_name, reaction_term, count(DISTINCT id) AS reports_at_alert
FROM deliveries, unnest(products) AS x(drug_name), unnest(terms) AS y(reaction_term)
WHERE is_serious AND drug_name IN {TARGETS} GROUP BY ALL HAVING reports_at_alert >= 3"""
