"""Cross-check SQL for the exploratory queries on the analysis view."""

from caselake.plans.shared_sql import STAR_VIEW_CTE

_COLUMNS = {
    "reaction_id": "bigint",
    "safety_report_id": "string",
    "receive_date": "date",
    "receive_year": "int",
    "source_country": "string",
    "seriousness": "string",
    "patient_age": "int",
    "patient_sex": "string",
    "drug_id": "bigint",
    "drug_name": "string",
    "generic_name": "string",
    "manufacturer_name": "string",
    "drug_indication": "string",
    "reaction_term": "string",
}

STAR_ANALYSIS_VIEW_SQL = f"WITH {STAR_VIEW_CTE} SELECT * FROM star_view"

VIEW_PROFILE_SQL = f"WITH {STAR_VIEW_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
    count(*) AS row_count, count({name}) AS non_null_count FROM star_view"""
    for position, (name, data_type) in enumerate(_COLUMNS.items(), start=1)
)

PREVIEW_ROWS_SQL = f"""WITH {STAR_VIEW_CTE}
SELECT row_number() OVER (ORDER BY {", ".join(_COLUMNS)})::INTEGER AS position, *
FROM star_view QUALIFY position <= 5"""

LATEST_REPORTS_SQL = """
SELECT row_number() OVER (ORDER BY receive_date DESC NULLS LAST, safety_report_id, receive_year,
    source_country, seriousness, patient_age, patient_sex)::INTEGER AS position, *
FROM (SELECT DISTINCT * FROM staged_reports) QUALIFY position <= 5"""

ANALYSIS_OVERVIEW_SQL = f"""WITH {STAR_VIEW_CTE},
counts AS (
    SELECT dimension, value, count(*) AS row_count, min(receive_date) AS first_date,
        max(receive_date) AS last_date
    FROM (
        SELECT receive_date, unnest(['drug_name', 'seriousness', 'receive_year']) AS dimension,
            unnest([drug_name, seriousness, receive_year::VARCHAR]) AS value
        FROM star_view)
    WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, value,
    row_number() OVER (PARTITION BY dimension ORDER BY
        if(dimension = 'receive_year', try_cast(value AS INTEGER), 0), row_count DESC, value
    )::INTEGER AS position,
    row_count,
    round_even(row_count / sum(row_count) OVER (PARTITION BY dimension) * 1000, 0) / 1000 AS share,
    first_date, last_date
FROM counts"""
