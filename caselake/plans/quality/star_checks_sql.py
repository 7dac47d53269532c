"""Reference SQL for the constraint checks on the staged star schema."""


def _duplicate_keys_sql(
    name: str, table: str, column: str, null_breaks_it: bool = True
) -> str:
    return f"""SELECT '{name}' AS constraint_name, {column}::VARCHAR AS key_value,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {table} t GROUP BY {column} HAVING if({column} IS NULL, {null_breaks_it}, count(*) > 1)"""


def _null_count_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, null_count = 0 AS passed FROM {table}"""


def _classify_rows_cte(
    table: str,
    required_columns: list[str],
    unique_keys: list[str],
    is_orphan: str = "false",
) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in required_columns)
    has_duplicate_key = " OR ".join(
        f"count(*) OVER (PARTITION BY early, {column}) > 1" for column in unique_keys
    )
    return f"""{table} AS (
    SELECT *, 'staged_{table}' AS table_name, coalesce(early, CASE
        WHEN {has_duplicate_key} THEN 'duplicate_key' WHEN {is_orphan} THEN 'orphan' ELSE 'loaded' END) AS outcome
    FROM (
        SELECT *, CASE WHEN row_number() OVER (PARTITION BY t) > 1 THEN 'copy'
            WHEN {has_null} THEN 'null_required' END AS early
        FROM staged_{table} t))"""


CHECK_UNIQUE_KEYS_SQL = f"""{_duplicate_keys_sql("drugs_pk", "staged_drugs", "drug_id")}
UNION ALL {_duplicate_keys_sql("reports_pk", "staged_reports", "safety_report_id")}
UNION ALL {_duplicate_keys_sql("reactions_pk", "staged_reactions", "reaction_id")}
UNION ALL {_duplicate_keys_sql("drug_name_unique", "staged_drugs", "drug_name", null_breaks_it=False)}"""

CHECK_NOT_NULL_SQL = f"""{_null_count_sql("staged_drugs", "drug_id")}
UNION ALL {_null_count_sql("staged_drugs", "drug_name")}
UNION ALL {_null_count_sql("staged_reports", "safety_report_id")}
UNION ALL {_null_count_sql("staged_reactions", "reaction_id")}
UNION ALL {_null_count_sql("staged_reactions", "safety_report_id")}
UNION ALL {_null_count_sql("staged_reactions", "drug_id")}"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'report_fk' AS constraint_name, reaction_id, safety_report_id, drug_id
FROM staged_reactions ANTI JOIN staged_reports USING (safety_report_id)
WHERE safety_report_id IS NOT NULL
UNION ALL
SELECT 'drug_fk', reaction_id, safety_report_id, drug_id
FROM staged_reactions ANTI JOIN staged_drugs USING (drug_id) WHERE drug_id IS NOT NULL"""

_ORPHAN_CONDITION = """drug_id NOT IN (SELECT drug_id FROM drugs WHERE outcome = 'loaded')
    OR safety_report_id NOT IN (SELECT safety_report_id FROM reports WHERE outcome = 'loaded')"""

LOAD_STAR_CHECKED_SQL = f"""WITH
{_classify_rows_cte("drugs", ["drug_id", "drug_name"], ["drug_id", "drug_name"])},
{_classify_rows_cte("reports", ["safety_report_id"], ["safety_report_id"])},
{_classify_rows_cte("reactions", ["reaction_id", "safety_report_id", "drug_id"], ["reaction_id"], _ORPHAN_CONDITION)}
SELECT table_name, outcome, count(*) AS row_count
FROM (FROM drugs UNION ALL BY NAME FROM reports UNION ALL BY NAME FROM reactions) GROUP BY ALL"""
