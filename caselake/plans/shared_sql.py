"""Shared expressions and CTEs for the reference SQL.

Each job module has a matching ``*_sql`` module that computes the expected results in plain DuckDB
SQL over the input tables. That SQL is deliberately naive and shares no code with the jobs. It is
only run by the tests, which compare its results with the job output.
"""

TARGETS = "('XYREM', 'XYWAV', 'WAKIX', 'SUNOSI')"
TARGET_ROWS = "(SELECT unnest(['XYREM', 'XYWAV', 'WAKIX', 'SUNOSI']) AS target)"
BRANDS = "(SELECT DISTINCT upper(brand_name) FROM product_catalog WHERE brand_name IS NOT NULL)"


def clean_product_sql(expr: str) -> str:
    """Return SQL that normalizes a product name."""
    return f"upper(trim(regexp_extract({expr}, '^[^ ]*'), '.'))"


def words(expr: str) -> str:
    """Return SQL that tokenizes a string into a list of uppercase ASCII words."""
    return f"[upper(w) FOR w IN regexp_extract_all({expr}, '[A-Za-z0-9]+')]"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` string as a date, or null if it is invalid."""
    return rf"""(CASE WHEN regexp_full_match({expr}, ' *[0-9]{{8}} *') AND trim({expr}) >= '0001'
        THEN try_cast(regexp_replace(trim({expr}), '(....)(..)(..)', '\1-\2-\3') AS DATE) END)"""


def round_to_int_sql(expr: str) -> str:
    """Return SQL that rounds a numeric string to a 32-bit integer, or null if it is invalid."""
    return f"""(CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(round(try_cast({expr} AS DOUBLE)) AS INTEGER) END)"""


def seriousness(code: str) -> str:
    """Return SQL that maps a seriousness code to its label."""
    return f"coalesce(MAP {{'1': 'Serious', '2': 'Non-serious'}}[{code}], 'Unknown')"


def sex(code: str) -> str:
    """Return SQL that maps a sex code to its label."""
    return f"coalesce(MAP {{'1': 'Male', '2': 'Female'}}[{code}], 'Unknown')"


def strict_json_sql(expr: str) -> str:
    """Return SQL that nulls out invalid JSON.

    DuckDB's ``json_valid`` alone would also accept NaN and trailing commas.
    """
    strings_masked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""if(json_valid({expr})
        AND NOT regexp_matches({strings_masked}, '(?i)nan|inf|,\s*[\]}}]'), {expr}, NULL)"""


def elements(document: str, path: str) -> str:
    """Return SQL that extracts the array at a JSON path, or an empty list if there is none."""
    return f"coalesce(json_extract({document}, '{path}[*]'), [])"


def records(source: str = "raw_adverse_events") -> str:
    """Return the ``records`` CTE: raw records with JSON fields extracted as strings and lists."""
    return f"""records AS (
    SELECT *,
        record_json ->> '$.safetyreportid' AS id,
        record_json ->> '$.receivedate' AS receivedate,
        record_json ->> '$.serious' AS serious,
        record_json ->> '$.patient.patientonsetage' AS patientonsetage,
        record_json ->> '$.patient.patientsex' AS patientsex,
        {elements("record_json", "$.patient.drug")} AS drugs,
        {elements("record_json", "$.patient.reaction")} AS reactions,
        [{clean_product_sql("d ->> '$.medicinalproduct'")} FOR d IN drugs] AS drug_names
    FROM {source})"""


def warehouse(source: str = "raw_adverse_events", targets: str = TARGETS) -> str:
    """Return the ``records`` and ``warehouse`` CTEs."""
    return f"""{records(source)},
warehouse AS (
    SELECT id AS safety_report_id, {parse_date_sql("receivedate")} AS receive_date,
        year(receive_date) AS receive_year,
        record_json ->> '$.primarysourcecountry' AS source_country,
        {seriousness("serious")} AS seriousness, {round_to_int_sql("patientonsetage")} AS patient_age,
        {sex("patientsex")} AS patient_sex,
        {clean_product_sql("drug ->> '$.medicinalproduct'")} AS drug_name,
        drug ->> '$.drugindication' AS drug_indication,
        drug ->> '$.openfda.generic_name[0]' AS generic_name,
        drug ->> '$.openfda.manufacturer_name[0]' AS manufacturer_name,
        reaction ->> '$.reactionmeddrapt' AS reaction_term, loaded_at
    FROM records, unnest(drugs) AS x(drug), unnest(reactions) AS y(reaction)
    WHERE id IS NOT NULL AND drug_name IN {targets})"""


STAR_VIEW_CTE = """star_view AS (
    SELECT reaction_id, r.*, d.*, drug_indication, reaction_term
    FROM staged_reactions f, staged_reports r, staged_drugs d
    WHERE f.safety_report_id = r.safety_report_id AND f.drug_id = d.drug_id)"""

PAGES_CTE = f"""pages AS (
    SELECT *, {strict_json_sql("body")} AS document,
        coalesce(json_type(document) = 'OBJECT', false) AS readable,
        {elements("document", "$.results")} AS results
    FROM (SELECT DISTINCT * FROM response_pages))"""

CASES_CTES = f"""deliveries AS (
    SELECT *, safetyreportid AS id, {parse_date_sql("receivedate")} AS received,
        list_distinct([nullif({clean_product_sql("d.medicinalproduct")}, '')
            FOR d IN coalesce(patient.drug, [])]) AS products,
        list_distinct([r.reactionmeddrapt FOR r IN coalesce(patient.reaction, [])]) AS terms,
        coalesce(serious = '1', false) AS is_serious,
        CASE WHEN patient.patientonsetageunit = '801'
            AND regexp_full_match(patient.patientonsetage, '[0-9]{{1,3}}')
            AND try_cast(patient.patientonsetage AS INTEGER) <= 120
            THEN try_cast(patient.patientonsetage AS INTEGER) END AS age
    FROM safety_reports),
cases AS (
    SELECT * FROM deliveries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY safetyreportversion DESC NULLS LAST, record_id DESC) = 1),
case_products AS (SELECT id, unnest(products) AS drug_name FROM cases),
case_terms AS (SELECT id, unnest(terms) AS reaction_term FROM cases)"""

MATCHES_CTE = f"""matches AS (
    SELECT search_term, record_id, count(*)::INTEGER AS matching_entries
    FROM (
        SELECT record_id, unnest(list_distinct({words("entry.medicinalproduct")})) AS search_term
        FROM (SELECT record_id, unnest(patient.drug) AS entry FROM safety_reports))
    GROUP BY ALL)"""
