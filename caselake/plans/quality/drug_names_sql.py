"""Cross-check SQL for drug names. Every name is compared with every catalogue row."""

from caselake.plans.shared_sql import TARGET_ROWS, clean_product_sql, records, words

DRUG_NAME_VARIANTS_SQL = f"""WITH {records()},
entries AS (SELECT id, unnest(drugs) ->> '$.medicinalproduct' AS product_text FROM records)
SELECT target, product_text, count(*) AS entries, count(DISTINCT id) AS reports,
    {clean_product_sql("product_text")} = target AS accepted
FROM entries JOIN {TARGET_ROWS}
    ON contains(upper(regexp_replace(product_text, '[^A-Za-z]', ' ', 'g')), target)
GROUP BY target, product_text"""

RESOLVE_DRUG_NAMES_SQL = f"""WITH texts AS (
    SELECT product_text, count(*) AS entries
    FROM (SELECT unnest(patient.drug).medicinalproduct AS product_text FROM safety_reports)
    WHERE product_text IS NOT NULL GROUP BY product_text),
split AS MATERIALIZED (SELECT product_text, {words("product_text")} AS words FROM texts),
known AS MATERIALIZED (
    SELECT product_id, brand_name, upper(generic_name) AS generic,
        regexp_replace(upper(brand_name), '[^ -~]', '?', 'g') AS brand
    FROM product_catalog),
compared AS (
    SELECT product_text, product_id, brand_name,
        CASE WHEN list_contains(words, brand) THEN 'brand'
            WHEN list_contains(words, generic) THEN 'generic'
            WHEN length(words[1]) >= 5 AND levenshtein(words[1], brand) = 1 THEN 'near' END AS how
    FROM split, known),
best AS (
    SELECT product_text, how, min(product_id) AS lowest,
        first(brand_name ORDER BY product_id) AS brand_name, count(*)::INTEGER AS n
    FROM compared WHERE how IS NOT NULL GROUP BY product_text, how
    QUALIFY how = min(how) OVER (PARTITION BY product_text))
SELECT product_text, entries, coalesce(how, 'none') AS method, lowest AS product_id, brand_name,
    coalesce(n, 0) AS candidates
FROM texts LEFT JOIN best USING (product_text)"""
