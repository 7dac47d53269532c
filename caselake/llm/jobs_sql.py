"""The jobs whose results plain SQL can state, for DuckDB. The tests compare the two."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = rf"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
addresses AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        len([tag FOR tag IN regexp_extract_all(lower(html), '<meta\b[^<>]*')
            IF regexp_matches(tag, '\bname\s*=\s*["'']?robots\b')
                AND regexp_matches(tag, '\bno(ai|index)\b')]) > 0 AS opts_out
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule,
    coalesce(verdict, if(bool_or(opts_out) OVER (PARTITION BY host, path) AND host <> '',
        'block', 'allow')) AS verdict
FROM addresses LEFT JOIN rules
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""
