"""Cross-check SQL for the flattening audits."""

from caselake.plans.shared_sql import TARGETS, clean_product_sql, records, warehouse

FLATTEN_DRUG_ENTRIES_SQL = f"""WITH {records()},
entries AS (
    SELECT id, loaded_at, generate_subscripts(drugs, 1) AS place, unnest(drugs) AS drug
    FROM records WHERE id IS NOT NULL)
SELECT id AS safety_report_id, loaded_at, place::INTEGER AS entry_position,
    drug ->> '$.medicinalproduct' AS product_text, {clean_product_sql("product_text")} AS drug_name,
    coalesce(drug_name IN {TARGETS}, false) AS is_target,
    drug ->> '$.drugindication' AS drug_indication,
    drug ->> '$.openfda.generic_name[0]' AS generic_name,
    drug ->> '$.openfda.manufacturer_name[0]' AS manufacturer_name
FROM entries"""

FLATTEN_REACTION_ENTRIES_SQL = f"""WITH {records()}
SELECT id AS safety_report_id, loaded_at,
    generate_subscripts(reactions, 1)::INTEGER AS entry_position,
    unnest(reactions) ->> '$.reactionmeddrapt' AS reaction_term,
    unnest(reactions) ->> '$.reactionoutcome' AS outcome_code
FROM records WHERE id IS NOT NULL"""

DROPPED_RECORDS_SQL = f"""WITH {records()}
SELECT id AS safety_report_id,
    CASE WHEN id IS NULL THEN 'no_id'
        WHEN len(drugs) = 0 THEN 'no_drugs'
        WHEN len([n FOR n IN drug_names IF n IN {TARGETS}]) = 0 THEN 'no_target_drug'
        WHEN len(reactions) = 0 THEN 'no_reactions' END AS reason,
    record_json, loaded_at
FROM records WHERE reason IS NOT NULL"""

FANOUT_AUDIT_SQL = f"""WITH {warehouse()},
sizes AS (
    SELECT loaded_at, count(*) AS records, count(DISTINCT id) AS reports,
        sum(len(drugs) * len(reactions))::BIGINT AS unfiltered_rows,
        max(len([n FOR n IN drug_names IF n IN {TARGETS}]) * len(reactions)) AS largest
    FROM records WHERE id IS NOT NULL GROUP BY loaded_at),
built AS (
    SELECT loaded_at, count(*) AS n,
        count(DISTINCT row(safety_report_id, drug_name, reaction_term)) AS triples
    FROM warehouse GROUP BY loaded_at)
SELECT loaded_at, records, reports, unfiltered_rows, coalesce(n, 0) AS warehouse_rows,
    largest AS largest_record_rows, coalesce(triples, 0) AS distinct_rows
FROM sizes LEFT JOIN built USING (loaded_at)"""
