"""Tests that run jobs on small synthetic inputs and compare them with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import comb

import pytest

from caselake import jobs
from caselake.functions.distributions import fisher_p_value
from tests.builders import (
    DEFAULT_LOADED_AT,
    make_corpus_rows,
    make_df,
    make_raw_rows,
    report,
    write_table,
)

XYREM = (1, "XYREM", "oxybate", None)
WAKIX = (2, "WAKIX", None, None)
REPORT_A = ("a", date(2020, 5, 1), 2020, "US", "Serious", 30, "Female")
REPORT_B = ("b", date(2021, 5, 1), 2021, "", "Non-serious", 999, "Male")
NULL_ID_REPORT = (None, date(2021, 5, 1), *[None] * 5)
NEXT_LOADED_AT = datetime(2024, 1, 8)


def drug(name, role=None, start_date=None):
    return {
        "medicinalproduct": name,
        "drugcharacterization": role,
        "drugstartdate": start_date,
    }


def reactions(*entries):
    return {
        "reaction": [
            {"reactionmeddrapt": term, "reactionoutcome": outcome}
            for term, outcome in entries
        ]
    }


INPUT_TABLES = {
    "staged_drugs": [XYREM, WAKIX, (None, "WAKIX"), (7, None), (8, None)],
    "staged_reports": [REPORT_A, REPORT_B, NULL_ID_REPORT, ("c",), ("c",)],
    "staged_reactions": [
        (1, "a", 1, "Nausea", " sleep "),
        (1, "a", 1, "Nausea", " sleep "),
        (2, "a", 2, "Rash", ""),
        (3, "b", 1, None, "SLEEP"),
        (3, "gone", 9, "Rash"),
        (None, None, 1, "Rash"),
    ],
    "raw_adverse_events": [
        *make_raw_rows(
            [
                report(
                    7,
                    ["xyrem. 5MG", "XYREM,", 3],
                    patient={"patientonsetage": "24", "patientonsetageunit": "802"}
                    | reactions(("Rash", "1"), ("Rash", None)),
                    receivedate="20231222",
                    senderorganization="S",
                ),
                report(
                    None,
                    ["XYREM,"],
                    [],
                    {"patientsex": 2},
                    receivedate="19991231",
                    serious=3,
                ),
            ]
        ),
        *make_raw_rows(
            [{"safetyreportid": "8", "receivedate": "20230230"}], NEXT_LOADED_AT
        ),
    ],
    "safety_reports": make_corpus_rows(
        [
            report(
                "1",
                [
                    drug("Xyrem", "1", "20200105"),
                    drug("XYREM", "1", "2019"),
                    drug("WAKIZ", "2"),
                ],
                patient=reactions(("Nausea", "1"), ("Nausea", "5"), ("Odd", None)),
                safetyreportversion=3,
            ),
            report("1", ["XYREM", "sodium oxybate"], ["Rash", "Nausea"], serious="2"),
            report(
                "2",
                [drug("XYREM", "3", "20200101")],
                receivedate="20200320",
                serious="2",
            ),
            report(None, ["tea"]),
        ]
    ),
    "product_catalog": [(5, "Xyrem", "oxybate"), (4, "XYWAV", "OXYBATE"), (6, "Wakix")],
    "reaction_terms": [(1, "NAUSEA ")],
}

# Expected analysis view rows for the staged star schema tables above.
VIEW_ROWS = [
    (1, *REPORT_A, *XYREM, " sleep ", "Nausea"),
    (1, *REPORT_A, *XYREM, " sleep ", "Nausea"),
    (2, *REPORT_A, *WAKIX, "", "Rash"),
    (3, *REPORT_B, *XYREM, "SLEEP", None),
]

EXPECTED = {
    "check_unique_keys": [
        ("drugs_pk", None, 1, 1),
        ("drug_name_unique", "WAKIX", 2, 2),
        ("reports_pk", None, 1, 1),
        ("reports_pk", "c", 2, 1),
        ("reactions_pk", None, 1, 1),
        ("reactions_pk", "1", 2, 1),
        ("reactions_pk", "3", 2, 2),
    ],
    "check_not_null": [
        ("staged_drugs", "drug_id", 5, 1, False),
        ("staged_drugs", "drug_name", 5, 2, False),
        ("staged_reports", "safety_report_id", 5, 1, False),
        ("staged_reactions", "reaction_id", 6, 1, False),
        ("staged_reactions", "safety_report_id", 6, 1, False),
        ("staged_reactions", "drug_id", 6, 0, True),
    ],
    "check_foreign_keys": [("report_fk", 3, "gone", 9), ("drug_fk", 3, "gone", 9)],
    "view_profile": [
        ("reaction_id", 1, "bigint", 4, 4),
        ("safety_report_id", 2, "string", 4, 4),
        ("receive_date", 3, "date", 4, 4),
        ("receive_year", 4, "int", 4, 4),
        ("source_country", 5, "string", 4, 4),
        ("seriousness", 6, "string", 4, 4),
        ("patient_age", 7, "int", 4, 4),
        ("patient_sex", 8, "string", 4, 4),
        ("drug_id", 9, "bigint", 4, 4),
        ("drug_name", 10, "string", 4, 4),
        ("generic_name", 11, "string", 4, 3),
        ("manufacturer_name", 12, "string", 4, 0),
        ("drug_indication", 13, "string", 4, 4),
        ("reaction_term", 14, "string", 4, 3),
    ],
    "preview_rows": [(position, *row) for position, row in enumerate(VIEW_ROWS, 1)],
    "latest_reports": [
        (1, *REPORT_B),
        (2, *NULL_ID_REPORT),
        (3, *REPORT_A),
        (4, "c", *[None] * 6),
    ],
    "pivot_reaction_drug": [(1, "Nausea", 2, 2, 0, 0, 0), (2, "Rash", 1, 0, 0, 1, 0)],
    "top_reaction_rows": [(1, *VIEW_ROWS[0]), (1, *VIEW_ROWS[1]), (2, *VIEW_ROWS[2])],
    "report_level_profile": [
        ("Nausea", "XYREM", 1, 1, 2, 50.0),
        ("Nausea", "WAKIX", 1, 0, 1, 0.0),
        ("Rash", "XYREM", 2, 0, 2, 0.0),
        ("Rash", "WAKIX", 2, 1, 1, 100.0),
    ],
    "indication_profile": [
        ("XYREM", "SLEEP", 1, "Nausea", 1, 2, 0.5),
        ("WAKIX", None, 1, "Rash", 1, 1, 1.0),
    ],
    "demographic_cube": [
        (0, "XYREM", "Female", "18-44", 1, 1, 1.0),
        (0, "WAKIX", "Female", "18-44", 1, 1, 1.0),
        (0, "XYREM", "Male", "Unknown", 1, 0, 0.0),
        (1, "XYREM", "Female", None, 1, 1, 1.0),
        (1, "WAKIX", "Female", None, 1, 1, 1.0),
        (1, "XYREM", "Male", None, 1, 0, 0.0),
        (2, "XYREM", None, "18-44", 1, 1, 1.0),
        (2, "WAKIX", None, "18-44", 1, 1, 1.0),
        (2, "XYREM", None, "Unknown", 1, 0, 0.0),
        (3, "XYREM", None, None, 2, 1, 0.5),
        (3, "WAKIX", None, None, 1, 1, 1.0),
        (4, None, "Female", "18-44", 1, 1, 1.0),
        (4, None, "Male", "Unknown", 1, 0, 0.0),
        (5, None, "Female", None, 1, 1, 1.0),
        (5, None, "Male", None, 1, 0, 0.0),
        (6, None, None, "18-44", 1, 1, 1.0),
        (6, None, None, "Unknown", 1, 0, 0.0),
        (7, None, None, None, 2, 1, 0.5),
    ],
    "report_feature_table": [
        ("a", 1, 1, 30, 2020, 2, 1, 0, 1, 0, [1, 1]),
        ("b", 0, 0, None, 2021, 0, 1, 0, 0, 0, [0, 0]),
    ],
    "flatten_drug_entries": [
        ("7", DEFAULT_LOADED_AT, 1, "xyrem. 5MG", "XYREM", True, None, None, None),
        ("7", DEFAULT_LOADED_AT, 2, "XYREM,", "XYREM,", False, None, None, None),
        ("7", DEFAULT_LOADED_AT, 3, None, None, False, None, None, None),
    ],
    "flatten_reaction_entries": [
        ("7", DEFAULT_LOADED_AT, 1, "Rash", "1"),
        ("7", DEFAULT_LOADED_AT, 2, "Rash", None),
    ],
    "fanout_audit": [
        (DEFAULT_LOADED_AT, 1, 1, 6, 2, 2, 1),
        (NEXT_LOADED_AT, 1, 1, 0, 0, 0, 0),
    ],
    "field_quality": [
        ("receivedate", "valid", 1, 1, "20231222"),
        ("receivedate", "implausible", 1, 1, "19991231"),
        ("receivedate", "invalid", 1, 1, "20230230"),
        ("serious", "valid", 1, 1, "1"),
        ("serious", "invalid", 1, 1, "3"),
        ("serious", "missing", 1, 0, None),
        ("patientonsetage", "valid", 1, 1, "24"),
        ("patientonsetage", "missing", 2, 0, None),
        ("patientsex", "valid", 1, 1, "2"),
        ("patientsex", "missing", 2, 0, None),
    ],
    "sender_quality": [("S", 1, 1, 0.0, 1, 10, 10), (None, 2, 1, 0.5, 1, 8767, 8767)],
    "age_unit_audit": [("802", 1, 1, 24.0, 2.0)],
    "drug_name_variants": [
        ("XYREM", "xyrem. 5MG", 1, 1, True),
        ("XYREM", "XYREM,", 2, 1, False),
    ],
    "resolve_drug_names": [
        ("Xyrem", 1, "brand", 5, "Xyrem", 1),
        ("XYREM", 3, "brand", 5, "Xyrem", 1),
        ("sodium oxybate", 1, "generic", 4, "XYWAV", 2),
        ("WAKIZ", 1, "near", 6, "Wakix", 1),
        ("tea", 1, "none", None, None, 0),
    ],
    "current_reports": [
        ("1", 1, 3, DEFAULT_LOADED_AT, date(2020, 1, 15), "Serious", 2, 2),
        ("2", 3, 1, DEFAULT_LOADED_AT, date(2020, 3, 20), "Non-serious", 1, 1),
    ],
    "build_case_star": [
        *(
            (
                "1",
                name,
                term,
                1,
                "1",
                date(2020, 1, 15),
                None,
                "Serious",
                None,
                "Unknown",
            )
            for name in ("XYREM", "WAKIX")
            for term in ("Nausea", "Odd")
        ),
        (
            "2",
            "XYREM",
            "Nausea",
            1,
            "2",
            date(2020, 3, 20),
            None,
            "Non-serious",
            None,
            "Unknown",
        ),
    ],
    "compare_gold_releases": [("XYREM", "Rash", 0, 2, None, 100.0, 1, 0)],
    "followup_changes": [("1", 3, 1, 1, 1, 1, 1, True)],
    "monthly_report_spikes": [
        ("XYREM", date(2020, 1, 1), 1, None, False),
        ("XYREM", date(2020, 2, 1), 0, None, False),
        ("XYREM", date(2020, 3, 1), 1, None, False),
    ],
    "therapy_to_report_days": [("XYREM", 1, 10, 10, 10, 1)],
    "drug_role_shares": [("XYREM", 2, 1, 0, 1, 0.5)],
    "periodic_safety_summary": [
        ("XYREM", "Nausea", 0, 0, 2, 1, False),
        ("XYREM", "Odd", 0, 0, 1, 1, False),
    ],
    "reaction_outcomes": [
        ("XYREM", "Nausea", 2, 1, 0, 0, 0, 0, 1),
        ("XYREM", "Odd", 1, 1, 0, 0, 0, 0, 0),
    ],
    "unlisted_reaction_terms": [("Odd", 1, date(2020, 1, 15))],
}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("worked")
    for name, rows in INPUT_TABLES.items():
        write_table(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(name):
        return getattr(jobs, name)(spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(name, results):
    assert sort_rows(results[name].result()) == sort_rows(EXPECTED[name])


def test_period_counts_exclude_reports_outside_period(spark, data_dir):
    summary_df = jobs.periodic_safety_summary(
        spark, data_dir, ("2020-02-01", "2024-06-30")
    )
    assert sort_rows(summary_df.collect())[0] == ("XYREM", "Nausea", 1, 0, 2, 1, False)


def test_reaction_profile_rounding_can_be_disabled(spark, data_dir):
    top_row = (
        jobs.reaction_profile(spark, data_dir, digits=None)
        .orderBy("reaction_rank")
        .first()
    )
    assert top_row.xyrem == pytest.approx(200 / 3, rel=1e-12)


def test_schema_drift_handles_nested_arrays_nulls_dotted_keys_and_deep_nesting(
    spark, tmp_path
):
    first_load_rows = make_raw_rows(
        ['{"a": [[1, null], [2.5e400]], "b.c": "[1]", "b": {"c": "x"}}', "{}"]
    )
    deep_json = '{"d e":' * 60 + "true" + "}" * 60
    write_table(
        tmp_path,
        "raw_adverse_events",
        first_load_rows + make_raw_rows(['{"a": []}', deep_json], NEXT_LOADED_AT),
    )
    first_load_stats = (1, DEFAULT_LOADED_AT, DEFAULT_LOADED_AT)
    next_load_stats = (1, 1, NEXT_LOADED_AT, NEXT_LOADED_AT)
    assert sort_rows(
        jobs.json_schema_drift(spark, str(tmp_path)).collect()
    ) == sort_rows(
        [
            ("$.a", "array", 2, 2, DEFAULT_LOADED_AT, NEXT_LOADED_AT),
            ("$.a[]", "array", 2, *first_load_stats),
            ("$.a[][]", "number", 2, *first_load_stats),
            ("$.a[][]", "null", 1, *first_load_stats),
            ("$.b", "object", 1, *first_load_stats),
            ("$.b.c", "string", 2, *first_load_stats),
            *(
                ("$" + ".d e" * depth, "object", *next_load_stats)
                for depth in range(1, 60)
            ),
            ("$" + ".d e" * 60, "boolean", *next_load_stats),
        ]
    )


def test_fisher_p_value_is_exact_for_tiny_tail_probabilities(spark):
    contingency_tables = [
        (3, 4, 1, 4),
        (0, 1, 1, 1),
        (5, 5, 7, 7),
        (900, 4000, 40, 3000),
        (50, 99, 51, 101),
    ]
    df = make_df(
        spark, "a long, total_a long, b long, total_b long", contingency_tables
    )
    p_value = fisher_p_value(*(df[name] for name in df.columns))
    for a, total_a, b, total_b, actual in df.select("*", p_value).collect():
        combinations = [
            comb(total_a, k) * comb(total_b, a + b - k) for k in range(a + b + 1)
        ]
        expected = min(
            1,
            2
            * min(sum(combinations[: a + 1]), sum(combinations[a:]))
            / sum(combinations),
        )
        assert actual == pytest.approx(expected, rel=1e-9, abs=0)
