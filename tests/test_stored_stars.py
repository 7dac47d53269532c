"""Tests for the tables that the case star and release comparison jobs persist to the lake."""

from datetime import datetime

import pytest

from caselake import jobs, maintenance
from caselake.operators.constraints import ConstraintViolation
from caselake.plans.cases import case_star
from caselake.sources.releases import NotPublished
from tests.builders import (
    count_rows,
    make_corpus_rows,
    get_file_mtimes,
    make_raw_rows,
    report,
    write_table,
)


def test_case_star_persists_auxiliary_tables_and_rejects_duplicate_keys(
    spark, lake, tmp_path, monkeypatch
):
    documents = [
        report("1", terms=["Rash"], companynumb="C"),
        report("2", ["xyrem", "tea", None], duplicatenumb=["C"]),
        report("3", terms=[]),
    ]
    write_table(tmp_path, "safety_reports", make_corpus_rows(documents))
    write_table(tmp_path, "product_catalog", [(1, "Xyrem")])
    facts_df = jobs.build_case_star(spark, str(tmp_path), lake.root)
    assert count_rows(facts_df, *facts_df.columns[:5]) == {
        ("1", "XYREM", "Nausea", 2, "2"): 1
    }
    star = case_star.CaseStar(lake)
    assert set(count_rows(star.table("cases"), "case_id")) == {"1", "3"}
    assert set(count_rows(star.table("case_reports"))) == {
        ("1", "1", 2),
        ("2", "1", 2),
        ("3", "3", 1),
    }
    assert set(count_rows(star.table(case_star.UNRESOLVED))) == {
        ("1", 2, "tea"),
        ("1", 3, None),
    }

    case_reports_df = star.table("case_reports")
    monkeypatch.setattr(
        case_star,
        "flagged_cases",
        lambda corpus: case_reports_df.union(case_reports_df),
    )
    with pytest.raises(ConstraintViolation, match="2 rows of case_reports"):
        jobs.build_case_star(spark, str(tmp_path), lake.root)
    assert len(star.published()) == 1


def test_any_two_releases_can_be_compared_from_new_session(spark, lake, tmp_path):
    early_rows = make_raw_rows(
        [report("kept"), report("contradicted")], datetime(2023, 1, 1)
    )
    late_rows = make_raw_rows(
        [report("contradicted", serious="2"), report("new", terms=[None])]
    )
    write_table(tmp_path, "raw_adverse_events", early_rows + late_rows)
    assert set(
        count_rows(jobs.compare_gold_releases(spark, str(tmp_path), lake.root))
    ) == {
        ("XYREM", "Nausea", 2, 1, 100.0, 50.0, 0, 1),
        ("XYREM", None, 0, 1, 0.0, 50.0, 1, 0),
    }

    session = spark.newSession()
    mtimes_before = get_file_mtimes(lake.root)
    first_release, second_release = count_rows(maintenance.releases(session, lake.root))
    reverse_diff_df = maintenance.compare(
        session, lake.root, second_release, first_release
    )
    assert set(count_rows(reverse_diff_df, "reaction_term", "reports_added")) == {
        ("Nausea", 1),
        (None, 0),
    }
    assert session.table("gold_analysis_view_after").count() == 2
    assert get_file_mtimes(lake.root) == mtimes_before
    with pytest.raises(NotPublished):
        maintenance.compare(session, lake.root, first_release, "unknown")
