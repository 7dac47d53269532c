"""Tests that jobs respect their parameters and statistics match a hand-computed contingency table."""

import math
from datetime import date

import pytest

from caselake import jobs
from tests.builders import count_rows, make_corpus_rows, report, write_table


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write 20 synthetic reports: 4 with ALPHA and Rash, 2 with only ALPHA, 2 with only Rash, 12 with neither."""
    report_specs = [
        *[(["ALPHA", "BETA"], ["Rash", "Itch"], "20200210")] * 4,
        *[(["ALPHA"], ["Cough"], "20200210")] * 2,
        *[(["BETA"], ["Rash"], "20200210")] * 2,
        *[(["GAMMA"], ["Cough"], "20200810")] * 12,
    ]
    documents = [
        report(str(report_id), drugs, terms, receivedate=receive_date)
        for report_id, (drugs, terms, receive_date) in enumerate(report_specs)
    ]
    output_dir = tmp_path_factory.mktemp("by-hand")
    write_table(output_dir, "safety_reports", make_corpus_rows(documents))
    return str(output_dir)


ALPHA_RASH_FILTER = "drug_name = 'ALPHA' AND reaction_term = 'Rash'"


def test_disproportionality_matches_known_contingency_table(spark, data_dir):
    signals_df = jobs.disproportionality_signals(spark, data_dir, min_reports=4)
    ror_lower_bound = 12 * math.exp(-1.96 * math.sqrt(1 / 4 + 1 / 2 + 1 / 2 + 1 / 12))
    chi_square = 20 * 44**2 / (6 * 14 * 6 * 14)
    expected = (4, 2, 2, 12, 14 / 3, 12.0, ror_lower_bound, chi_square)
    assert signals_df.filter(ALPHA_RASH_FILTER).first()[2:] == pytest.approx(expected)
    assert (
        signals_df.filter("drug_name = 'ALPHA' AND reaction_term = 'Itch'").first().ror
        is None
    )


def test_single_stratum_gives_crude_odds_ratio(spark, data_dir):
    adjusted_df = jobs.stratified_signals(spark, data_dir, products=["ALPHA"]).filter(
        ALPHA_RASH_FILTER
    )
    assert adjusted_df.first()[2:] == pytest.approx((4, 6 * 6 / 20, 12.0))


def test_signal_can_first_be_detected_without_new_reports_for_pair(spark, data_dir):
    first_detection_df = jobs.signal_first_detection(
        spark, data_dir, products=["ALPHA"], years=(2020, 2020)
    )
    assert count_rows(first_detection_df) == {
        ("ALPHA", "Rash", date(2020, 7, 1), 4, 4, True): 1
    }


def test_comedication_jobs_accept_custom_products(spark, data_dir):
    ranking = jobs.comedication_ranking(
        spark, data_dir, products=["ALPHA"], k=1
    ).collect()
    assert [row[:4] for row in ranking] == [("ALPHA", 1, "BETA", 4)]
    assert ranking[0][4:] == pytest.approx((4 / 6, (4 / 6) / (6 / 20)))
    rates_df = jobs.interaction_screen(spark, data_dir, products=["ALPHA"])
    assert count_rows(rates_df, "reaction_term", "rate_ratio") == {
        ("Rash", 1.0): 1,
        ("Itch", None): 1,
    }


def test_disjoint_profiles_have_zero_cosine_similarity(spark, data_dir):
    similarity_df = jobs.profile_similarity(
        spark, data_dir, products=["BETA"], min_reports=6
    )
    assert dict(
        similarity_df.select("other_drug", "cosine").collect()
    ) == pytest.approx({"ALPHA": (6 * 4 + 4 * 4) / (math.sqrt(52) * 6), "GAMMA": 0.0})


def test_support_thresholds_are_inclusive(spark, data_dir):
    def collect_itemsets(**thresholds):
        return jobs.frequent_reaction_sets(
            spark, data_dir, max_size=2, **thresholds
        ).collect()

    assert [row.terms for row in collect_itemsets(min_reports=4, min_share=0.2)] == [
        ["Itch", "Rash"]
    ]
    assert collect_itemsets(min_reports=4, min_share=0.21) == []


def test_top_reactions_respects_product_and_k(spark, sample_dir):
    counts = (
        jobs.drug_reaction_counts(spark, sample_dir)
        .filter("drug_name = 'WAKIX'")
        .collect()
    )
    ranking = jobs.top_reactions_for_drug(
        spark, sample_dir, product="WAKIX", k=3
    ).collect()
    assert [row.n for row in sorted(ranking)] == sorted(
        (row.n for row in counts), reverse=True
    )[:3]


def test_temp_view_is_registered_under_given_name(spark, sample_dir):
    view_df = jobs.star_analysis_view(spark, sample_dir, name="my_view")
    assert spark.catalog.getTable("my_view").isTemporary
    assert spark.sql("SELECT count(*) FROM my_view").first()[0] == view_df.count()
