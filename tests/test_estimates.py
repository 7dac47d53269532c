"""Tests that sketches stay within their error bounds and samples are unbiased and reproducible."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from caselake import jobs
from caselake.plans.analysis.extracts import stratified_sample
from caselake.plans.analysis.sketches import combine_summaries
from caselake.plans.shared_sql import STAR_VIEW_CTE
from caselake.sources.lake import read_star
from caselake.star import Star
from tests.builders import count_rows, make_df
from tests.cross_check import run_sql

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {STAR_VIEW_CTE}
        SELECT ['drug_year', 'drug', NULL, 'total'][grouping(drug_name, receive_year) + 1],
            drug_name, receive_year, count(*), count(DISTINCT safety_report_id),
            count(DISTINCT reaction_term)
        FROM star_view GROUP BY ROLLUP (drug_name, receive_year) HAVING count(*) > 0"""
    exact_counts = {row[:4]: row[4:] for row in run_sql(data_dir, sql)[1]}
    estimates = jobs.approx_distinct_counts(spark, data_dir).collect()
    assert Counter(row[:4] for row in estimates) == dict.fromkeys(exact_counts, 1)
    for row in estimates:
        assert row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.03, abs=0.5)


def test_merging_stored_sketches_does_not_double_count_reports(
    spark, lake, awkward_dir
):
    baseline_df = jobs.approx_distinct_counts(spark, awkward_dir, lake.root)
    stored_df = lake.table("distinct_summaries").read()
    merged_df = combine_summaries(stored_df.union(stored_df))
    assert count_rows(merged_df) == count_rows(
        baseline_df.withColumn("row_count", col("row_count") * 2)
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_samples_have_exact_sizes_and_weights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {STAR_VIEW_CTE}
        SELECT drug_name, seriousness, list(DISTINCT safety_report_id)
        FROM star_view GROUP BY ALL"""
    populations = {row[:2]: set(row[2]) for row in run_sql(data_dir, sql)[1]}
    sample = jobs.review_sample(spark, data_dir).collect()
    assert {row[:2] for row in sample} == set(populations)
    for stratum, population in populations.items():
        stratum_rows, size = [row for row in sample if row[:2] == stratum], min(
            25, len(population)
        )
        assert sorted(row.draw for row in stratum_rows) == list(range(1, size + 1))
        assert len({row.safety_report_id for row in stratum_rows} & population) == size
        assert {row[4:] for row in stratum_rows} == {
            (len(population), len(population) / size)
        }


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, sample_dir):
    star = read_star(spark, sample_dir)
    reshuffled = replace(
        star, reactions=star.reactions.union(star.reactions).repartition(5)
    )
    sample = count_rows(stratified_sample(star))
    assert count_rows(stratified_sample(reshuffled)) == sample
    assert count_rows(stratified_sample(star, seed=1)) != sample


def test_sample_is_not_biased_by_report_id_or_reaction_count(spark):
    report_ids = [f"{i:04d}" for i in range(2000)]
    star = Star(
        make_df(spark, "staged_drugs", [(1, "XYREM")]),
        make_df(spark, "staged_reports", [(report_id,) for report_id in report_ids]),
        make_df(
            spark,
            "staged_reactions",
            [(0, report_id, 1) for report_id in report_ids + report_ids[:500] * 9],
        ),
    )
    sampled_ids = count_rows(stratified_sample(star, size=400), "safety_report_id")
    quartile_counts = Counter(int(report_id) // 500 for report_id in sampled_ids)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
