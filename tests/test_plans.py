"""Tests for the physical plan properties that the jobs rely on at scale."""

import math

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    rand,
    spark_partition_id,
    when,
)

from caselake import jobs
from caselake.operators.joins import fits_broadcast, lookup_join, skew_join
from caselake.operators.ranking import top_k_per_group
from caselake.plans.layers.warehouse import warehouse_rows
from caselake.plans.quality.flattening import (
    drug_entries,
    fanout_by_load,
    records_without_rows,
)
from caselake.plans.signals.disproportionality import get_eligible_cases
from caselake.sources.corpus import read_cases, read_corpus
from caselake.sources.documents import read_raw
from caselake.sources.lake import read_star
from caselake.star import Star
from caselake.workspace import materialize
from tests.builders import count_rows, make_corpus_rows, make_df, report, write_table


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


def test_warehouse_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(warehouse_rows(read_raw(spark, sample_dir)))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "transform", [warehouse_rows, drug_entries, records_without_rows, fanout_by_load]
)
def test_regular_records_are_parsed_once(spark, sample_dir, transform):
    # The other from_json calls parse marked-up text, which is only produced for irregular records.
    plan = get_physical_plan(transform(read_raw(spark, sample_dir)))
    assert (
        plan.count("from_json(StructField(members,MapType(StringType,StructType") == 1
    )


def test_loaded_at_filter_is_pushed_down(verbose_spark, sample_dir):
    warehouse_df = warehouse_rows(read_raw(verbose_spark, sample_dir))
    recent_df = warehouse_df.filter("loaded_at >= TIMESTAMP_NTZ '2026-01-01'")
    assert (
        "GreaterThanOrEqual(loaded_at"
        in get_physical_plan(recent_df).split("PushedFilters")[1]
    )


def test_statistics_jobs_read_current_reports_from_lake(
    verbose_spark, awkward_dir, lake
):
    jobs.current_reports(verbose_spark, awkward_dir, lake.root)
    plan = get_physical_plan(get_eligible_cases(read_cases(verbose_spark, lake.root)))
    assert "Exchange" not in plan and "narrative" not in plan.split("ReadSchema")[1]
    for job in (
        jobs.disproportionality_signals,
        jobs.drug_role_shares,
        jobs.reaction_outcomes,
    ):
        expected = count_rows(job(verbose_spark, awkward_dir))
        assert expected and count_rows(job(verbose_spark, lake.root)) == expected


def test_read_cases_prefers_corpus_over_stored_current_reports(spark, tmp_path):
    write_table(tmp_path, "safety_reports", make_corpus_rows([report("1")]))
    jobs.current_reports(spark, str(tmp_path), str(tmp_path))
    write_table(tmp_path, "safety_reports", make_corpus_rows([report("2")], first_id=2))
    assert count_rows(read_cases(spark, str(tmp_path)), "safetyreportid") == {
        "1": 1,
        "2": 1,
    }


def test_corpus_scans_prune_unused_nested_fields(verbose_spark, sample_dir):
    for df in (
        get_eligible_cases(read_corpus(verbose_spark, sample_dir)),
        jobs.search_reports(verbose_spark, sample_dir),
        jobs.therapy_to_report_days(verbose_spark, sample_dir),
        jobs.drug_role_shares(verbose_spark, sample_dir),
    ):
        read_schema = get_physical_plan(df).split("ReadSchema")[1]
        assert "narrative" not in read_schema and "openfda" not in read_schema


@pytest.mark.parametrize(
    "name", ["reaction_profile", "report_level_profile", "demographic_cube"]
)
def test_analysis_scans_each_table_once(spark, sample_dir, name):
    assert (
        get_physical_plan(getattr(jobs, name)(spark, sample_dir)).count("FileScan") == 3
    )


def test_product_filter_is_pushed_down_to_drugs_scan(verbose_spark, sample_dir):
    plan = get_physical_plan(
        jobs.top_reactions_for_drug(verbose_spark, sample_dir, product="WAKIX")
    )
    assert "EqualTo(drug_name,WAKIX)" in plan


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("group", col("id") % 2)
    plan = get_physical_plan(top_k_per_group(df, ["group"], ["id"], 3, "rank"))
    assert "Partial" in plan.rsplit("Exchange", 1)[1]


def test_skew_join_splits_hot_key_between_aggregations(spark):
    session = spark.newSession()
    for conf_key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{conf_key}", value)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    facts_df = session.range(0, 60_000, numPartitions=8).select(
        skewed_key.alias("key"), rand(1).alias("x")
    )
    joined_df = (
        skew_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum()
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_is_broadcast_only_below_threshold(spark, sample_dir):
    session = spark.newSession()
    assert "SortMergeJoin" not in get_physical_plan(
        jobs.star_analysis_view(session, sample_dir)
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    assert (
        get_physical_plan(jobs.star_analysis_view(session, sample_dir)).count(
            "SortMergeJoin"
        )
        == 1
    )


def test_lookup_join_spreads_identical_facts_across_partitions(scattered_spark):
    facts_df = scattered_spark.range(0, 64_000, numPartitions=64).select(
        lit(5).alias("key")
    )
    lookup_df = scattered_spark.range(100).select(col("id").cast("int").alias("key"))
    partition_counts = count_rows(
        lookup_join(facts_df, lookup_df, ["key"]), spark_partition_id()
    )
    assert (
        partition_counts.total() == 64_000 and max(partition_counts.values()) <= 16_000
    )


def test_many_to_many_join_key_does_not_cause_row_explosion(spark):
    def replicate_row(table, row):
        million_copies = explode(array_repeat(lit(0), 10**6))
        return make_df(spark, table, [row]).withColumn("n", million_copies)

    star = Star(
        make_df(spark, "staged_drugs", [(1, "XYREM")]),
        replicate_row("staged_reports", ("hot",)),
        replicate_row("staged_reactions", (1, "hot", 1, "Nausea")),
    )
    assert count_rows(star.tally("reaction_term")) == {("hot", "Nausea", 10**12): 1}


def test_small_stored_report_table_avoids_fact_shuffle(spark, tmp_path):
    write_table(tmp_path, "staged_drugs", [(1, "XYREM")])
    write_table(tmp_path, "staged_reports", [("hot",)] * 1000)
    write_table(tmp_path, "staged_reactions", [(1, "hot", 1, "Nausea")] * 1000)
    counts_df = read_star(spark, str(tmp_path)).tally("reaction_term")
    assert count_rows(counts_df) == {("hot", "Nausea", 1000): 1000}
    shuffles = [
        line
        for line in get_physical_plan(counts_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert not any("reaction_term" in line for line in shuffles)


def test_large_highly_compressible_table_is_not_broadcast(spark):
    duplicates_df = materialize(spark.range(3_000_000).select(lit("same").alias("key")))
    assert not fits_broadcast(duplicates_df)
    assert fits_broadcast(duplicates_df.groupBy("key").count())


def test_json_schema_drift_runs_in_jvm(spark, sample_dir):
    plan = get_physical_plan(jobs.json_schema_drift(spark, sample_dir))
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1


def test_search_term_overlap_avoids_single_partition(spark, sample_dir):
    plan = get_physical_plan(jobs.search_term_overlap(spark, sample_dir))
    assert (
        "SinglePartition" not in plan
        and "collect_" not in plan
        and "Cartesian" not in plan
    )
