"""Tests for the warehouse and gold layers: hand-verified output, failure handling and idempotency."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from caselake import jobs
from caselake.operators.constraints import ConstraintViolation
from caselake.plans.analysis.reactions import build_profile_matrix, build_year_matrix
from caselake.plans.analysis.view import compute_distributions
from caselake.plans.layers import gold
from caselake.plans.layers.refresh import finish_refresh
from caselake.plans.layers.warehouse import refresh_warehouse, warehouse_rows
from caselake.plans.quality.flattening import records_without_rows
from caselake.plans.quality.reconciliation import reconcile, compute_warehouse_metrics
from caselake.sources.lake import Lake
from caselake.sources.releases import NotPublished
from tests.builders import (
    count_rows,
    get_file_mtimes,
    page,
    make_raw_df,
    make_raw_rows,
    report,
    write_table,
)
from tests.edge_reports import EDGE_REPORTS, NAME_VARIANTS_REPORT

CONFLICTING_REPORT = {**NAME_VARIANTS_REPORT, "serious": "2"}


def load(lake, documents):
    lake.raw.replace(make_raw_df(lake.spark, documents))
    return refresh_warehouse(lake)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("edge")))
    load(lake, EDGE_REPORTS)
    gold.refresh_gold(lake)
    return lake


def test_warehouse_metrics(built):
    metrics = (
        compute_warehouse_metrics(built.warehouse.read()).orderBy("position").collect()
    )
    assert tuple(metrics[0]) == (
        "ALL",
        0,
        11,
        4,
        4,
        4,
        date(2020, 1, 15),
        date(2021, 3, 1),
    )
    drug_row_counts = [(row.drug_name, row.row_count) for row in metrics[1:]]
    assert drug_row_counts == [("XYREM", 4), ("WAKIX", 3), ("SUNOSI", 2), ("XYWAV", 2)]


def test_dropped_records_are_reported_with_reason(built):
    assert set(
        count_rows(records_without_rows(built.raw.read()), "safety_report_id", "reason")
    ) == {
        ("102", "no_target_drug"),
        ("103", "no_reactions"),
        (None, "no_id"),
        ("105", "no_drugs"),
    }


def test_target_products_are_configurable(built):
    assert count_rows(warehouse_rows(built.raw.read(), ["ASPIRIN"]), "drug_name") == {
        "ASPIRIN": 2
    }


def test_gold_tables(built):
    star = built.gold.star()
    assert sorted(map(tuple, star.drugs.collect())) == [
        (1, "SUNOSI", None, None),
        (2, "WAKIX", None, None),
        (3, "XYREM", "GEN-B", "Maker-2"),
        (4, "XYWAV", None, None),
    ]
    assert sorted(map(tuple, star.reports.collect())) == [
        ("100", date(2020, 1, 15), 2020, "US", "Serious", 34, "Female"),
        ("101", None, None, None, "Unknown", None, "Unknown"),
        ("104", date(2020, 6, 1), 2020, None, "Serious", 61, "Unknown"),
        ("99", date(2021, 3, 1), 2021, "FR", "Non-serious", 45, "Male"),
    ]
    assert sorted(map(tuple, star.reactions.collect())) == [
        (1, "100", 3, "Headache", "Cataplexy"),
        (2, "100", 3, "Headache", "Narcolepsy"),
        (3, "100", 3, "Nausea", "Cataplexy"),
        (4, "100", 3, "Nausea", "Narcolepsy"),
        (5, "101", 1, "Anxiety", None),
        (6, "101", 1, None, None),
        (7, "104", 2, "Headache", None),
        (8, "99", 2, "Insomnia", None),
        (9, "99", 2, "Insomnia", None),
        (10, "99", 4, "Insomnia", None),
        (11, "99", 4, "Insomnia", None),
    ]


def test_reaction_profile(spark, built):
    assert sorted(map(tuple, jobs.reaction_profile(spark, built.root).collect())) == [
        (1, "Insomnia", 0.0, 100.0, 66.7, 0.0),
        (2, "Headache", 50.0, 0.0, 33.3, 0.0),
        (3, "Nausea", 50.0, 0.0, 0.0, 0.0),
        (4, "Anxiety", 0.0, 0.0, 0.0, 50.0),
    ]


def test_profile_is_null_for_product_without_top_terms(built):
    profile_df = build_profile_matrix(
        built.gold.star(), ["WAKIX", "SUNOSI", "NO.SUCH"], k=1, digits=None
    )
    assert count_rows(profile_df) == {(1, "Insomnia", 2 / 3 * 100, None, None): 1}


def test_distributions(built):
    star = built.gold.star()
    shares_df = (
        compute_distributions(star)
        .filter("dimension = 'seriousness'")
        .select("value", "share")
    )
    assert dict(shares_df.collect()) == {
        "Serious": 0.455,
        "Non-serious": 0.364,
        "Unknown": 0.182,
    }
    assert set(count_rows(build_year_matrix(star))) == {
        (2020, 4, 0, 1, 0),
        (2021, 0, 2, 2, 0),
    }


def test_profile_of_validated_star_schema_skips_reports_scan(built):
    validated_df = build_profile_matrix(built.gold.star())
    unvalidated_df = build_profile_matrix(replace(built.gold.star(), checked=False))
    assert count_rows(validated_df) == count_rows(unvalidated_df)
    assert not any("gold_reports" in path for path in validated_df.inputFiles())


def test_clean_build_passes_reconciliation(built):
    assert count_rows(reconcile(built), "passed") == {True: 6}


CORRUPTION_CASES = {
    "repeated fact": (
        "reactions",
        lambda df: df.union(df.filter("reaction_id = 7")),
        "reaction_id 7",
    ),
    "missing report": (
        "reports",
        lambda df: df.filter("safety_report_id != '104'"),
        "report_id 104",
    ),
    "null drug": (
        "reactions",
        lambda df: df.replace(1, None, "drug_id"),
        "drug_id null",
    ),
    "repeated name": (
        "drugs",
        lambda df: df.replace("WAKIX", "XYREM"),
        "drug_name XYREM",
    ),
}


@pytest.mark.parametrize(
    "table, damage, message", CORRUPTION_CASES.values(), ids=CORRUPTION_CASES
)
def test_constraints_are_enforced(built, table, damage, message):
    star = built.gold.star()
    with pytest.raises(ConstraintViolation, match=message):
        replace(star, **{table: damage(getattr(star, table))}).enforce()


def test_invalid_json_fails_build_and_preserves_existing_warehouse(lake):
    rows_before = count_rows(load(lake, EDGE_REPORTS))
    with pytest.raises(Exception, match="not valid JSON"):
        # The last record is intentionally truncated.
        load(lake, [*EDGE_REPORTS, '{"safetyreportid": "1", "pat'])
    assert count_rows(lake.warehouse.read()) == rows_before


def test_conflicts_block_strict_build_and_are_quarantined_otherwise(spark, lake):
    load(lake, EDGE_REPORTS)
    assert gold.refresh_gold_strictly(lake).isEmpty()
    gold_mtimes = get_file_mtimes(lake.gold.root)

    assert load(lake, [*EDGE_REPORTS, CONFLICTING_REPORT]).count() == 15
    assert count_rows(gold.refresh_gold_strictly(lake)) == {
        ("100", 2, 8, "seriousness"): 1
    }
    assert get_file_mtimes(lake.gold.root) == gold_mtimes

    gold.refresh_gold(lake)
    assert count_rows(
        lake.gold.table(gold.CONFLICT_QUARANTINE), "safety_report_id"
    ) == {"100": 8}
    assert sorted(count_rows(spark.table("gold_analysis_view"), "reaction_id")) == list(
        range(1, 8)
    )
    check_results = dict(reconcile(lake).select("check_name", "passed").collect())
    assert check_results["rows_accounted_for"] and not check_results["fact_rows"]


def test_gold_is_not_published_on_constraint_violation(lake, monkeypatch):
    load(lake, EDGE_REPORTS)
    monkeypatch.setattr(
        gold, "number_rows", lambda df, _, name: df.withColumn(name, lit(1))
    )
    with pytest.raises(ConstraintViolation):
        gold.refresh_gold(lake)
    assert not lake.gold.exists()


def test_refresh_resumes_from_first_stale_layer(spark, lake):
    load(lake, EDGE_REPORTS)
    gold.GoldBuild(lake).write_reports()
    with pytest.raises(NotPublished):
        lake.gold.star()

    warehouse_mtimes = get_file_mtimes(lake.warehouse.root)
    assert finish_refresh(Lake(spark, lake.root)) == ["gold"]
    assert get_file_mtimes(lake.warehouse.root) == warehouse_mtimes
    assert finish_refresh(lake) == []

    lake.raw.replace(make_raw_df(spark, [report("1")]))
    assert finish_refresh(lake) == ["warehouse", "gold"]
    assert lake.gold.star().view().count() == 1


def test_full_refresh_is_idempotent_and_stops_on_failure(
    spark, lake, tmp_path, monkeypatch
):
    def snapshot_layers():
        return {
            name: count_rows(df.drop("loaded_at"))
            for name, df in lake.relations().items()
        }

    write_table(tmp_path, "response_pages", [page(0, EDGE_REPORTS)])
    jobs.refresh_all_layers(spark, str(tmp_path), lake.root)
    first_snapshot = snapshot_layers()
    jobs.refresh_all_layers(spark, str(tmp_path), lake.root)
    assert snapshot_layers() == first_snapshot
    layer_counts = dict(lake.table("layer_counts").read().collect())
    assert layer_counts == {
        name: row_counts.total() for name, row_counts in first_snapshot.items()
    }

    monkeypatch.setattr(
        "caselake.plans.layers.warehouse.warehouse_rows",
        lambda raw, products: raw.select(
            raise_error("out of order").cast("int").alias("x")
        ),
    )
    releases_before = lake.warehouse.current(), lake.gold.current()
    with pytest.raises(Exception, match="out of order"):
        jobs.refresh_all_layers(spark, str(tmp_path), lake.root)
    assert (lake.warehouse.current(), lake.gold.current()) == releases_before


def test_validated_load_writes_every_row_to_target_or_quarantine(
    spark, lake, awkward_dir
):
    for _ in range(2):
        outcomes = jobs.load_star_checked(spark, awkward_dir, lake.root).collect()
    lake.loaded_star.star().enforce()
    for table in ("drugs", "reports", "reactions"):
        rejected_counts_df = (
            lake.loaded_star.table(f"quarantine/{table}")
            .groupBy("outcome")
            .sum("row_count")
        )
        stored_counts = dict(
            rejected_counts_df.collect(),
            loaded=lake.loaded_star.table(f"gold_{table}").count(),
        )
        assert stored_counts == {
            outcome: n for name, outcome, n in outcomes if name == f"staged_{table}"
        }


def test_rebuild_for_new_catalog_leaves_no_stale_rows(spark, lake, tmp_path):
    write_table(tmp_path, "raw_adverse_events", make_raw_rows(EDGE_REPORTS))
    write_table(
        tmp_path, "product_catalog", [(1, "Aspirin"), (2, "ASPIRIN"), (3, None)]
    )
    jobs.build_warehouse(spark, str(tmp_path), lake.root)
    jobs.rebuild_warehouse_for_catalog(spark, str(tmp_path), lake.root)
    assert count_rows(lake.warehouse.read(), "drug_name") == {"ASPIRIN": 2}


@pytest.mark.parametrize(
    "name, table",
    [
        ("current_reports", "current_reports"),
        ("report_version_history", "report_version_history"),
        ("report_feature_table", "report_features"),
        ("dropped_records", "quarantine/dropped_records"),
    ],
)
def test_auxiliary_tables_are_written_to_lake(spark, lake, awkward_dir, name, table):
    result_df = getattr(jobs, name)(spark, awkward_dir, lake.root)
    assert lake.table(table).read().count() == result_df.count() > 0


def test_star_schema_is_selected_by_path(spark, lake, awkward_dir):
    jobs.build_gold(spark, awkward_dir, lake.root)
    jobs.load_star_checked(spark, awkward_dir, lake.root)
    stores_by_suffix = {
        "": lake.gold,
        "/gold": lake.gold,
        "/loaded_star": lake.loaded_star,
    }
    for suffix, store in stores_by_suffix.items():
        assert count_rows(
            jobs.star_analysis_view(spark, lake.root + suffix)
        ) == count_rows(store.star().view())
