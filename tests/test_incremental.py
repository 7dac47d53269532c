"""Tests that incremental tables stay correct when batches are split, reordered or replayed."""

from datetime import datetime

from caselake.plans.layers.incremental import (
    DrugDimension,
    MergedWarehouse,
    YearlyWarehouse,
)
from tests.builders import (
    count_rows,
    make_corpus_df,
    get_file_mtimes,
    make_raw_df,
    report,
)

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def test_merging_newer_load_inserts_updates_and_deletes(spark, lake):
    warehouse = MergedWarehouse(lake)
    old_df = make_raw_df(
        spark, [report("kept"), report("changed"), report("emptied")], MONDAY
    )
    changes = [
        report("changed", terms=["Rash"]),
        report("emptied", ["OTHER"]),
        report("new"),
    ]
    new_df = make_raw_df(spark, changes * 2, TUESDAY)
    expected = {("kept", "Nausea"): 1, ("changed", "Rash"): 1, ("new", "Nausea"): 1}

    warehouse.merge(old_df)
    for batch in (new_df, new_df, old_df):
        warehouse.merge(batch)
        assert (
            count_rows(warehouse.read(), "safety_report_id", "reaction_term")
            == expected
        )


def test_merge_deduplicates_overlapping_batches_of_same_load(spark, lake):
    warehouse = MergedWarehouse(lake)
    a, b, c = (report("1", terms=[term, term]) for term in "abc")
    warehouse.merge(make_raw_df(spark, [a, b], MONDAY))
    warehouse.merge(make_raw_df(spark, [b, c], MONDAY))
    assert count_rows(warehouse.read(), "reaction_term") == {"a": 2, "b": 2, "c": 2}


def test_drug_ids_are_stable_across_merges(spark, lake):
    def make_drug(name, generic_name=None):
        return {"medicinalproduct": name, "openfda": {"generic_name": [generic_name]}}

    dimension = DrugDimension(lake)
    first_batch = make_corpus_df(
        spark, [report("1", [make_drug("M", "b"), make_drug("Z", "z")])]
    )
    second_batch = make_corpus_df(
        spark,
        [report("2", [make_drug("A"), make_drug("m.", "c"), make_drug("Z", "a")])],
    )
    for batch_id, batch in (
        (1, first_batch),
        (2, second_batch),
        (2, second_batch),
        (1, first_batch),
    ):
        dimension.merge(batch, batch_id)
    assert sorted(map(tuple, dimension.read().collect())) == [
        ("A", 3, 2, None, None),
        ("M", 1, 1, "c", None),
        ("Z", 2, 1, "z", None),
    ]


def test_backfill_writes_only_affected_year_partitions(spark, lake, tmp_path):
    warehouse = YearlyWarehouse(lake)
    reports = [
        report(day, receivedate=day) for day in ("20100101", "20200101", "unreadable")
    ]
    warehouse.add_loads(make_raw_df(spark, reports, MONDAY))
    unaffected_partition = tmp_path / "lake" / "warehouse_by_year" / "receive_year=2020"
    mtimes_before = get_file_mtimes(unaffected_partition)

    for _ in range(2):
        warehouse.add_loads(make_raw_df(spark, [reports[0], reports[2]], TUESDAY))
        assert count_rows(warehouse.read(), "receive_year") == {
            2010: 2,
            2020: 1,
            None: 2,
        }
    assert mtimes_before and get_file_mtimes(unaffected_partition) == mtimes_before


def test_add_loads_is_idempotent_for_split_and_replayed_load(spark, lake):
    warehouse = YearlyWarehouse(lake)
    a, b, c = map(report, "abc")
    for batch in ([a, a, b], [c], [a, a, b, c], []):
        warehouse.add_loads(make_raw_df(spark, batch, MONDAY))
    assert count_rows(warehouse.read(), "safety_report_id") == {"a": 2, "b": 1, "c": 1}
