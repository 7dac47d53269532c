"""Tests for release publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from caselake.schemas import INT, TEXT, record
from caselake.sources import releases
from caselake.sources.releases import (
    KeyedTable,
    NotPublished,
    PartitionedTable,
    StoredTable,
)
from caselake.workspace import materialize, get_shared_dir
from tests.builders import count_rows, get_file_mtimes, make_df

SCHEMA = record(key=TEXT, value=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key string, value int", pairs)


def test_drafts_are_hidden_and_old_releases_stay_readable(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.stage(rows(("abandoned", 0)))
    with pytest.raises(NotPublished):
        table.read()

    first_release_df = table.replace(rows(("a", 1)), source="x")
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(first_release_df.union(first_release_df))
    assert count_rows(table.read()) == {("a", 1): 2}
    assert count_rows(first_release_df) == {("a", 1): 1}
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [Path(release_dir).is_dir() for release_dir in table.superseded()] == [True]
    assert count_rows(spark.read.parquet(*table.unpublished())) == {("abandoned", 0): 1}


def test_partitions_are_overwritten_independently(spark, tmp_path, rows, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), "key", replacing=True)
    special_char_key = "a/b=c%20 {x}*[é]"
    table.write(rows(("007", 1), (special_char_key, 1), (special_char_key, 2)))
    table.write(rows((special_char_key, 3)))
    table.write(rows())
    with monkeypatch.context() as crash_before_publishing:
        crash_before_publishing.setattr(table, "publish", lambda release: None)
        table.write(rows(("007", 9)))
    assert count_rows(table.read(SCHEMA)) == {("007", 1): 1, (special_char_key, 3): 1}
    assert len(table.superseded()) == len(table.unpublished()) == 1


def test_upserts_replace_all_rows_for_key_and_survive_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    assert table.read().isEmpty()
    table.upsert(rows(("a", 1), ("a", 2), ("b", 1)))
    table.upsert(rows(("a", 3), ("c", 1), ("c", 1)))
    assert count_rows(table.read()) == {("a", 3): 1, ("b", 1): 1, ("c", 1): 2}
    assert not table.superseded()

    table.upsert(rows(("c", 2)))
    assert len(table.superseded()) == 3
    table.upsert(rows(("b", 5)))
    assert count_rows(table.read()) == {("a", 3): 1, ("b", 5): 1, ("c", 2): 1}


def test_small_upserts_do_not_rewrite_base_release(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    table.upsert(rows(*((str(i), i) for i in range(20_000))))
    base_release_dir = table.folder(table.current())
    for value in (-1, -2, -3):
        table.upsert(rows(("7", value), (f"new{value}", value)))
    assert len(table.superseded()) == 4 and base_release_dir not in table.superseded()
    assert table.read().count() == 20_003
    assert count_rows(table.read().filter("key = '7'")) == {("7", -3): 1}


def test_scratch_tables_are_written_to_shared_dir(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_dir(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn"))


def test_markers_are_sharded_into_bounded_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "_MARKERS_PER_FOLDER", 3)
    store = releases.ReleaseStore(spark, str(tmp_path))
    release_names = []
    for i in range(8):
        release_names.append(store.draft())
        store.publish(release_names[-1], number=i)
    (tmp_path / "_published" / "later" / "000003").mkdir()
    assert (store.published(), store.notes()) == (release_names, {"number": 7})
    assert len({marker.parent for marker in tmp_path.rglob("*.json")}) == 3
