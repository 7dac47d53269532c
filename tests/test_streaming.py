"""Tests that streaming jobs match the batch result after restarts and micro-batch replays."""

import random
from functools import partial
from pathlib import Path

import pytest

from caselake import jobs
from caselake.sources.releases import KeyedTable
from caselake.sources.tables import stream_table
from caselake.streaming.counts import (
    monthly_count_table,
    pair_count_table,
    start_monthly_counts,
)
from caselake.streaming.layers import read_ingested_records, read_quarantined_pages
from caselake.streaming.reports import PairAlertMonitor
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    count_rows,
    make_corpus_df,
    make_corpus_rows,
    page,
    make_raw_rows,
    report,
    write_table,
)
from tests.cross_check import assert_matches_sql, run_sql, same_json, load_reference_sql

INPUT_TABLE_BY_JOB = {
    "stream_ingest_pages": "response_pages",
    "stream_warehouse": "raw_adverse_events",
    "stream_reaction_profile": "raw_adverse_events",
    "stream_monthly_counts": "raw_adverse_events",
    "stream_upsert_reports": "safety_reports",
}


def delete_last_commit(lake):
    """Delete the last checkpoint commit to simulate a crash right after a batch wrote its output."""
    (commits_dir,) = Path(lake.root).glob("progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum_file in [
        *commits_dir.glob(f"{last_batch_id}.*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        checksum_file.unlink()


def run_incrementally(job, table, lake, data_dir):
    rows = generate_edge_case_tables(seed=3)[table]
    random.Random(5).shuffle(rows)
    write_table(data_dir, table, rows[0::3])
    job(lake.spark, str(data_dir), lake.root)
    write_table(data_dir, table, rows[1::3])
    job(lake.spark, str(data_dir), lake.root)
    delete_last_commit(lake)
    write_table(data_dir, table, rows[2::3])
    return rows, job(lake.spark, str(data_dir), lake.root)


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_stream_is_idempotent_across_restarts_and_replay(name, lake, tmp_path):
    job = getattr(jobs, name)
    _, result_df = run_incrementally(job, INPUT_TABLE_BY_JOB[name], lake, tmp_path)
    assert assert_matches_sql(result_df, tmp_path, load_reference_sql(job), same_json)


def test_backlog_is_processed_in_bounded_batches(spark, lake, awkward_dir):
    result_df = jobs.stream_reaction_profile(
        spark, awkward_dir, lake.root, batch_bytes=1
    )
    assert len(pair_count_table(lake).published()) == 3
    assert assert_matches_sql(
        result_df, awkward_dir, load_reference_sql(jobs.stream_reaction_profile)
    )


def test_dedup_emits_each_record_once(lake, tmp_path):
    table = "raw_adverse_events"
    rows, result_df = run_incrementally(
        jobs.stream_dedup_records, table, lake, tmp_path
    )
    sql = (
        f"SELECT DISTINCT record_json, record_json ->> '$.safetyreportid' FROM {table}"
    )
    _, distinct_rows = run_sql(tmp_path, sql)
    assert count_rows(result_df, "record_json", "safety_report_id") == dict.fromkeys(
        distinct_rows, 1
    )
    assert set(count_rows(result_df, "record_json", "loaded_at")) <= set(rows)


def test_each_pair_alerts_once(lake, tmp_path):
    _, result_df = run_incrementally(
        jobs.stream_pair_alerts, "safety_reports", lake, tmp_path
    )
    final_counts = {
        (d, t): n
        for d, t, n in run_sql(tmp_path, load_reference_sql(jobs.stream_pair_alerts))[1]
    }
    assert final_counts and count_rows(
        result_df, "drug_name", "reaction_term"
    ) == dict.fromkeys(final_counts, 1)
    assert all(
        3 <= n <= final_counts[drug, term] for drug, term, n in result_df.collect()
    )


def test_alert_fires_on_third_distinct_serious_report(spark, lake, tmp_path):
    run_job = partial(jobs.stream_pair_alerts, spark, str(tmp_path), lake.root)
    batches = [
        [report("1"), report("2"), report("3", serious="2")],
        [report("2", safetyreportversion=2), report(None)],
        [report("4")],
        [report("5"), report("6"), report("7")],
    ]
    for batch_id, documents in enumerate(batches):
        write_table(
            tmp_path,
            "safety_reports",
            make_corpus_rows(documents, first_id=10 * batch_id),
        )
        assert run_job().count() == (batch_id >= 2)
    assert count_rows(PairAlertMonitor(lake).alerts()) == {("XYREM", "Nausea", 3, 2): 1}


def test_invalid_pages_are_quarantined_once(spark, lake, tmp_path):
    # The third response body is intentionally truncated.
    pages = [
        page(0, status=404),
        page(100, status=503),
        page(200, body='{"res'),
        page(300, [{}]),
    ]
    write_table(tmp_path, "response_pages", pages * 2)
    assert count_rows(
        jobs.stream_ingest_pages(spark, str(tmp_path), lake.root), "page_skip"
    ) == {300: 1}
    assert count_rows(read_quarantined_pages(lake), "page_skip", "fault", "body") == {
        (100, "error_status", None): 1,
        (200, "unreadable_body", '{"res'): 1,
    }
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_page_ingestion_feeds_downstream_query(spark, lake, tmp_path):
    for skip in (0, 100):
        pages = [page(skip, [report(str(skip))]), page(skip, status=500, pull=2)]
        write_table(tmp_path, "response_pages", pages)
        jobs.stream_ingest_pages(spark, str(tmp_path), lake.root)
        start_monthly_counts(
            read_ingested_records(lake, streaming=True), lake
        ).awaitTermination()
    assert count_rows(monthly_count_table(lake).read(), "records") == {2: 1}


def test_running_stream_processes_late_records(spark, lake, tmp_path):
    write_table(tmp_path, "raw_adverse_events", make_raw_rows([report("1")]))
    raw_df = stream_table(spark, str(tmp_path), "raw_adverse_events")
    query = start_monthly_counts(raw_df, lake, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_table(
            tmp_path, "raw_adverse_events", make_raw_rows([report("2", serious="2")])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = monthly_count_table(lake).read()
    assert count_rows(counts_df, "records", "serious_records", "late_records") == {
        (2, 1, 2): 1
    }


def test_batch_is_reprocessed_after_write_failure(spark, lake, tmp_path, monkeypatch):
    def failing_upsert(table, df):
        raise OSError("storage is down")

    write_table(
        tmp_path, "safety_reports", make_corpus_rows([report("1"), report("2")])
    )
    with monkeypatch.context() as outage, pytest.raises(
        Exception, match="storage is down"
    ):
        outage.setattr(KeyedTable, "upsert", failing_upsert)
        jobs.stream_upsert_reports(spark, str(tmp_path), lake.root)
    assert jobs.stream_upsert_reports(spark, str(tmp_path), lake.root).count() == 2


def test_batch_writes_only_updated_pairs(spark, lake):
    monitor = PairAlertMonitor(lake)
    batches = [report("1", terms=map(str, range(1000)))], [report("2", terms=["7"])]
    for batch_id, documents in enumerate(batches):
        monitor.record(monitor.sightings(make_corpus_df(spark, documents)), batch_id)
    [written_row] = spark.read.parquet(
        monitor.table.folder(monitor.table.current())
    ).collect()
    assert (written_row.reaction_term, sorted(written_row.witnesses)) == (
        "7",
        ["1", "2"],
    )
