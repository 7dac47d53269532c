"""Tests for pagination, raw ingestion, archiving and restore, using synthetic API responses."""

import io
import json
import urllib.error
import urllib.parse
import urllib.response

import pytest

from caselake import jobs
from caselake.plans.layers.backups import (
    archive_matching_reports,
    compare_with_archive,
    restore_from_archive,
    restore_from_files,
)
from caselake.plans.layers.ingest import ingest_pages
from caselake.schemas import SAFETY_REPORTS
from caselake.sources import service
from caselake.sources.archive import read_backup_folder
from caselake.sources.pages import compute_fetch_outcomes
from tests.builders import (
    DEFAULT_LOADED_AT,
    count_rows,
    make_corpus_df,
    make_corpus_rows,
    make_df,
    page,
    report,
    write_table,
)


def ids(*report_ids):
    return [{"safetyreportid": report_id} for report_id in report_ids]


def make_pages_df(spark, *pages):
    return make_df(spark, "response_pages", pages)


FULL_PAGE_RESULTS = ids(*range(100))
PAGES_EXCEEDING_CAP = [page(skip, FULL_PAGE_RESULTS) for skip in range(0, 900, 100)]
PAGING_CASES = {
    "stops at the cap": (PAGES_EXCEEDING_CAP, 500, ("cap", 5, 500)),
    "cuts the last page": (PAGES_EXCEEDING_CAP, 250, ("cap", 3, 250)),
    "reads past a short page": (
        [
            page(0, FULL_PAGE_RESULTS),
            page(100, FULL_PAGE_RESULTS[:30]),
            page(200, status=404),
        ],
        500,
        ("not_found", 3, 130),
    ),
    "ends when empty": (
        [page(0, FULL_PAGE_RESULTS), page(100, []), page(200, FULL_PAGE_RESULTS)],
        500,
        ("empty", 2, 100),
    ),
    "ends at a gap": (
        [page(0, FULL_PAGE_RESULTS), page(200, FULL_PAGE_RESULTS)],
        500,
        ("missing_page", 1, 100),
    ),
    "fails on an error": (
        [page(0, FULL_PAGE_RESULTS), page(100, status=429)],
        500,
        ("http_error", 2, 100),
    ),
    "fails on a cut body": ([page(0, body='{"results":[{}')], 500, ("bad_body", 1, 0)),
}


@pytest.mark.parametrize(
    "pages, cap, expected", PAGING_CASES.values(), ids=PAGING_CASES
)
def test_client_and_spark_job_paginate_consistently(spark, pages, cap, expected):
    outcomes_df = compute_fetch_outcomes(
        make_pages_df(spark, *pages, *reversed(pages)), cap=cap
    )
    assert count_rows(outcomes_df, "outcome", "pages_read", "records") == {expected: 1}
    fetched_pages = service.paginate(
        service.RecordedTransport(pages), "XYREM", 100, cap
    )
    assert [skip for skip, _ in fetched_pages] == [
        100 * page_index for page_index in range(expected[1])
    ]


def test_http_transport_builds_query_throttles_and_returns_error_responses(monkeypatch):
    requests, sleep_calls = [], []

    def fake_urlopen(url, timeout):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        requests.append((query, timeout))
        if query["skip"] != "0":
            raise urllib.error.HTTPError(url, 404, "Not Found", {}, io.BytesIO(b"none"))
        return urllib.response.addinfourl(io.BytesIO(b'{"results":[{}]}'), {}, url, 200)

    monkeypatch.setattr(service.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(service.time, "sleep", sleep_calls.append)
    transport = service.HttpTransport("https://service.invalid/events?key=k")
    responses = [
        response[:2] for _, response in service.paginate(transport, "A&B", 100, 500)
    ]

    assert responses == [(200, '{"results":[{}]}'), (404, "none")]
    search = 'patient.drug.medicinalproduct:"A&B"'
    assert requests[1] == (
        {"key": "k", "search": search, "limit": "100", "skip": "100"},
        30.0,
    )
    assert sleep_calls == [0.5, 0.5]


def test_fetched_pages_can_be_ingested(spark, lake):
    fetched_at = DEFAULT_LOADED_AT

    def fake_transport(term, skip, limit):
        results = [{"safetyreportid": f"{term}{n}"} for n in range(len(term))][
            skip : skip + limit
        ]
        return (200 if results else 404), json.dumps({"results": results}), fetched_at

    fetches_df = make_df(
        spark, "pull_id long, search_term string", [(1, "abc"), (1, "defghijkl")] * 2
    )
    lake.pages.replace(
        service.fetch_pages(
            fetches_df, fake_transport, page_size=2, cap=5, connections=2
        )
    )
    records_df = jobs.ingest_reports(spark, lake.root, lake.root, page_size=2, cap=5)
    assert set(count_rows(records_df, "seq", "safety_report_id")) == {
        *((n + 1, f"abc{n}") for n in range(3)),
        *((n + 1, f"defghijkl{n}") for n in range(5)),
    }


def test_failed_pull_is_quarantined_and_loads_no_records(spark, lake):
    pages = [
        page(0, ids("a")),
        page(0, status=500, term="WAKIX"),
        page(0, ids("b"), pull=2),
    ]
    assert count_rows(
        ingest_pages(lake, make_pages_df(spark, *pages)), "safety_report_id"
    ) == {"b": 1}
    assert count_rows(lake.quarantine("failed_pulls").read()) == {
        (1, "WAKIX", "http_error", 1): 1
    }


def test_ingest_overwrites_raw_table_and_only_affected_archive_partitions(
    spark, lake, tmp_path
):
    first_batch_df = make_pages_df(
        spark, page(0, ids("a", "a")), page(0, ids("w"), term="WAKIX")
    )
    for _ in range(2):
        loaded_df = ingest_pages(lake, first_batch_df)
    assert lake.raw.read().columns == ["record_json", "loaded_at"]
    assert lake.raw.read().dropna().count() == 3

    ingest_pages(
        lake,
        make_pages_df(spark, page(0, ids("b")), page(0, status=404, term="SUNOSI")),
    )
    assert count_rows(lake.raw.read(), "record_json") == {'{"safetyreportid":"b"}': 1}
    assert count_rows(lake.archive.records()) == {
        ("XYREM", '{"safetyreportid":"b"}'): 1,
        ("WAKIX", '{"safetyreportid":"w"}'): 1,
    }
    partition_dirs = {
        path.name for path in (tmp_path / "lake" / "archive").glob("search_term=*")
    }
    assert partition_dirs == {"search_term=XYREM", "search_term=WAKIX"}
    assert set(count_rows(compare_with_archive(lake, loaded_df))) == {
        ("XYREM", 2, 1, 3),
        ("WAKIX", 1, 1, 0),
    }

    restore_from_archive(lake)
    assert lake.raw.read().count() == 2


def test_empty_ingest_or_restore_leaves_raw_table_unchanged(spark, lake):
    ingest_pages(lake, make_pages_df(spark, page(0, ids("a"))))
    release_before = lake.raw.current()
    assert ingest_pages(lake, make_pages_df(spark, page(0, status=404))).isEmpty()
    empty_backup_df = make_df(spark, "archive_files", [("x", "[]", DEFAULT_LOADED_AT)])
    assert restore_from_files(lake, empty_backup_df).isEmpty()
    assert lake.raw.current() == release_before


def test_restore_loads_valid_backup_files_and_quarantines_corrupt_ones(
    spark, lake, tmp_path
):
    backup_dir = tmp_path / "backups" / "monday"
    documents = [report("1"), report("2", terms=[])]
    backup_dir.mkdir(parents=True)
    valid_json = json.dumps(documents, indent=2)
    for name, content in {
        "XYREM": valid_json,
        "WAKIX": valid_json[:-20],
        "XYWAV": "\n",
    }.items():
        (backup_dir / f"{name}.json").write_text(content)

    restored_df = restore_from_files(
        lake, read_backup_folder(spark, str(backup_dir.parent))
    )
    assert count_rows(restored_df, "search_term") == {"XYREM": 2}
    assert [
        json.loads(row.record_json) for row in restored_df.orderBy("seq").collect()
    ] == documents
    quarantined_df = lake.quarantine("damaged_backups").read()
    assert count_rows(quarantined_df, "reason") == {"not_a_json_array": 1, "blank": 1}


def test_typed_rows_round_trip_through_archive(spark, lake):
    narrative = {"narrative": 'line one\r\n"two" \\ 😀 '}
    microsecond_report = report(
        None, published_at=DEFAULT_LOADED_AT.replace(microsecond=373649)
    )
    corpus_df = make_corpus_df(
        spark, [report("1", ["XYREM", None], patient=narrative), microsecond_report]
    )
    archive_matching_reports(lake, corpus_df, ["xyrem"])
    archive_matching_reports(lake, corpus_df, ["WAKIX"])
    restored_df = lake.archive.rows(SAFETY_REPORTS).drop("search_term")
    assert (
        restored_df.orderBy("record_id").collect()
        == corpus_df.orderBy("record_id").collect()
    )


def test_corpus_ingest_respects_search_terms_and_cap(spark, lake, tmp_path):
    documents = [
        report(str(n), ["other (xyrem)", "WAKIX" if n == 3 else "x"]) for n in range(5)
    ]
    write_table(tmp_path, "safety_reports", make_corpus_rows(documents))
    loaded_df = jobs.ingest_from_corpus(
        spark, str(tmp_path), lake.root, ["XYREM", "wakix"], cap=2
    )
    assert set(count_rows(loaded_df, "search_term", "seq", "safety_report_id")) == {
        ("XYREM", 1, "0"),
        ("XYREM", 2, "1"),
        ("WAKIX", 1, "3"),
    }
    jobs.ingest_from_corpus(spark, str(tmp_path), lake.root, ["NOTHING"])
    assert lake.raw.read().count() == 3


def test_json_parsing_rejects_trailing_content_but_accepts_irregular_elements(
    spark, tmp_path
):
    # These JSON payloads are intentionally irregular or malformed.
    irregular_json = '[{"safetyreportid": "0", "safetyreportid": "1", "n": 1e400}, 5]'
    pages = [
        page(0, body=f'{{"results": {irregular_json}}}'),
        page(0, ids("1", "2"), term="WAKIX"),
        page(0, ids("3"), term="XYWAV"),
        page(0, body='{"results": [{"safetyreportid": "3"}]}, "meta": {}', pull=2),
    ]
    backups = [
        ("a.json", irregular_json, DEFAULT_LOADED_AT),
        ("b.json", '[{"safetyreportid": "3"}], "x": 1', DEFAULT_LOADED_AT),
    ]
    write_table(tmp_path, "response_pages", pages)
    write_table(tmp_path, "archive_files", backups)
    data_dir = str(tmp_path)

    expected = {
        ("1", '{"safetyreportid":"0","safetyreportid":"1","n":1e400}'): 1,
        (None, "5"): 1,
    }
    ingested_df = jobs.ingest_reports(spark, data_dir).filter("search_term = 'XYREM'")
    for df in (ingested_df, jobs.replay_archive(spark, data_dir)):
        assert count_rows(df, "safety_report_id", "record_json") == expected
    failed_df = jobs.fetch_outcomes(spark, data_dir).filter("pull_failed")
    assert count_rows(failed_df, "pull_id", "outcome") == {(2, "bad_body"): 1}
    assert count_rows(jobs.search_term_overlap(spark, data_dir)) == {
        ("WAKIX", "XYREM", 2, 1, 1, 0.5): 1,
        ("WAKIX", "XYWAV", 2, 1, 0, 0.0): 1,
        ("XYREM", "XYWAV", 1, 1, 0, 0.0): 1,
    }
