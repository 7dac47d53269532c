"""Tests that every job with reference SQL matches it on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caselake import jobs
from tests.builders import cluster_like_session
from tests.cross_check import (
    assert_matches_sql,
    same_json,
    same_json_but_for_nulls,
    load_reference_sql,
)

JSON_NORMALIZERS = {
    "ingest_reports": same_json,
    "replay_archive": same_json,
    "stream_ingest_pages": same_json,
    "ingest_from_corpus": same_json_but_for_nulls,
}


def check(name, session, data_dir):
    job = getattr(jobs, name)
    return assert_matches_sql(
        job(session, data_dir),
        data_dir,
        load_reference_sql(job),
        JSON_NORMALIZERS.get(name, str),
    )


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Submit all selected jobs' checks to a thread pool, since one small job leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: (
                pool.submit(check, name, spark.newSession(), sample_dir),
                pool.submit(check, name, cluster_like_session(spark), awkward_dir),
                pool.submit(check, name, spark.newSession(), empty_dir),
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in jobs.__all__ if load_reference_sql(getattr(jobs, name))]
)
def test_job_matches_reference_sql(name, checks):
    sample_rows, edge_case_rows, _ = (future.result() for future in checks[name])
    assert sample_rows and edge_case_rows
