"""Raw layer ingestion from the search service, landed pages, backups or the corpus."""

import logging
import time
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from caselake.domain import PAGE_SIZE, MAX_RECORDS, TARGET_PRODUCTS
from caselake.functions.expressions import length, timestamp_ntz_literal
from caselake.functions.report import PRODUCT_PATH
from caselake.operators.joins import skew_join
from caselake.operators.ranking import top_k_per_group
from caselake.schemas import REPORT_DOCUMENT
from caselake.sources.corpus import read_corpus, search
from caselake.sources.lake import Lake
from caselake.sources.pages import (
    FAILURE_OUTCOMES,
    FETCH_KEY,
    extract_fetched_records,
    compute_fetch_outcomes,
)
from caselake.sources.service import HttpTransport, Transport, fetch_pages, replay_pages
from caselake.sources.tables import read_catalog_brands, read_table
from caselake.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

FAILED_PULLS = "failed_pulls"


def load_raw(lake: Lake, records: DataFrame, archive: bool = False) -> DataFrame:
    """Overwrite the raw layer with ``records`` plus a load timestamp, and return the records.

    Columns other than ``record_json`` are stored as provenance. With ``archive``, the records are
    also backed up by ``search_term``. Empty input leaves an existing layer unchanged.
    """
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    release, staged = lake.raw.stage(
        records.withColumn("loaded_at", timestamp_ntz_literal(now.isoformat()))
    )
    if lake.raw.exists() and staged.isEmpty():
        log.warning("no records to load; the raw layer stays as it is")
    else:
        if archive:
            lake.archive.save_records(staged)
        lake.raw.publish(release)
    return staged.drop("loaded_at")


def land_new_pull(
    lake: Lake,
    transport: Transport,
    terms: Sequence[str],
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
    connections: int = 4,
) -> DataFrame:
    """Fetch ``terms`` as one pull with a timestamp-based id and overwrite the lake's pages."""
    terms_df = lake.spark.createDataFrame(
        [(term,) for term in terms], "search_term string"
    )
    fetches = terms_df.withColumn("pull_id", lit(time.time_ns() // 1000))
    return lake.pages.replace(
        fetch_pages(fetches, transport, page_size, cap, connections)
    )


def ingest_pages(
    lake: Lake, pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = MAX_RECORDS
) -> DataFrame:
    """Archive and load the records of successful pulls in ``pages``; quarantine failed fetches."""
    fetches = compute_fetch_outcomes(pages, page_size, cap)

    def quarantine_failed_fetches() -> None:
        quarantine = lake.quarantine(FAILED_PULLS)
        failed_fetches = fetches.filter(col("outcome").isin(*FAILURE_OUTCOMES))
        failure_count = quarantine.replace(
            failed_fetches.select(*FETCH_KEY, "outcome", "pages_read")
        ).count()
        if failure_count:
            log.warning(
                "%d fetches failed their pulls; see %s", failure_count, quarantine.root
            )

    records = extract_fetched_records(pages, fetches, page_size)
    loaded_records, _ = run_concurrently(
        lake.spark,
        lambda: load_raw(lake, records, archive=True),
        quarantine_failed_fetches,
    )
    return loaded_records


def fetch_from_service(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    url: str | None = None,
    terms: Sequence[str] = TARGET_PRODUCTS,
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
    connections: int = 4,
) -> DataFrame:
    """Paginate through the search service on the executors and land the responses in the lake.

    With ``url``, run one new pull of ``terms``, with a 30-second timeout and half a second
    between requests on each connection. Without it, replay every fetch recorded in
    ``response_pages`` instead of calling the service. Returns the landed pages.
    """
    lake = Lake(spark, lake_dir)
    if url:
        return land_new_pull(
            lake, HttpTransport(url), terms, page_size, cap, connections
        )
    recorded_pages = read_table(spark, data_dir, "response_pages")
    return lake.pages.replace(replay_pages(recorded_pages, page_size, cap))


def fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
) -> DataFrame:
    """Return the page count, record count and outcome of each recorded fetch.

    The outcome is ``missing_page``, ``not_found``, ``http_error``, ``bad_body``, ``empty`` or
    ``cap``. An HTTP error or a malformed response body fails the whole pull.
    """
    fetches = compute_fetch_outcomes(
        read_table(spark, data_dir, "response_pages"), page_size, cap
    )
    return fetches.select(*FETCH_KEY, "outcome", "pages_read", "records", "pull_failed")


def ingest_reports(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
) -> DataFrame:
    """Extract reports from the landed pages, archive them and overwrite the raw layer.

    Each fetch contributes its first ``cap`` records, and failed pulls are skipped. Reports are
    not deduplicated across pages, terms or pulls.
    """
    pages = read_table(spark, data_dir, "response_pages")
    return ingest_pages(Lake(spark, lake_dir), pages, page_size, cap)


def search_reports(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Find corpus rows with a drug entry whose product contains a search term as a whole word."""
    corpus = read_corpus(spark, data_dir, "record_id", "safetyreportid", PRODUCT_PATH)
    return search(corpus, terms).select(
        "search_term",
        "record_id",
        col("safetyreportid").alias("safety_report_id"),
        "matching_entries",
        length("patient.drug").alias("drug_entries"),
    )


def ingest_from_corpus(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    terms: Sequence[str] | None = None,
    cap: int = MAX_RECORDS,
) -> DataFrame:
    """Load the first ``cap`` corpus matches for each term into the raw layer as JSON.

    The terms default to all catalogue brands. Matches are ranked using ids alone, and only the
    top matches are joined back to their documents.
    """
    corpus = read_corpus(spark, data_dir)
    search_terms = read_catalog_brands(spark, data_dir) if terms is None else terms
    matches = search(corpus, search_terms).select("search_term", "record_id")
    top_matches = top_k_per_group(matches, ["search_term"], ["record_id"], cap, "seq")
    records = skew_join(
        corpus, materialize(top_matches, "matches"), ["record_id"]
    ).select(
        "search_term",
        "seq",
        "record_id",
        col("safetyreportid").alias("safety_report_id"),
        to_json(struct(*REPORT_DOCUMENT.names)).alias("record_json"),
    )
    return load_raw(Lake(spark, lake_dir), records)
