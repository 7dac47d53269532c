"""Parse landed response pages and apply the pagination rules to whole tables of them.

A *pull* is one ingestion run, a *fetch* is one search term of a pull, and a *page* is the response
at one offset of a fetch. Pages may be out of order, duplicated or missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from caselake.domain import PAGE_SIZE, MAX_RECORDS
from caselake.functions.expressions import length, let_bind
from caselake.functions.json_text import decode, split_json_array
from caselake.operators.joins import flag_matches
from caselake.schemas import INT, TEXT, record
from caselake.workspace import materialize

FETCH_KEY = ["pull_id", "search_term"]
PAGE_KEY = [*FETCH_KEY, "page_skip"]
FAILURE_OUTCOMES = ("http_error", "bad_body")

_RESULTS_SCHEMA = ArrayType(record(safetyreportid=TEXT))


def parse_envelope() -> Column:
    """Parse the result ids from a page's ``body``; return null if it is not a valid JSON object."""
    return decode(col("body"), record(results=_RESULTS_SCHEMA))


def extract_page_records(results: Column) -> Column:
    """Extract a page's report ids and raw JSON, given ``results`` from :func:`parse_envelope`."""
    return arrays_zip(
        results["safetyreportid"].alias("safety_report_id"),
        split_json_array(col("body"), results, "results").alias("record_json"),
    )


def compute_fetch_outcomes(
    pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = MAX_RECORDS
) -> DataFrame:
    """Replay pagination for each fetch from offset 0 to determine where and why it stopped.

    Returns one row per fetch with ``outcome``, ``pages_read``, ``records``, ``pull_failed`` and
    ``reached``. For each page read, ``reached`` has the number of preceding records (``held``) and
    the page's report ids (``results``). Response bodies are parsed map-side and never shuffled.
    """
    if page_size < 1 or cap < 1:
        raise ValueError("page_size and cap must be positive")
    offset = col("page_skip")
    # Every non-terminal page adds at least one record, so at most `cap` pages are reachable. This
    # bounds the collect_set below, regardless of how many pages or duplicates a fetch has.
    is_reachable = (offset % page_size == 0) & offset.between(0, (cap - 1) * page_size)
    page_results_df = (
        pages.select(
            *FETCH_KEY, when(is_reachable, _classify_page(page_size)).alias("verdict")
        )
        .groupBy(FETCH_KEY)
        .agg(sort_array(collect_set("verdict")).alias("verdicts"))
    )
    final_state_df = page_results_df.select(
        *FETCH_KEY, _fold_page_results(col("verdicts"), cap).alias("end")
    )
    fetches = materialize(
        final_state_df.select(
            *FETCH_KEY,
            coalesce("end.outcome", lit("missing_page")).alias("outcome"),
            length("end.reached").alias("pages_read"),
            "end.records",
            "end.reached",
        ),
        "fetches",
    )
    failed_pulls = (
        fetches.filter(col("outcome").isin(*FAILURE_OUTCOMES))
        .select("pull_id")
        .distinct()
    )
    return flag_matches(fetches, failed_pulls, ["pull_id"], "pull_failed")


def extract_fetched_records(
    pages: DataFrame, fetches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Extract the records of pulls that did not fail, numbered by ``seq`` within each fetch."""
    reached_pages_df = (
        fetches.filter(~col("pull_failed"))
        .select(*FETCH_KEY, "records", posexplode("reached").alias("number", "page"))
        .select(*FETCH_KEY, "records", "number", "page.*")
        .filter(col("held") < col("records"))
        .withColumn("page_skip", col("number") * page_size)
    )
    # Deduplication and the join use the same key, so the response bodies are shuffled only once.
    deduped_pages_df = pages.filter(col("http_status") < 400).dropDuplicates(PAGE_KEY)
    exploded_df = deduped_pages_df.join(reached_pages_df, PAGE_KEY).select(
        *FETCH_KEY, "records", "held", posexplode(extract_page_records(col("results")))
    )
    numbered_df = exploded_df.withColumn("seq", col("held") + col("pos") + 1)
    return numbered_df.filter(col("seq") <= col("records")).select(
        *FETCH_KEY, "seq", "col.*"
    )


def _classify_page(page_size: int) -> Column:
    """Return a struct of the page number, its result ids and the outcome if it ends the fetch."""
    status = col("http_status")

    def classify(envelope: Column) -> Column:
        results = envelope["results"]
        outcome = (
            when(status == 404, "not_found")
            .when(status >= 400, "http_error")
            .when(envelope.isNull(), "bad_body")
            .when(length(results) == 0, "empty")
        )
        page_number = (col("page_skip") / page_size).cast("int")
        return struct(
            page_number.alias("number"),
            results.alias("results"),
            outcome.alias("ending"),
        )

    return let_bind(when(status < 400, parse_envelope()), classify)


def _fold_page_results(page_results: Column, cap: int) -> Column:
    """Fold a fetch's sorted page results. The outcome stays null if the next page is missing."""

    def build_state(
        outcome: Column, record_count: Column, reached_pages: Column
    ) -> Column:
        return struct(
            outcome.alias("outcome"),
            record_count.alias("records"),
            reached_pages.alias("reached"),
        )

    def merge_page(acc: Column, page: Column) -> Column:
        is_next = acc["outcome"].isNull() & (page["number"] == length(acc["reached"]))
        record_count = acc["records"] + length(page["results"])
        page_entry = struct(
            acc["records"].alias("held"), page["results"].alias("results")
        )
        next_state = build_state(
            coalesce(page["ending"], when(record_count >= cap, "cap")),
            least(record_count, lit(cap)),
            array_append(acc["reached"], page_entry),
        )
        return when(is_next, next_state).otherwise(acc)

    no_pages = array().cast(ArrayType(record(held=INT, results=_RESULTS_SCHEMA)))
    return aggregate(
        page_results,
        build_state(lit(None).cast("string"), lit(0), no_pages),
        merge_page,
    )
