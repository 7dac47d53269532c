"""Parallel data source for the paginated search API.

Fetches are distributed across executors. Pages within a fetch are requested sequentially, because
each response determines whether there is a next page. Responses, including errors, are returned
unmodified in the ``response_pages`` schema; validation is left to ingestion. Every action on the
result calls the API again, so write it to storage once.
"""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from caselake.domain import PAGE_SIZE, MAX_RECORDS, REQUEST_DELAY, REQUEST_TIMEOUT
from caselake.functions.report import PRODUCT_PATH
from caselake.schemas import RESPONSE_PAGES
from caselake.sources.pages import FETCH_KEY, PAGE_KEY

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A response is (HTTP status, body, fetch timestamp). A transport takes a search term, an offset
# and a page size, and returns a response, or None if none is available.
Response = tuple[int, str | None, datetime]
Transport = Callable[[str, int, int], Response | None]

_PAGES_PER_BATCH = 128


@dataclass(frozen=True)
class HttpTransport:
    """Calls the API at ``url``, sleeping after each request to limit the request rate.

    Network errors propagate so that Spark retries the task.
    """

    url: str
    timeout: float = REQUEST_TIMEOUT
    pause: float = REQUEST_DELAY

    def __call__(self, term: str, skip: int, limit: int) -> Response:
        params = {"search": f'{PRODUCT_PATH}:"{term}"', "limit": limit, "skip": skip}
        request_url = (
            self.url
            + ("&" if "?" in self.url else "?")
            + urllib.parse.urlencode(params)
        )
        try:
            response = urllib.request.urlopen(request_url, timeout=self.timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        time.sleep(self.pause)
        return response.status, body, fetched_at


class RecordedTransport:
    """Lazily replays the recorded pages of one fetch. Pages must be sorted by offset."""

    def __init__(self, pages: Iterable[dict]):
        self._pages = iter(pages)

    def __call__(self, term: str, skip: int, limit: int) -> Response | None:
        page = next((page for page in self._pages if page["page_skip"] >= skip), None)
        if page is None or page["page_skip"] != skip:
            return None
        return page["http_status"], page["body"], page["fetched_at"]


def fetch_pages(
    fetches_df: DataFrame,
    transport: Transport,
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
    connections: int = 4,
) -> DataFrame:
    """Fetch the pages for each distinct ``pull_id`` and ``search_term`` in ``fetches_df``.

    At most ``connections`` tasks call the API, bounding the request rate on any cluster size.
    """
    partitioned_df = fetches_df.select(FETCH_KEY).distinct().repartition(connections)
    return _download_pages(partitioned_df, lambda rows: transport, page_size, cap)


def replay_pages(
    recorded_df: DataFrame, page_size: int = PAGE_SIZE, cap: int = MAX_RECORDS
) -> DataFrame:
    """Run the pagination logic against recorded pages, without network calls or delays."""
    reachable_df = recorded_df.where(col("page_skip") < cap * page_size).dropDuplicates(
        PAGE_KEY
    )
    partitioned_df = reachable_df.repartition(*FETCH_KEY).sortWithinPartitions(PAGE_KEY)
    return _download_pages(partitioned_df, RecordedTransport, page_size, cap)


def paginate(
    transport: Transport, term: str, page_size: int, cap: int
) -> Iterator[tuple[int, Response]]:
    """Yield ``(offset, response)`` pairs until a page has no records or ``cap`` is reached."""
    remaining = cap
    for skip in count(step=page_size):
        response = transport(term, skip, page_size)
        if response is None:
            return
        yield skip, response
        record_count = _count_response_records(response)
        if not 0 < record_count < remaining:
            return
        remaining -= record_count


def _count_response_records(response: Response) -> int:
    status, body, _ = response
    try:
        results = json.loads(body)["results"] if status < 400 else None
    except (TypeError, KeyError, ValueError):
        return 0
    return len(results) if isinstance(results, list) else 0


def _download_pages(
    partitioned_df: DataFrame,
    transport_factory: Callable[[Iterator[dict]], Transport],
    page_size: int,
    cap: int,
) -> DataFrame:
    """Paginate each partition's fetches, calling ``transport_factory`` with each fetch's rows."""
    arrow_schema = to_arrow_schema(RESPONSE_PAGES)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pages = (
            (pull_id, term, skip, *response)
            for (pull_id, term), fetch_rows in groupby(rows, itemgetter(*FETCH_KEY))
            for skip, response in paginate(
                transport_factory(fetch_rows), term, page_size, cap
            )
        )
        for page_batch in batched(pages, _PAGES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*page_batch)], schema=arrow_schema
            )

    return partitioned_df.mapInArrow(fetch_partition, RESPONSE_PAGES)
