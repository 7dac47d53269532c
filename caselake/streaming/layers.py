"""Exactly-once streaming appends to the raw and warehouse layers, using Spark's file sink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from caselake.domain import TARGET_PRODUCTS
from caselake.functions.expressions import digest
from caselake.plans.layers.warehouse import warehouse_rows
from caselake.schemas import BIGINT, INT, TEXT, TIMESTAMP, WAREHOUSE, record
from caselake.sources.documents import parse_reports
from caselake.sources.lake import Lake
from caselake.sources.pages import PAGE_KEY, parse_envelope, extract_page_records
from caselake.sources.tables import DEFAULT_BATCH_BYTES, stream_table
from caselake.streaming.runtime import deduplicate_stream, start

_UNWRAPPED_SCHEMA = record(
    pull_id=BIGINT,
    search_term=TEXT,
    page_skip=INT,
    position=INT,
    safety_report_id=TEXT,
    record_json=TEXT,
    loaded_at=TIMESTAMP,
    http_status=INT,
    fault=TEXT,
    body=TEXT,
    destination=TEXT,
)
_DISTINCT_RECORDS_SCHEMA = record(
    record_json=TEXT, safety_report_id=TEXT, loaded_at=TIMESTAMP
)


def _build_append_writer(df: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", lake.path(name))


def _read_sink_table(lake: Lake, name: str, schema: StructType) -> DataFrame:
    return lake.spark.read.schema(schema).parquet(lake.path(name))


def unwrap_pages(pages_df: DataFrame) -> DataFrame:
    """Explode valid pages into records and keep one row per invalid page.

    The ``destination`` column routes each row to the raw table or to quarantine.
    """
    status = col("http_status")
    decoded = col("decoded")
    error_reason = when(~status.isin(200, 404), "error_status").when(
        (status == 200) & decoded.isNull(), "unreadable_body"
    )
    is_invalid = col("fault").isNotNull()
    exploded_df = (
        pages_df.withColumn("decoded", when(status == 200, parse_envelope()))
        .withColumn("fault", error_reason)
        .withColumn("records", extract_page_records(decoded["results"]))
        .withColumn("body", when(is_invalid, col("body")))
        .select("*", posexplode_outer("records").alias("index", "record"))
        .filter(is_invalid | col("index").isNotNull())
    )
    return exploded_df.select(
        *PAGE_KEY,
        (col("index") + 1).alias("position"),
        "record.*",
        col("fetched_at").alias("loaded_at"),
        "http_status",
        "fault",
        "body",
        when(is_invalid, "quarantine").otherwise("raw").alias("destination"),
    )


def start_page_ingest(
    pages_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends new pages' records to the raw table and quarantines invalid pages.

    Both outputs are partitions of one sink, so pages are parsed once and commits are atomic.
    """
    unwrapped_df = unwrap_pages(
        deduplicate_stream(pages_df.filter(col("http_status") != 404), PAGE_KEY)
    )
    writer = _build_append_writer(unwrapped_df, lake, "streamed_pages").partitionBy(
        "destination"
    )
    return start(writer, lake, "page_ingest", every, large_state=True)


def read_ingested_records(lake: Lake, streaming: bool = False) -> DataFrame:
    """Read the raw table from ``start_page_ingest``, optionally as a stream for downstream jobs."""
    reader = lake.spark.readStream if streaming else lake.spark.read
    unwrapped_df = reader.schema(_UNWRAPPED_SCHEMA).parquet(lake.path("streamed_pages"))
    records_df = unwrapped_df.filter(col("destination") == "raw")
    return records_df.select(
        *PAGE_KEY, "position", "safety_report_id", "record_json", "loaded_at"
    )


def read_quarantined_pages(lake: Lake) -> DataFrame:
    """Read the pages quarantined by ``start_page_ingest``, with the reason in ``fault``."""
    unwrapped_df = _read_sink_table(lake, "streamed_pages", _UNWRAPPED_SCHEMA)
    quarantined_df = unwrapped_df.filter(col("destination") == "quarantine")
    return quarantined_df.select(*PAGE_KEY, "http_status", "fault", "body", "loaded_at")


def start_warehouse(
    raw_df: DataFrame,
    lake: Lake,
    products: Sequence[str] = TARGET_PRODUCTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stateless, shuffle-free query that appends warehouse rows built from raw records."""
    writer = _build_append_writer(
        warehouse_rows(raw_df, products), lake, "streamed_warehouse"
    )
    return start(writer, lake, "warehouse", every)


def start_record_dedup(
    raw_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each distinct ``record_json`` once.

    The state store holds a 32-byte digest per distinct record.
    """
    deduplicated_df = deduplicate_stream(
        raw_df.withColumn("digest", digest("record_json")), ["digest"]
    )
    records_df = parse_reports(deduplicated_df, "safetyreportid").select(
        "record_json", col("safetyreportid").alias("safety_report_id"), "loaded_at"
    )
    writer = _build_append_writer(records_df, lake, "distinct_records")
    return start(writer, lake, "record_dedup", every, large_state=True)


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Ingest response pages as they arrive and return the resulting raw table.

    Pages are deduplicated. No record limit or pagination rule applies, so an invalid page does
    not block later pages.
    """
    lake = Lake(spark, lake_dir)
    pages_df = stream_table(spark, data_dir, "response_pages", batch_bytes)
    start_page_ingest(pages_df, lake).awaitTermination()
    return read_ingested_records(lake)


def stream_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Flatten and clean raw records as they arrive. The result matches the batch build."""
    lake = Lake(spark, lake_dir)
    raw_df = stream_table(spark, data_dir, "raw_adverse_events", batch_bytes)
    start_warehouse(raw_df, lake, products).awaitTermination()
    return _read_sink_table(lake, "streamed_warehouse", WAREHOUSE)


def stream_dedup_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Deduplicate raw records across search terms and loads, and return the distinct records.

    Records are compared by exact text, so different versions of a report are all kept.
    """
    lake = Lake(spark, lake_dir)
    raw_df = stream_table(spark, data_dir, "raw_adverse_events", batch_bytes)
    start_record_dedup(raw_df, lake).awaitTermination()
    return _read_sink_table(lake, "distinct_records", _DISTINCT_RECORDS_SCHEMA)
