"""Running counts over the raw stream.

Spark keeps one total per group in the state store and emits only the updated totals in each
micro-batch. Totals are stored rather than increments, so replaying a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, explode, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from caselake.domain import TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import listed
from caselake.plans.analysis.reactions import get_top_terms, unpivot_profile
from caselake.plans.layers.warehouse import warehouse_rows
from caselake.schemas import BIGINT, DATE, TEXT, record
from caselake.sources.documents import parse_reports
from caselake.sources.lake import Lake
from caselake.sources.releases import KeyedTable
from caselake.sources.tables import DEFAULT_BATCH_BYTES, stream_table
from caselake.streaming.runtime import start, build_upsert_writer

LATE_AFTER_DAYS = 90

_PAIR_COUNTS_SCHEMA = record(
    pair=record(drug_name=TEXT, reaction_term=TEXT), count=BIGINT
)
_MONTHLY_COUNTS_SCHEMA = record(
    drug_name=TEXT,
    month_start=DATE,
    records=BIGINT,
    serious_records=BIGINT,
    late_records=BIGINT,
)


def pair_count_table(lake: Lake) -> KeyedTable:
    """Return the table of warehouse row counts per drug and reaction term.

    The key is a struct because the term may be null.
    """
    return KeyedTable(
        lake.spark, lake.path("pair_counts"), _PAIR_COUNTS_SCHEMA, ["pair"]
    )


def monthly_count_table(lake: Lake) -> KeyedTable:
    """Return the table of record counts per product and month received."""
    key_columns = ["drug_name", "month_start"]
    return KeyedTable(
        lake.spark, lake.path("monthly_counts"), _MONTHLY_COUNTS_SCHEMA, key_columns
    )


def start_pair_counts(
    raw_df: DataFrame,
    lake: Lake,
    products: Sequence[str] = TARGET_PRODUCTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts running totals into ``pair_count_table``."""
    pair = struct("drug_name", "reaction_term").alias("pair")
    totals_df = warehouse_rows(raw_df, products).groupBy(pair).count()
    return start(
        build_upsert_writer(totals_df, pair_count_table(lake)),
        lake,
        "pair_counts",
        every,
    )


def read_live_profile(
    lake: Lake, products: Sequence[str] = TARGET_PRODUCTS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` reaction profile as of the last completed ``start_pair_counts`` batch."""
    counts_df = pair_count_table(lake).read().select("pair.*", "count")
    return unpivot_profile(
        get_top_terms(counts_df, "count", products, k), products, "n", "drug_rows"
    )


def start_monthly_counts(
    raw_df: DataFrame,
    lake: Lake,
    products: Sequence[str] = TARGET_PRODUCTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts running totals into ``monthly_count_table``.

    Late records count toward the month they were received, not the month they were loaded.
    """
    reports_df = parse_reports(
        raw_df, "safetyreportid", "receivedate", "serious", report.PRODUCT_PATH
    )
    delay_days = datediff(col("loaded_at").cast("date"), "received")
    totals_df = (
        reports_df.withColumn("received", report.receive_date())
        .dropna(subset=["safetyreportid", "received"])
        .withColumn("drug_name", explode(listed(report.products(), products)))
        .groupBy("drug_name", trunc("received", "month").alias("month_start"))
        .agg(
            count("*").alias("records"),
            count_if(report.is_serious()).alias("serious_records"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late_records"),
        )
    )
    return start(
        build_upsert_writer(totals_df, monthly_count_table(lake)),
        lake,
        "monthly_counts",
        every,
    )


def stream_reaction_profile(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
    k: int = 10,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update the reaction profile incrementally from raw records and return its final state.

    All terms are counted, because any of them may enter the top ``k`` in a later batch.
    """
    lake = Lake(spark, lake_dir)
    raw_df = stream_table(spark, data_dir, "raw_adverse_events", batch_bytes)
    start_pair_counts(raw_df, lake, products).awaitTermination()
    return read_live_profile(lake, products, k)


def stream_monthly_counts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Count incoming records per target product and month received, and return the final counts.

    A record is late if it is loaded more than 90 days after it was received.
    """
    lake = Lake(spark, lake_dir)
    raw_df = stream_table(spark, data_dir, "raw_adverse_events", batch_bytes)
    start_monthly_counts(raw_df, lake, products).awaitTermination()
    return monthly_count_table(lake).read()
