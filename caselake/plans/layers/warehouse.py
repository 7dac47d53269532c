"""The warehouse layer: one cleaned row per raw record, target drug entry and reaction entry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from caselake.domain import TARGET_PRODUCTS
from caselake.functions import report
from caselake.operators.joins import filter_by_allowlist
from caselake.schemas import WAREHOUSE, conform_to_schema
from caselake.sources.documents import parse_reports, read_raw
from caselake.sources.lake import Lake
from caselake.sources.tables import read_catalog_brands

WAREHOUSE_PATHS = (*report.ATTRIBUTE_PATHS, *report.DRUG_PATHS, report.TERM_PATH)


def flatten_reports(
    reports: DataFrame, products: Sequence[str] | DataFrame
) -> DataFrame:
    """Explode parsed reports into one cleaned row per target drug entry and reaction entry.

    Duplicate reports and entries are preserved; reports without an id are dropped. A report lists
    every drug the patient took, so drugs are filtered before exploding reactions to limit fan-out.
    """
    entries = (
        reports.filter(col("safetyreportid").isNotNull())
        .withColumns({**report.report_attributes(), "terms": col(report.TERM_PATH)})
        .withColumn("entry", explode("patient.drug"))
        .withColumns(report.drug_attributes(col("entry")))
    )
    target_entries = filter_by_allowlist(entries, "drug_name", products)
    return target_entries.withColumn("reaction_term", explode("terms"))


def warehouse_rows(
    raw: DataFrame, products: Sequence[str] | DataFrame = TARGET_PRODUCTS
) -> DataFrame:
    """Convert batch or streaming raw records to warehouse rows, parsing once with no shuffle."""
    return conform_to_schema(
        flatten_reports(parse_reports(raw, *WAREHOUSE_PATHS), products), WAREHOUSE
    )


def refresh_warehouse(
    lake: Lake, products: Sequence[str] | DataFrame = TARGET_PRODUCTS
) -> DataFrame:
    """Rebuild the lake's warehouse from its stored raw layer."""
    raw_release = lake.raw.current()
    return lake.warehouse.replace(
        warehouse_rows(lake.raw.read(raw_release), products), source=raw_release
    )


def build_lake_with_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] | DataFrame = TARGET_PRODUCTS,
) -> Lake:
    """Return the lake at ``lake_dir``, its warehouse rebuilt from the raw layer in ``data_dir``."""
    lake = Lake(spark, lake_dir)
    rows = warehouse_rows(read_raw(spark, data_dir), products)
    # Treat this build as up to date with the lake's own raw layer until that layer is replaced.
    lake.warehouse.replace(rows, source=lake.raw.newest())
    return lake


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Flatten and clean ``raw_adverse_events`` into the warehouse table and return its rows.

    Invalid JSON fails the build and leaves the existing table unchanged.
    """
    return build_lake_with_warehouse(
        spark, data_dir, lake_dir, products
    ).warehouse.read()


def rebuild_warehouse_for_catalog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse with every catalogue brand as a target and summarise it per drug.

    The raw layer is retained so that data can be reprocessed under new rules without refetching.
    """
    brands = read_catalog_brands(spark, data_dir)
    warehouse_df = build_lake_with_warehouse(
        spark, data_dir, lake_dir, brands
    ).warehouse.read()
    counts = warehouse_df.groupBy("drug_name").agg(
        count("*").alias("row_count"),
        count_distinct("safety_report_id").alias("unique_reports"),
        count_distinct("reaction_term").alias("unique_reactions"),
    )
    return counts.join(get_drug_descriptions(warehouse_df), "drug_name")


def get_drug_descriptions(df: DataFrame) -> DataFrame:
    """Return the max generic name and manufacturer per ``drug_name``, computed independently."""
    # String max requires a sort aggregate, so deduplicate with a hash aggregate first.
    descriptions = df.select(
        "drug_name", "generic_name", "manufacturer_name"
    ).distinct()
    return descriptions.groupBy("drug_name").agg(
        F.max("generic_name").alias("generic_name"),
        F.max("manufacturer_name").alias("manufacturer_name"),
    )
