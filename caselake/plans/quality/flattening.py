"""Audits of raw layer flattening: exploded entries, dropped records and row fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from caselake.domain import TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import length, listed
from caselake.sources.documents import parse_reports, read_raw
from caselake.sources.lake import Lake

_ENTRY_PATHS = ("safetyreportid", report.PRODUCT_PATH, report.TERM_PATH)


def drug_entries(
    raw: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Explode ``patient.drug`` into one row per element, skipping records without an id."""
    reports = parse_reports(raw, "safetyreportid", *report.DRUG_PATHS)
    entries = reports.filter(col("safetyreportid").isNotNull()).select(
        "safetyreportid",
        "loaded_at",
        posexplode("patient.drug").alias("index", "entry"),
    )
    return entries.withColumns(report.drug_attributes(col("entry"))).select(
        col("safetyreportid").alias("safety_report_id"),
        "loaded_at",
        (col("index") + 1).alias("entry_position"),
        col("entry.medicinalproduct").alias("product_text"),
        "drug_name",
        col("drug_name").isin(list(products)).eqNullSafe(True).alias("is_target"),
        "drug_indication",
        "generic_name",
        "manufacturer_name",
    )


def reaction_entries(raw: DataFrame) -> DataFrame:
    """Explode ``patient.reaction`` into one row per element, skipping records without an id."""
    reports = parse_reports(raw, "safetyreportid", "patient.reaction")
    entries = reports.filter(col("safetyreportid").isNotNull()).select(
        "safetyreportid",
        "loaded_at",
        posexplode("patient.reaction").alias("index", "entry"),
    )
    return entries.select(
        col("safetyreportid").alias("safety_report_id"),
        "loaded_at",
        (col("index") + 1).alias("entry_position"),
        col("entry.reactionmeddrapt").alias("reaction_term"),
        col("entry.reactionoutcome").alias("outcome_code"),
    )


def records_without_rows(
    raw: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Return raw records that produce no warehouse rows, each with the first applicable reason."""
    reason = (
        when(col("safetyreportid").isNull(), "no_id")
        .when(length("patient.drug") == 0, "no_drugs")
        .when(
            length(listed(report.drug_entry_names(), products)) == 0, "no_target_drug"
        )
        .when(length("patient.reaction") == 0, "no_reactions")
    )
    classified = parse_reports(raw, *_ENTRY_PATHS).select(
        col("safetyreportid").alias("safety_report_id"),
        reason.alias("reason"),
        "record_json",
        "loaded_at",
    )
    return classified.filter(col("reason").isNotNull())


def fanout_by_load(
    raw: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Count the flattened rows per load, with and without the product filter.

    Counts come from multiplying array lengths, so the full fan-out is never materialized. Only a
    record's distinct pairs are exploded, and record-level metrics are counted on its first pair.
    """
    reports = parse_reports(raw, *_ENTRY_PATHS).filter(
        col("safetyreportid").isNotNull()
    )
    reaction_count = length("patient.reaction").cast("long")
    pairs = (
        reports.withColumn("targets", listed(report.drug_entry_names(), products))
        .select(
            "loaded_at",
            "safetyreportid",
            (length("patient.drug") * reaction_count).alias("unfiltered"),
            (length("targets") * reaction_count).alias("filtered"),
            array_distinct(report.TERM_PATH).alias("terms"),
            posexplode_outer(array_distinct("targets")).alias("drug_index", "drug"),
        )
        .select("*", posexplode_outer("terms").alias("term_index", "term"))
    )
    is_first_pair = coalesce(greatest("drug_index", "term_index"), lit(0)) == 0

    def sum_once_per_record(value: Column) -> Column:
        return F.sum(when(is_first_pair, value))

    row_key = when(col("filtered") > 0, struct("safetyreportid", "drug", "term"))
    return pairs.groupBy("loaded_at").agg(
        count_if(is_first_pair).alias("records"),
        count_distinct("safetyreportid").alias("reports"),
        sum_once_per_record(col("unfiltered")).alias("unfiltered_rows"),
        sum_once_per_record(col("filtered")).alias("warehouse_rows"),
        F.max("filtered").alias("largest_record_rows"),
        count_distinct(row_key).alias("distinct_rows"),
    )


def flatten_drug_entries(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Flatten raw reports to one row per medication entry, with its raw and cleaned name.

    Unlike the warehouse, this keeps co-medication and reports without reactions.
    """
    return drug_entries(read_raw(spark, data_dir), products)


def flatten_reaction_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw reports to one row per reaction with its outcome code, without drug fan-out."""
    return reaction_entries(read_raw(spark, data_dir))


def dropped_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Quarantine and return the raw records that the warehouse build drops.

    The reason is ``no_id``, ``no_drugs``, ``no_target_drug`` or ``no_reactions``. Every raw record
    is either quarantined here or included in the warehouse.
    """
    dropped = records_without_rows(read_raw(spark, data_dir), products)
    return Lake(spark, lake_dir).quarantine("dropped_records").replace(dropped)


def fanout_audit(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Measure the row fan-out and duplication caused by flattening each load.

    ``distinct_rows`` counts the distinct (report, drug, reaction) triples among the load's
    ``warehouse_rows``.
    """
    return fanout_by_load(read_raw(spark, data_dir), products)
