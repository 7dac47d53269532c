"""Report versioning: current versions, SCD Type 2 history and diffs between follow-ups.

A report's rows are ranked by version, with null lowest, and ties go to the later delivery (higher
``record_id``). Arrival time does not affect the ranking, so a late-arriving stale version has no
effect. Versions are compared using key columns only, and full documents are joined afterwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    create_map,
    explode,
    first,
    lit,
    size,
    struct,
)

from caselake.functions import report
from caselake.operators.joins import skew_join
from caselake.operators.numbering import (
    with_preceding_max,
    with_following_min,
    range_partition,
)
from caselake.sources.corpus import CURRENT_REPORTS, read_corpus
from caselake.sources.lake import Lake
from caselake.workspace import materialize


def _select_deliveries(corpus: DataFrame) -> DataFrame:
    return corpus.filter(col("safetyreportid").isNotNull()).select(
        "record_id",
        col("safetyreportid").alias("safety_report_id"),
        col("safetyreportversion").alias("report_version"),
        "published_at",
        report.precedence().alias("precedence"),
    )


def _deduplicate_versions(corpus: DataFrame) -> DataFrame:
    """Return the highest ``record_id`` and the number of ``deliveries`` per report version."""
    by_version = _select_deliveries(corpus).groupBy(
        "safety_report_id", "report_version"
    )
    return by_version.agg(
        F.max("record_id").alias("record_id"), count("*").alias("deliveries")
    )


def get_current_rows(corpus: DataFrame) -> DataFrame:
    """Return the full current row of each report, with ``deliveries`` and ``versions`` counts.

    Most reports are delivered once and need no deduplication. Only the rest are joined back, so
    the documents are not shuffled as long as Spark considers that side small enough to broadcast.
    """
    by_report = _deduplicate_versions(corpus).groupBy(
        col("safety_report_id").alias("safetyreportid")
    )
    redelivered = by_report.agg(
        F.max(struct("report_version", "record_id"))["record_id"].alias("winner"),
        F.sum("deliveries").alias("deliveries"),
        count("report_version").alias("versions"),
    ).filter(col("deliveries") > 1)
    with_id = corpus.filter(col("safetyreportid").isNotNull())
    joined = skew_join(
        with_id, materialize(redelivered, "contested"), ["safetyreportid"], "left"
    )
    default_version_count = col("safetyreportversion").isNotNull().cast("long")
    return joined.filter(col("record_id") == coalesce("winner", "record_id")).select(
        "record_id",
        *corpus.drop("record_id").columns,
        coalesce("deliveries", lit(1)).alias("deliveries"),
        coalesce("versions", default_version_count).alias("versions"),
    )


def build_validity_periods(corpus: DataFrame) -> DataFrame:
    """Return a validity period for each row that supersedes all earlier arrivals of its report."""
    key = "safety_report_id"
    deliveries = range_partition(
        _select_deliveries(corpus), [key, "published_at", "record_id"]
    )
    with_previous_max = with_preceding_max(
        deliveries, key, col("precedence"), "incumbent"
    )
    superseding_rows = with_previous_max.filter(
        col("incumbent").isNull() | (col("precedence") > col("incumbent"))
    )
    return with_following_min(
        superseding_rows, key, col("published_at"), "valid_to"
    ).select(
        "record_id",
        key,
        "report_version",
        col("published_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def diff_versions(corpus: DataFrame) -> DataFrame:
    """Compare each non-null version of a report with the next lower version."""
    key = "safety_report_id"
    versions = (
        _deduplicate_versions(corpus)
        .filter(col("report_version").isNotNull())
        .drop("deliveries")
    )
    ordered = range_partition(versions, [key, "report_version"])
    pairs = with_preceding_max(
        ordered, key, struct("report_version", "record_id"), "previous"
    )
    pairs = materialize(pairs.filter(col("previous").isNotNull()), "follow-ups")

    record_id_by_side = create_map(
        lit("old"), "previous.record_id", lit("new"), "record_id"
    )
    lookup_keys = pairs.select(
        key,
        "report_version",
        col("previous.report_version").alias("previous_version"),
        explode(record_id_by_side).alias("side", "record_id"),
    )
    content = struct(
        report.terms().alias("terms"),
        report.products().alias("products"),
        report.is_serious().alias("is_serious"),
    )
    joined = lookup_keys.join(
        corpus.select("record_id", content.alias("content")), "record_id"
    )
    by_pair = joined.groupBy(key, "report_version", "previous_version")
    pivoted = by_pair.pivot("side", ["old", "new"]).agg(first("content"))

    def count_difference(left: str, right: str, field: str) -> Column:
        return size(array_except(col(left)[field], col(right)[field]))

    return pivoted.select(
        key,
        "report_version",
        "previous_version",
        count_difference("new", "old", "terms").alias("terms_added"),
        count_difference("old", "new", "terms").alias("terms_removed"),
        count_difference("new", "old", "products").alias("products_added"),
        count_difference("old", "new", "products").alias("products_removed"),
        (col("new.is_serious") & ~col("old.is_serious")).alias("became_serious"),
    )


def current_reports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate follow-ups and repeated deliveries to one row per report.

    Writes the full rows, including nested fields, to ``current_reports`` and returns a summary of
    each. Missing values are not backfilled from other versions.
    """
    table = Lake(spark, lake_dir).table(CURRENT_REPORTS)
    stored = table.replace(get_current_rows(read_corpus(spark, data_dir)))
    return stored.withColumns(report.report_attributes()).select(
        "safety_report_id",
        "record_id",
        col("safetyreportversion").alias("report_version"),
        "published_at",
        "receive_date",
        "seriousness",
        "deliveries",
        "versions",
    )


def report_version_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of which report version was current at any time.

    A report's validity periods have no gaps or overlaps, and the last one is open-ended.
    """
    table = Lake(spark, lake_dir).table("report_version_history")
    return table.replace(build_validity_periods(read_corpus(spark, data_dir)))


def followup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reactions and products each follow-up added or removed, and flag escalations."""
    return diff_versions(read_corpus(spark, data_dir))
