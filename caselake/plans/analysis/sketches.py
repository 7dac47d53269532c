"""Approximate distinct counts at any level from stored HyperLogLog sketches, with no fact scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from caselake.sources.lake import Lake, read_star
from caselake.star import Star

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
_GROUPING_LEVELS = {0: "drug_year", 1: "drug", 3: "total"}


def distinct_summaries(star: Star) -> DataFrame:
    """Compute the exact ``row_count`` and HLL sketches of reports and terms per drug and year."""

    def build_sketch(column: str) -> Column:
        # Prefix every value because sketches ignore empty strings, which are valid values here.
        return hll_sketch_agg(concat(lit("="), column), _HLL_PRECISION)

    rows = star.tally("drug_name", "receive_year", "reaction_term")
    return rows.groupBy("drug_name", "receive_year").agg(
        F.sum("view_rows").alias("row_count"),
        build_sketch("safety_report_id").alias("reports"),
        build_sketch("reaction_term").alias("reactions"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge sketches into estimates per drug and year, per drug and in total.

    ``summaries`` may have multiple rows for the same drug and year.
    """
    level = coalesce(
        *(when(grouping_id() == mask, name) for mask, name in _GROUPING_LEVELS.items())
    )
    estimates = summaries.rollup("drug_name", "receive_year").agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("reports", True)).alias("approx_reports"),
        hll_sketch_estimate(hll_union_agg("reactions", True)).alias("approx_reactions"),
    )
    return estimates.select(
        "level",
        "drug_name",
        "receive_year",
        "row_count",
        "approx_reports",
        "approx_reactions",
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one summary per product and year, and estimate distinct reports and reactions from it.

    Exact distinct counts are not additive, because a report may list several products.
    """
    summaries = distinct_summaries(read_star(spark, data_dir))
    return combine_summaries(
        Lake(spark, lake_dir).table("distinct_summaries").replace(summaries)
    )
