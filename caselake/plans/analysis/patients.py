"""Patient demographics: breakdowns by sex and age."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from caselake import domain
from caselake.operators.quantiles import histogram, quantile
from caselake.operators.subtotals import with_subtotals
from caselake.sources.lake import read_star
from caselake.star import Star

AGE_BANDS = ((0, 17), (18, 44), (45, 64), (65, 120))

_CUBE_DIMENSIONS = ("drug_name", "patient_sex", "age_band")


def age_band(age: Column) -> Column:
    """Bucket an age into a band such as ``18-44``, or Unknown if it is null or implausible."""
    bands = [when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS]
    return coalesce(*bands, lit(domain.UNKNOWN_LABEL))


def build_report_cube(star: Star) -> DataFrame:
    """Count distinct and serious reports for every grouping set of drug, sex and age band."""
    banded_reports = star.reports.withColumn("age_band", age_band(col("patient_age")))
    rows = replace(star, reports=banded_reports).tally(*_CUBE_DIMENSIONS, "seriousness")
    by_report = with_subtotals(rows, *_CUBE_DIMENSIONS).groupBy(
        "safety_report_id", "rolled_up", *_CUBE_DIMENSIONS
    )
    is_serious = bool_or(col("seriousness") == domain.SERIOUS_LABEL)
    report_flags = by_report.agg(is_serious.alias("is_serious"))
    cube_df = report_flags.groupBy("rolled_up", *_CUBE_DIMENSIONS).agg(
        count("*").alias("reports"), count_if("is_serious").alias("serious_reports")
    )
    return cube_df.withColumn("serious_share", col("serious_reports") / col("reports"))


def age_quantiles_by_term(star: Star) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of plausible ages over each term's view rows."""
    valid_reports = star.reports.filter(
        col("patient_age").between(*domain.PLAUSIBLE_AGES)
    )
    rows = (
        Star(star.drugs, valid_reports, star.reactions)
        .tally("reaction_term", "patient_age")
        .dropna()
    )
    age_histogram = histogram(
        rows, ["reaction_term"], "patient_age", weight="view_rows"
    )
    return age_histogram.groupBy("reaction_term").agg(
        F.sum("frequency").alias("row_count"),
        *(
            quantile("patient_age", percent).alias(f"age_p{percent}")
            for percent in (10, 50, 90)
        ),
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down report counts and the serious share by product, sex and age band, with subtotals.

    ``rolled_up`` is a bitmask that distinguishes subtotals from nulls in the data: 4 when the
    product is rolled up, 2 for sex and 1 for age band.
    """
    return build_report_cube(read_star(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient age percentiles for every reaction.

    Each term is summarized by a histogram of 121 ages, which is smaller than a general quantile
    sketch, just as easy to merge, and exact.
    """
    return age_quantiles_by_term(read_star(spark, data_dir))
