"""Temporal signals: spikes in report volume and the delay from therapy start to report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    datediff,
    explode,
    inline,
    lead,
    lit,
    make_ym_interval,
    row_number,
    sequence,
    struct,
    transform,
    trunc,
    when,
    year,
)

from caselake.domain import PLAUSIBLE_YEARS, SUSPECT_DRUG
from caselake.functions import report
from caselake.functions.cleaning import compact_date, product_name
from caselake.functions.expressions import total
from caselake.operators.joins import filter_by_allowlist
from caselake.operators.quantiles import histogram, quantile
from caselake.sources.corpus import get_current_cases, read_cases
from caselake.sources.tables import read_catalog_brands

_BASELINE_MONTHS = 12


def compute_monthly_volumes(
    corpus: DataFrame,
    products: Sequence[str] | DataFrame,
    min_reports: int = 5,
    factor: float = 2.0,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Count monthly reports per product and flag spikes against the trailing 12-month mean.

    Missing months between a product's first and last report are filled with 0.
    """
    cases = get_current_cases(
        corpus, products=report.products(), month=trunc(report.receive_date(), "month")
    )
    dated_df = cases.filter(year("month").between(*years))
    counts = dated_df.withColumn("drug_name", explode("products")).groupBy(
        "drug_name", "month"
    )
    counts = filter_by_allowlist(counts.count(), "drug_name", products)

    # From here on there is one row per product and month, so window partitions are small.
    next_active_month = lead("month").over(
        Window.partitionBy("drug_name").orderBy("month")
    )
    spans = counts.withColumn(
        "until", coalesce(add_months(next_active_month, -1), "month")
    )
    months = explode(sequence("month", "until", make_ym_interval(months=lit(1))))
    report_count = when(col("month_start") == col("month"), col("count")).otherwise(0)
    series = spans.withColumn("month_start", months).withColumn("reports", report_count)

    product_window = Window.partitionBy("drug_name").orderBy("month_start")
    trailing_mean = avg("reports").over(
        product_window.rowsBetween(-_BASELINE_MONTHS, -1)
    )
    baseline = when(row_number().over(product_window) > _BASELINE_MONTHS, trailing_mean)
    is_spike = (col("reports") >= min_reports) & (
        col("reports") > col("baseline") * factor
    )
    baseline_df = series.select(
        "drug_name", "month_start", "reports", baseline.alias("baseline")
    )
    return baseline_df.withColumn("is_spike", is_spike.eqNullSafe(True))


def compute_reporting_delays(corpus: DataFrame) -> DataFrame:
    """Compute quartiles of days from earliest therapy start to receipt, per suspect product."""

    def parse_therapy(entry: Column) -> Column:
        return struct(
            product_name(entry["medicinalproduct"]).alias("drug_name"),
            when(
                entry["drugcharacterization"] == SUSPECT_DRUG,
                compact_date(entry["drugstartdate"]),
            ).alias("started"),
        )

    entries = report.drug_entries(
        "medicinalproduct", "drugcharacterization", "drugstartdate"
    )
    cases = get_current_cases(
        corpus,
        received=report.receive_date(),
        therapies=transform(entries, parse_therapy),
    )
    delays = (
        cases.select("safety_report_id", "received", inline("therapies"))
        .filter((col("drug_name") != "") & col("started").isNotNull())
        .groupBy("safety_report_id", "drug_name")
        .agg(F.max(datediff("received", "started")).alias("days"))
        .filter(col("days") >= 0)
    )
    by_product = histogram(delays, ["drug_name"], "days").groupBy("drug_name")
    return by_product.agg(
        F.sum("frequency").alias("reports"),
        quantile("days", 25).alias("q1_days"),
        quantile("days", 50).alias("median_days"),
        quantile("days", 75).alias("q3_days"),
        total(when(col("days") <= 30, col("frequency"))).alias("within_30_days"),
    )


def monthly_report_spikes(
    spark: SparkSession,
    data_dir: str,
    min_reports: int = 5,
    factor: float = 2.0,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Count each catalog product's monthly reports and flag spikes over its 12-month baseline.

    A spike has at least ``min_reports`` and more than ``factor`` times the baseline. A product's
    first twelve months have no baseline and are never flagged.
    """
    corpus = read_cases(spark, data_dir)
    brands = read_catalog_brands(spark, data_dir)
    return compute_monthly_volumes(corpus, brands, min_reports, factor, years)


def therapy_to_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of days from therapy start to report receipt, per suspect product.

    Start dates without a day, and therapies that began after the report was received, are excluded.
    """
    return compute_reporting_delays(read_cases(spark, data_dir))
