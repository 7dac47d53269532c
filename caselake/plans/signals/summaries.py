"""Periodic safety report tables: report counts per period and reaction outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
)

from caselake.domain import OUTCOMES_BY_SEVERITY, TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import listed
from caselake.sources.corpus import get_current_cases, read_cases, read_corpus


def summarize_period(
    corpus: DataFrame,
    start_date: date,
    end_date: date,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Count reports per product and reaction term, in the period and cumulatively to its end."""
    snapshot_df = corpus.filter(col("published_at").cast("date") <= end_date)
    cases = get_current_cases(
        snapshot_df,
        drug_name=listed(report.products(), products),
        reaction_term=report.terms(),
        received=report.receive_date(),
        is_serious=report.is_serious(),
    )
    in_period = col("received") >= start_date
    return (
        cases.filter(col("received") <= end_date)
        .withColumn("drug_name", explode("drug_name"))
        .withColumn("reaction_term", explode("reaction_term"))
        .groupBy("drug_name", "reaction_term")
        .agg(
            count_if(in_period).alias("period_reports"),
            count_if(in_period & col("is_serious")).alias("period_serious"),
            count("*").alias("cumulative_reports"),
            count_if("is_serious").alias("cumulative_serious"),
            bool_and(in_period).alias("is_new"),
        )
    )


def count_outcomes_by_pair(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Count reports per product and term by each report's most severe outcome for that term."""
    cases = get_current_cases(
        corpus,
        targets=listed(report.products(), products),
        entries=col("patient.reaction"),
    )
    severity_rank = array_position(
        lit(list(OUTCOMES_BY_SEVERITY)), col("reactionoutcome")
    )
    max_severity_df = (
        cases.withColumn("drug_name", explode("targets"))
        .select("safety_report_id", "drug_name", inline("entries"))
        .filter(col("reactionmeddrapt").isNotNull())
        .groupBy(
            "safety_report_id",
            "drug_name",
            col("reactionmeddrapt").alias("reaction_term"),
        )
        .agg(coalesce(F.max(severity_rank), lit(0)).alias("gravity"))
    )
    outcomes = ["outcome_unknown", *OUTCOMES_BY_SEVERITY.values()]
    return max_severity_df.groupBy("drug_name", "reaction_term").agg(
        count("*").alias("reports"),
        *(
            count_if(col("gravity") == rank).alias(name)
            for rank, name in enumerate(outcomes)
        ),
    )


def periodic_safety_summary(
    spark: SparkSession,
    data_dir: str,
    period: tuple[str, str] = ("2025-01-01", "2025-12-31"),
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Summarize each target product's reactions for a reporting period and cumulatively.

    Only records published by the period's last day are counted, so reruns are reproducible.
    ``is_new`` is true for a reaction with no reports before the period. Reports without a receive
    date are excluded.
    """
    start_date, end_date = map(date.fromisoformat, period)
    return summarize_period(
        read_corpus(spark, data_dir), start_date, end_date, products
    )


def reaction_outcomes(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Count outcomes, from recovered to fatal, for each reaction reported with a target product."""
    return count_outcomes_by_pair(read_cases(spark, data_dir), products)
