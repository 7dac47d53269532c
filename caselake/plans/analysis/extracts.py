"""Report-level extracts of the view: a manual review sample and a feature table for modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, lit, struct, when, xxhash64

from caselake import domain
from caselake.operators.ranking import top_k_per_group
from caselake.plans.analysis.reactions import get_most_common_terms
from caselake.sources.lake import Lake, read_star
from caselake.star import Star
from caselake.workspace import materialize


def stratified_sample(star: Star, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` distinct report ids per drug and seriousness, with sampling weights.

    The ids with the lowest hashes are selected, so the sample is uniform and independent of
    row order.
    """
    stratum = struct("drug_name", "seriousness").alias("stratum")
    population = star.tally("drug_name", "seriousness").select(
        stratum, "safety_report_id"
    )
    population = materialize(population.distinct(), "population")
    hash_order = [
        xxhash64(lit(seed), "stratum", "safety_report_id"),
        "safety_report_id",
    ]
    sample_df = top_k_per_group(population, ["stratum"], hash_order, size, "draw")
    stratum_sizes = population.groupBy("stratum").agg(
        count("*").alias("stratum_reports")
    )
    return sample_df.join(stratum_sizes, "stratum").select(
        "stratum.*",
        "draw",
        "safety_report_id",
        "stratum_reports",
        (col("stratum_reports") / least("stratum_reports", lit(size))).alias("weight"),
    )


def report_features(
    star: Star, products: Sequence[str] = domain.TARGET_PRODUCTS, k: int = 10
) -> DataFrame:
    """Build one numeric row per report in the view, with flags for the ``k`` most common terms.

    Report rows and fact rows are each aggregated to one row per report id before the join.
    """
    age = col("patient_age")
    attributes = star.reports.groupBy("safety_report_id").agg(
        _any_flag("seriousness", domain.SERIOUS_LABEL, domain.NON_SERIOUS_LABEL).alias(
            "is_serious"
        ),
        _any_flag("patient_sex", domain.FEMALE_LABEL, domain.MALE_LABEL).alias(
            "is_female"
        ),
        F.max(when(age.between(*domain.PLAUSIBLE_AGES), age)).alias("patient_age"),
        F.min("receive_year").alias("receive_year"),
    )

    def has_value(column: str, value: str) -> Column:
        return F.max(col(column).eqNullSafe(value).cast("int"))

    top_terms = [term for _, term in sorted(get_most_common_terms(star, k).collect())]
    by_term = star.tally("drug_name", "reaction_term").groupBy(
        "safety_report_id", "reaction_term"
    )
    mentions = by_term.agg(
        *(has_value("drug_name", p).alias(f"p{i}") for i, p in enumerate(products))
    )
    term_flags = array(*(has_value("reaction_term", term) for term in top_terms))
    fact_features = mentions.groupBy("safety_report_id").agg(
        count("reaction_term").cast("int").alias("term_count"),
        *(F.max(f"p{i}").alias(f"has_{p.lower()}") for i, p in enumerate(products)),
        term_flags.cast("array<int>").alias("top_reactions"),
    )
    return attributes.join(fact_features, "safety_report_id")


def _any_flag(column: str, true_label: str, false_label: str) -> Column:
    """Aggregate to 1 if any row has ``true_label``, else 0 if any has ``false_label``, else null."""
    return F.max(when(col(column) == true_label, 1).when(col(column) == false_label, 0))


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of up to ``size`` reports per product and seriousness.

    ``weight`` is the number of reports that each sampled report represents.
    """
    return stratified_sample(read_star(spark, data_dir), size, seed)


def report_feature_table(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = domain.TARGET_PRODUCTS,
    k: int = 10,
) -> DataFrame:
    """Write and return a feature table with one numeric row per report.

    When a report's rows conflict, serious and female take precedence, as do the highest plausible
    age and the earliest year. ``top_reactions`` flags the most common terms, most frequent first.
    """
    features = report_features(read_star(spark, data_dir), products, k)
    return Lake(spark, lake_dir).table("report_features").replace(features)
