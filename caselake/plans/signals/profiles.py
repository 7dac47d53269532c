"""Reaction profile similarity between products, and heavy-hitter product-reaction pairs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    count,
    explode,
    lit,
    size,
    sqrt,
)

from caselake.domain import TARGET_PRODUCTS
from caselake.functions import report
from caselake.operators.cooccurrence import Cooccurrence
from caselake.operators.heavy_hitters import find_heavy_hitter_pairs
from caselake.operators.joins import skew_join
from caselake.sources.corpus import get_current_cases, read_cases, read_corpus


def compute_profile_similarity(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS, min_reports: int = 20
) -> DataFrame:
    """Compute cosine similarity of term counts between each of ``products`` and every other drug.

    Profiles are joined on term, so the cost scales with the number of non-zero counts times the
    small number of ``products``.
    """
    cases = get_current_cases(corpus, products=report.products(), terms=report.terms())
    cooccurrence = Cooccurrence(
        cases.filter(size("terms") > 0), drug="products", term="terms"
    )
    eligible_drugs = (
        cooccurrence.counts("n", "drug").filter(col("n") >= min_reports).select("drug")
    )
    profiles = skew_join(
        cooccurrence.counts("n", "drug", "term"), eligible_drugs, ["drug"], "left_semi"
    )
    weight = col("n").cast("double")
    norms = profiles.groupBy("drug").agg(sqrt(F.sum(weight**2)))

    is_target = col("drug").isin(list(products))
    target_profiles = profiles.filter(is_target).toDF("drug_name", "term", "target_n")
    dot_products = (
        skew_join(profiles, target_profiles, ["term"])
        .groupBy("drug_name", col("drug").alias("other_drug"))
        .agg(
            count("*").alias("shared_terms"),
            F.sum(weight * col("target_n")).alias("dot"),
        )
    )
    targets = explode(lit(sorted(set(products))))
    pairs = norms.toDF("other_drug", "other_length").withColumn("drug_name", targets)
    pairs = skew_join(
        pairs, norms.filter(is_target).toDF("drug_name", "length"), ["drug_name"]
    )
    pair_stats = pairs.join(dot_products, ["drug_name", "other_drug"], "left").fillna(0)
    return pair_stats.filter(col("drug_name") != col("other_drug")).select(
        "drug_name",
        "other_drug",
        "shared_terms",
        (col("dot") / (col("length") * col("other_length"))).alias("cosine"),
    )


def find_frequent_pairs(corpus: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Find drug-reaction pairs that account for at least ``min_share`` of all pair occurrences."""
    entries = corpus.select(
        array_compact(array_remove(report.drug_entry_names(), "")).alias("drug_name"),
        array_compact(col(report.TERM_PATH)).alias("reaction_term"),
    )
    pairs = find_heavy_hitter_pairs(
        entries, "drug_name", "reaction_term", Fraction(str(min_share))
    )
    return pairs.withColumnRenamed("count", "approx_count")


def profile_similarity(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    min_reports: int = 20,
) -> DataFrame:
    """Compare reaction profiles of targets and other drugs with ``min_reports`` or more reports."""
    return compute_profile_similarity(
        read_cases(spark, data_dir), products, min_reports
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Find the most frequent product-reaction pairs across all medications.

    Every corpus row and every duplicate entry counts, as in a warehouse without a product filter.
    Infrequent pairs are pruned rather than estimated with a sketch, so the counts are exact.
    """
    return find_frequent_pairs(read_corpus(spark, data_dir), min_share)
