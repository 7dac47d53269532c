"""Reaction co-occurrence, frequent itemsets and rollups over the term hierarchy."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    transform,
    trim,
    upper,
)

from caselake.functions import report
from caselake.functions.expressions import total
from caselake.operators.graphs import ancestor_closure
from caselake.operators.itemsets import find_frequent_itemsets, build_weighted_baskets
from caselake.operators.joins import skew_join, union_all
from caselake.sources.corpus import get_current_cases, read_cases
from caselake.sources.tables import read_table
from caselake.workspace import materialize


def compute_term_associations(corpus: DataFrame, min_reports: int = 5) -> DataFrame:
    """Compute lift and Jaccard index for term pairs that share at least ``min_reports`` reports."""
    baskets = build_weighted_baskets(
        get_current_cases(corpus, terms=report.terms()), "terms"
    )
    terms, pairs = find_frequent_itemsets(baskets, min_reports, max_size=2)
    pairs = pairs.toDF("term_a", "term_b", "shared_reports")
    for side in "ab":
        pairs = skew_join(
            pairs, terms.toDF(f"term_{side}", f"reports_{side}"), [f"term_{side}"]
        )
    count_columns = ("shared_reports", "reports_a", "reports_b")
    count_ab, count_a, count_b = (col(name).cast("double") for name in count_columns)
    total_reports = baskets.agg(F.sum("support")).scalar()
    return pairs.select(
        "term_a",
        "term_b",
        *count_columns,
        (count_ab * total_reports / (count_a * count_b)).alias("lift"),
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
    )


def find_frequent_term_sets(
    corpus: DataFrame,
    min_reports: int = 5,
    min_share: float = 0.0005,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` terms that meet both ``min_reports`` and ``min_share``."""
    cases = get_current_cases(
        corpus, terms=report.terms(), serious=report.is_serious().cast("int")
    )
    baskets = build_weighted_baskets(cases, "terms", ["serious"])
    total_reports = baskets.agg(total("support")).first()[0]
    min_support = max(min_reports, math.ceil(total_reports * Fraction(str(min_share))))
    itemsets_by_size = find_frequent_itemsets(baskets, min_support, max_size)
    return union_all(
        [
            itemsets.select(
                array(*itemsets.columns[:size]).alias("terms"),
                lit(size).alias("set_size"),
                col("support").alias("reports"),
                (col("support") / total_reports).alias("support"),
                col("serious").alias("serious_reports"),
            )
            for size, itemsets in enumerate(itemsets_by_size[1:], start=2)
        ]
    )


def _normalize_join_key(name: Column | str) -> Column:
    return upper(trim(name))


def find_unmatched_terms(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return terms missing from the dictionary, with report count and earliest receive date."""
    cases = get_current_cases(
        corpus, terms=report.terms(), received=report.receive_date()
    )
    by_term = cases.withColumn("reaction_term", explode("terms")).groupBy(
        "reaction_term"
    )
    counts = by_term.agg(
        count("*").alias("reports"), F.min("received").alias("first_received")
    )
    return counts.join(
        dictionary,
        _normalize_join_key("reaction_term") == _normalize_join_key("term_name"),
        "anti",
    )


def roll_up_reports_by_term(corpus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each dictionary term's depth and distinct report count, including its descendants."""
    closure = ancestor_closure(dictionary.select("term_id", "parent_id"))
    names = dictionary.select(
        col("term_id").alias("node"), _normalize_join_key("term_name").alias("name")
    )
    ancestors = skew_join(closure, names, ["node"]).select(
        "name", col("ancestor").alias("term_id")
    )

    cases = get_current_cases(
        corpus, terms=report.terms(), is_serious=report.is_serious()
    )
    mentions = cases.withColumn(
        "name", explode(transform("terms", _normalize_join_key))
    )
    report_ancestors = skew_join(
        mentions, materialize(ancestors.distinct(), "reach"), ["name"]
    )
    counts = (
        report_ancestors.select("safety_report_id", "is_serious", "term_id")
        .distinct()
        .groupBy("term_id")
        .agg(
            count("*").alias("reports"), count_if("is_serious").alias("serious_reports")
        )
    )
    depths = closure.groupBy(col("node").alias("term_id")).agg(
        (count("*") - 1).cast("int").alias("depth")
    )
    terms_with_depth = dictionary.select("term_id", "term_name").join(depths, "term_id")
    return terms_with_depth.join(counts, "term_id", "left").fillna(
        0, ["reports", "serious_reports"]
    )


def reaction_pairs(
    spark: SparkSession, data_dir: str, min_reports: int = 5
) -> DataFrame:
    """Measure pairwise reaction co-occurrence across all products."""
    return compute_term_associations(read_cases(spark, data_dir), min_reports)


def frequent_reaction_sets(
    spark: SparkSession,
    data_dir: str,
    min_reports: int = 5,
    min_share: float = 0.0005,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of reactions and count the serious reports for each.

    ``support`` is the itemset's share of the reports that have at least one term.
    """
    return find_frequent_term_sets(
        read_cases(spark, data_dir), min_reports, min_share, max_size
    )


def reaction_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reactions through the term hierarchy, counting each report once per ancestor term.

    Reported terms are matched to dictionary names ignoring case and leading or trailing spaces.
    """
    dictionary = read_table(spark, data_dir, "reaction_terms")
    return roll_up_reports_by_term(read_cases(spark, data_dir), dictionary)


def unlisted_reaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported terms that are missing from the dictionary and so excluded from the rollup."""
    dictionary = read_table(spark, data_dir, "reaction_terms")
    return find_unmatched_terms(read_cases(spark, data_dir), dictionary)
