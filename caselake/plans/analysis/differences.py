"""Pairwise significance tests for differences between products' reaction profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from caselake.domain import TARGET_PRODUCTS
from caselake.functions.distributions import fisher_p_value
from caselake.functions.expressions import total
from caselake.operators.joins import filter_by_allowlist, skew_join
from caselake.operators.numbering import (
    with_following_min,
    number_rows,
    range_partition,
)
from caselake.sources.lake import read_star
from caselake.star import Star
from caselake.workspace import materialize

_REPORT_KEY = "safety_report_id"
_DRUG_PAIR_KEY = ["drug_a", "drug_b"]
_MIN_P_VALUE = 1e-300


def compare_product_pairs(
    star: Star, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Return the 2x2 contingency table and Fisher ``p_value`` for each product pair and term."""
    target_rows = filter_by_allowlist(
        star.tally("drug_name", "reaction_term"), "drug_name", products
    )
    mentions = materialize(target_rows.drop("view_rows").distinct(), "mentions")
    # The sets contain only allowlisted products, so they stay small however large a report is.
    drug_sets = mentions.groupBy(_REPORT_KEY).agg(
        sort_array(collect_set("drug_name")).alias("taken")
    )

    def count_by_drug_pair(reports: DataFrame, prefix: str, *keys: str) -> DataFrame:
        """Count each drug's reports against every comparator product that they do not list."""
        drug = col("drug_name")
        comparator = col("rival")
        comparators = explode(array_except(lit(list(products)), "taken"))
        comparisons = (
            reports.groupBy(drug, "taken", *keys)
            .count()
            .withColumn("rival", comparators)
        )
        pair = least(drug, comparator).alias("drug_a"), greatest(
            drug, comparator
        ).alias("drug_b")
        return comparisons.groupBy(*pair, *keys).agg(
            total(when(drug < comparator, col("count"))).alias(f"{prefix}_a"),
            total(when(drug > comparator, col("count"))).alias(f"{prefix}_b"),
        )

    pair_totals = count_by_drug_pair(
        drug_sets.withColumn("drug_name", explode("taken")), "total"
    )
    term_counts = count_by_drug_pair(
        skew_join(mentions.dropna(), drug_sets, [_REPORT_KEY]),
        "reports",
        "reaction_term",
    )
    contingency_df = skew_join(
        term_counts, pair_totals.filter(least("total_a", "total_b") > 0), _DRUG_PAIR_KEY
    )
    count_cols = [
        col(f"{prefix}_{side}") for side in "ab" for prefix in ("reports", "total")
    ]
    p_value = greatest(fisher_p_value(*count_cols), lit(_MIN_P_VALUE))
    return contingency_df.select(
        *_DRUG_PAIR_KEY, "reaction_term", *count_cols, p_value.alias("p_value")
    )


def add_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows."""
    tests = materialize(tests, "tests")
    ranked = number_rows(tests, ["p_value"], "rank").withColumn("family", lit(0))
    scaled_p = col("p_value") * tests.count() / col("rank")
    with_min = with_following_min(
        range_partition(ranked, ["family", "rank"]), "family", scaled_p, "later"
    )
    return with_min.select(*tests.columns, least(scaled_p, "later").alias("q_value"))


def profile_difference_tests(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Compare each pair of products on every reaction, controlling the false discovery rate.

    Reports that list both products are excluded from that comparison, so the groups are
    independent. Of the rows with ``q_value`` up to 0.05, at most about 5% are false positives.
    """
    return add_q_values(compare_product_pairs(read_star(spark, data_dir), products))
