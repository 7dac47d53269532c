"""Product comparisons by reaction: rankings, crosstabs and profiles.

Product columns use the lowercased product name. Terms are compared as exact strings, and ranking
ties are broken by term in ascending order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping,
    inline,
    lit,
    nullif,
    row_number,
    trim,
    upper,
    when,
)

from caselake.domain import TARGET_PRODUCTS
from caselake.functions.expressions import percentage, round_half_even, total
from caselake.operators.ranking import ascending, top_k
from caselake.operators.subtotals import with_subtotals
from caselake.sources.lake import read_star
from caselake.star import VIEW_COLUMNS, Star
from caselake.workspace import materialize


def get_top_terms(
    counts: DataFrame, weight_col: str, products: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` non-null terms by the sum of ``weight_col``.

    ``counts`` must also have ``drug_name`` and ``reaction_term``. The result has ``reaction_rank``,
    ``reaction_term``, its ``overall`` weight and two arrays of weights ordered like ``products``:
    ``with_term`` for this term, and ``in_all`` for all terms, including null.
    """
    per_term = counts.rollup("reaction_term").agg(
        (grouping("reaction_term") == 1).alias("is_total"),
        F.sum(weight_col).alias("overall"),
        array(*(_sum_for_product(product, weight_col) for product in products)).alias(
            "with_term"
        ),
    )
    return _rank_terms_with_total(per_term, k)


def _sum_for_product(product: str, weight_col: str) -> Column:
    return total(when(col("drug_name") == product, col(weight_col)))


def _add_total_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its term, and once flagged ``is_total`` for the rollup."""
    return with_subtotals(df, "reaction_term").withColumn(
        "is_total", col("rolled_up") == 1
    )


def _rank_terms_with_total(per_term: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms with the grand total attached as ``in_all``.

    The total goes through the top-k as rank 0, so the input is aggregated only once.
    """
    candidates = per_term.filter(col("is_total") | col("reaction_term").isNotNull())
    order_by = [desc("is_total"), desc("overall"), "reaction_term"]
    ranked = top_k(candidates, order_by, k + 1, "place").select(
        (col("place") - 1).alias("reaction_rank"),
        "reaction_term",
        "overall",
        "with_term",
        first("with_term").over(Window.orderBy("place")).alias("in_all"),
    )
    return ranked.filter(col("reaction_rank") > 0)


def unpivot_profile(
    top_terms: DataFrame, products: Sequence[str], count_col: str, total_col: str
) -> DataFrame:
    """Unpivot ``get_top_terms`` output to one row per term and product with a nonzero total."""
    product_counts = arrays_zip(
        lit(list(products)).alias("drug_name"), "with_term", "in_all"
    )
    rows = top_terms.select("reaction_term", "reaction_rank", inline(product_counts))
    return rows.filter(col("in_all") > 0).select(
        "reaction_term",
        "drug_name",
        "reaction_rank",
        col("with_term").alias(count_col),
        col("in_all").alias(total_col),
        percentage("with_term", "in_all").alias("pct"),
    )


def build_profile_matrix(
    star: Star,
    products: Sequence[str] = TARGET_PRODUCTS,
    k: int = 10,
    digits: int | None = 1,
) -> DataFrame:
    """Pivot the top ``k`` terms by product, as a percentage of each product's view rows."""
    top_terms = get_top_terms(
        star.tally("drug_name", "reaction_term"), "view_rows", products, k
    )

    def product_pct(index: int) -> Column:
        pct = percentage(col("with_term")[index], col("in_all")[index])
        has_any_term = F.max(col("with_term")[index]).over(Window.partitionBy()) > 0
        return when(
            has_any_term, pct if digits is None else round_half_even(pct, digits)
        )

    product_cols = [
        product_pct(index).alias(product.lower())
        for index, product in enumerate(products)
    ]
    return top_terms.select("reaction_rank", "reaction_term", *product_cols)


def build_count_matrix(
    star: Star, products: Sequence[str] = TARGET_PRODUCTS, k: int = 10
) -> DataFrame:
    """Pivot the top ``k`` terms by product, as view row counts."""
    top_terms = get_top_terms(
        star.tally("drug_name", "reaction_term"), "view_rows", products, k
    )
    return top_terms.select(
        "reaction_rank",
        "reaction_term",
        col("overall").alias("total_rows"),
        *(
            col("with_term")[index].alias(name.lower())
            for index, name in enumerate(products)
        ),
    )


def get_most_common_terms(star: Star, k: int = 10) -> DataFrame:
    """Return ``reaction_rank`` and ``reaction_term`` for the top ``k`` non-null terms by view rows."""
    counts = star.tally("reaction_term").dropna().groupBy("reaction_term")
    counts = counts.agg(F.sum("view_rows").alias("n"))
    return top_k(counts, [desc("n"), "reaction_term"], k, "reaction_rank").drop("n")


def get_top_term_rows(star: Star, k: int = 10) -> DataFrame:
    """Return the view rows of the top ``k`` terms, each with the rank of its term."""
    top_terms = broadcast(materialize(get_most_common_terms(star, k), "terms"))
    facts = star.reactions.join(top_terms, "reaction_term", "left_semi")
    rows = replace(star, reactions=facts).view().join(top_terms, "reaction_term")
    return rows.select("reaction_rank", *VIEW_COLUMNS)


def build_year_matrix(
    star: Star, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Count view rows by year received, with one column per product."""
    rows = star.tally("receive_year", "drug_name").dropna()
    product_cols = [
        _sum_for_product(product, "view_rows").alias(product.lower())
        for product in products
    ]
    return rows.groupBy("receive_year").agg(*product_cols)


def rank_terms_for_product(star: Star, product: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms by view row count for one product."""
    rows = star.tally("drug_name", "reaction_term").filter(col("drug_name") == product)
    counts = rows.groupBy("drug_name", "reaction_term").agg(
        F.sum("view_rows").alias("n")
    )
    return top_k(counts, [desc("n"), *ascending("reaction_term")], k, "reaction_rank")


def pair_counts(star: Star) -> DataFrame:
    """Count view rows and distinct reports per drug and term, with the share of the drug's rows."""
    group_cols = ["drug_name", "reaction_term"]
    counts = star.tally(*group_cols).groupBy(group_cols)
    counts = counts.agg(
        F.sum("view_rows").alias("n"),
        count_distinct("safety_report_id").alias("reports"),
    )
    drug_total = F.sum("n").over(Window.partitionBy("drug_name"))
    return counts.withColumn("pct_of_drug", percentage("n", drug_total))


def compute_report_shares(
    star: Star, products: Sequence[str] = TARGET_PRODUCTS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms by distinct reports, as a percentage of each product's reports."""
    drug = col("drug_name")
    rows = star.tally("drug_name", "reaction_term").filter(drug.isin(list(products)))
    product_flags = array(*(bool_or(drug == product) for product in products)).alias(
        "names"
    )
    mentions = (
        _add_total_rows(rows)
        .groupBy("safety_report_id", "is_total", "reaction_term")
        .agg(product_flags)
    )
    per_term = mentions.groupBy("is_total", "reaction_term").agg(
        count("*").alias("overall"),
        array(*(count_if(col("names")[i]) for i in range(len(products)))).alias(
            "with_term"
        ),
    )
    return unpivot_profile(
        _rank_terms_with_total(per_term, k), products, "reports", "drug_reports"
    )


def rank_terms_by_indication(star: Star, k: int = 3) -> DataFrame:
    """Return the top ``k`` terms by distinct reports for each drug and normalized indication."""
    indication = nullif(upper(trim("drug_indication")), lit(""))
    normalized_star = replace(
        star, reactions=star.reactions.withColumn("indication", indication)
    )
    group_cols = ["drug_name", "indication"]
    rows = normalized_star.tally(*group_cols, "reaction_term").filter(
        col("drug_name").isNotNull()
    )
    by_term = _add_total_rows(rows).groupBy(*group_cols, "is_total", "reaction_term")
    counts = by_term.agg(count_distinct("safety_report_id").alias("reports"))
    # Window partitions are bounded by the term dictionary: the group total, then one row per term.
    rank_window = Window.partitionBy(group_cols).orderBy(
        desc("is_total"), desc("reports"), "reaction_term"
    )
    ranked = counts.filter(col("is_total") | col("reaction_term").isNotNull()).select(
        *group_cols,
        (row_number().over(rank_window) - 1).alias("reaction_rank"),
        "reaction_term",
        "reports",
        first("reports").over(rank_window).alias("indication_reports"),
    )
    top_terms = ranked.filter(col("reaction_rank").between(1, k))
    return top_terms.withColumn("share", col("reports") / col("indication_reports"))


def reaction_profile(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    k: int = 10,
    digits: int | None = 1,
) -> DataFrame:
    """Return the percentage of each product's rows for each of the most common reactions.

    Percentages make products of very different volume comparable. Rows with a null term count in
    the denominator. A product that has none of the terms gets an all-null column. Set ``digits``
    to None to disable rounding.
    """
    return build_profile_matrix(read_star(spark, data_dir), products, k, digits)


def pivot_reaction_drug(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    k: int = 10,
) -> DataFrame:
    """List the most common reactions over all drugs with their row counts for each product."""
    return build_count_matrix(read_star(spark, data_dir), products, k)


def top_reaction_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return all view rows for the most common reactions, as a drill-down from the profile."""
    return get_top_term_rows(read_star(spark, data_dir), k)


def pivot_year_drug(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Cross-tabulate reaction rows by year received and product. Empty cells are 0."""
    return build_year_matrix(read_star(spark, data_dir), products)


def top_reactions_for_drug(
    spark: SparkSession, data_dir: str, product: str = TARGET_PRODUCTS[0], k: int = 10
) -> DataFrame:
    """Rank the most common reactions of one product. Null terms are ranked as their own group."""
    return rank_terms_for_product(read_star(spark, data_dir), product, k)


def drug_reaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct reports for every product and reaction pair, including null keys."""
    return pair_counts(read_star(spark, data_dir))


def report_level_profile(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    k: int = 10,
) -> DataFrame:
    """Return the share of each product's reports that mention each top reaction.

    Unlike ``reaction_profile``, this is not biased by reports that list a drug many times.
    """
    return compute_report_shares(read_star(spark, data_dir), products, k)


def indication_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top reactions for each product and indication."""
    return rank_terms_by_indication(read_star(spark, data_dir), k)
