"""Co-medication analysis: drugs reported with a target product, and their reaction rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    size,
    try_divide,
)

from caselake.domain import (
    CONCOMITANT_DRUG,
    INTERACTING_DRUG,
    SUSPECT_DRUG,
    TARGET_PRODUCTS,
)
from caselake.functions import report
from caselake.functions.cleaning import label
from caselake.functions.expressions import listed
from caselake.operators.codebook import build_codebooks, tasks_sized_for_codes
from caselake.operators.cooccurrence import Cooccurrence
from caselake.operators.ranking import top_k_per_group
from caselake.sources.corpus import get_current_cases, read_cases

_ROLES = {
    "suspect": SUSPECT_DRUG,
    "concomitant": CONCOMITANT_DRUG,
    "interacting": INTERACTING_DRUG,
}


def rank_comedications(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS, k: int = 20
) -> DataFrame:
    """Return the top ``k`` co-reported drugs for each of ``products``, by shared report count."""
    cases = get_current_cases(corpus, products=report.products()).filter(
        size("products") > 0
    )
    cooccurrence = Cooccurrence(
        cases, drug_name=listed("products", products), other_drug="products"
    )
    pair_counts = cooccurrence.counts("shared_reports", "drug_name", "other_drug")
    top_pairs = top_k_per_group(
        pair_counts.filter(col("drug_name") != col("other_drug")),
        ["drug_name"],
        [desc("shared_reports"), "other_drug"],
        k,
        "comedication_rank",
    )
    share = col("shared_reports") / col("with_target")
    return cooccurrence.attach(
        top_pairs, with_target=["drug_name"], with_other=["other_drug"], n=[]
    ).select(
        "drug_name",
        "comedication_rank",
        "other_drug",
        "shared_reports",
        share.alias("share"),
        (share / (col("with_other") / col("n"))).alias("lift"),
    )


def compute_combination_rates(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS, min_reports: int = 3
) -> DataFrame:
    """Compute each term's reporting rate for a target and another drug, combined and alone."""
    drug_codebook, term_codebook = build_codebooks(
        corpus, report.drug_entry_names(), col(report.TERM_PATH)
    )
    cases = get_current_cases(
        corpus,
        products=drug_codebook.encode(report.products()),
        terms=term_codebook.encode(report.terms()),
    )
    target_names_by_code = drug_codebook.excerpt(products)
    targets = listed("products", list(target_names_by_code))
    with tasks_sized_for_codes(corpus.sparkSession):
        cooccurrence = Cooccurrence(
            cases.filter(size("terms") > 0),
            min_count=min_reports,
            drug_name=targets,
            other_drug=array_except("products", targets),
            reaction_term="terms",
        )
    counts = cooccurrence.attach(
        cooccurrence.counts("reports", *cooccurrence.dimensions),
        pair_reports=["drug_name", "other_drug"],
        target=["drug_name"],
        target_with_term=["drug_name", "reaction_term"],
        other_with_term=["other_drug", "reaction_term"],
        other=["other_drug"],
    )
    counts = term_codebook.decode(
        drug_codebook.decode(counts, "other_drug"), "reaction_term"
    )
    counts = counts.withColumn(
        "drug_name", label(col("drug_name"), target_names_by_code)
    )

    def single_drug_rate(side: str) -> Column:
        with_term = col(f"{side}_with_term") - col("reports")
        return try_divide(with_term, col(side) - col("pair_reports"))

    rate_both = col("reports") / col("pair_reports")
    max_single_drug_rate = greatest(
        single_drug_rate("target"), single_drug_rate("other")
    )
    return counts.select(
        *cooccurrence.dimensions,
        "reports",
        "pair_reports",
        rate_both.alias("rate_both"),
        single_drug_rate("target").alias("rate_target_only"),
        single_drug_rate("other").alias("rate_other_only"),
        try_divide(rate_both, max_single_drug_rate).alias("rate_ratio"),
    )


def count_reports_by_role(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Count each product's reports, in total and with at least one drug entry in each role."""
    entries = arrays_zip(
        report.drug_entry_names().alias("drug_name"),
        col("patient.drug.drugcharacterization").alias("role"),
    )
    mentions = get_current_cases(corpus, entries=entries).select("*", inline("entries"))
    role_flags = (
        mentions.filter(col("drug_name").isin(list(products)))
        .groupBy("safety_report_id", "drug_name")
        .agg(
            *(bool_or(col("role") == code).alias(role) for role, code in _ROLES.items())
        )
    )
    counts = role_flags.groupBy("drug_name").agg(
        count("*").alias("reports"),
        *(count_if(role).alias(f"as_{role}") for role in _ROLES),
    )
    return counts.withColumn("suspect_share", col("as_suspect") / col("reports"))


def drug_role_shares(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Count how often each target product is reported as suspect, concomitant or interacting.

    The warehouse pairs a product with a report's reactions regardless of its role.
    """
    return count_reports_by_role(read_cases(spark, data_dir), products)


def comedication_ranking(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    k: int = 20,
) -> DataFrame:
    """Rank the medications most often reported together with each target product.

    ``lift`` compares their ``share`` of the target's reports with their share of all reports.
    """
    return rank_comedications(read_cases(spark, data_dir), products, k)


def interaction_screen(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    min_reports: int = 3,
) -> DataFrame:
    """Screen for potential drug-drug interactions between target products and other drugs.

    A ``rate_ratio`` above 1 means the reaction is reported at a higher rate with both drugs than
    with either alone.
    """
    return compute_combination_rates(read_cases(spark, data_dir), products, min_reports)
