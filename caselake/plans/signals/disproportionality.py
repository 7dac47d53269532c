"""Disproportionality analysis: find reactions reported more often with one product than others.

Every measure is derived from a 2x2 contingency table of report counts: ``a`` has both the product
and the term, ``b`` only the product, ``c`` only the term and ``d`` neither. Reports with no
products or no terms are excluded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    make_ym_interval,
    max_by,
    sequence,
    size,
    sqrt,
    trunc,
    try_divide,
    when,
    year,
)

from caselake.domain import PLAUSIBLE_YEARS, TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import listed
from caselake.operators.codebook import build_codebooks, tasks_sized_for_codes
from caselake.operators.cooccurrence import Cooccurrence
from caselake.operators.joins import skew_join
from caselake.sources.corpus import get_current_cases, read_cases

PAIR_KEY = ["drug_name", "reaction_term"]
MARGINS = {"with_drug": ["drug_name"], "with_term": ["reaction_term"], "n": []}

_Z_95 = 1.96


def get_eligible_cases(corpus: DataFrame, **columns: Column) -> DataFrame:
    """Return current reports with non-empty ``products`` and ``terms``, plus extra ``columns``.

    ``columns`` may also override those two arrays, for example with dictionary-encoded versions.
    """
    default_columns = {"products": report.products(), "terms": report.terms()}
    cases = get_current_cases(corpus, **(default_columns | columns))
    return cases.filter((size("products") > 0) & (size("terms") > 0))


def sex_and_year_strata() -> dict[str, Column]:
    """Return stratification columns for the common confounders, sex and year received.

    Unknown values form their own stratum.
    """
    return {
        "sex": coalesce(report.valid_sex_code(), lit("")),
        "year": coalesce(year(report.receive_date()), lit(0)),
    }


def _add_contingency_cells(margins: DataFrame) -> DataFrame:
    a, with_drug, with_term, n = map(col, ("a", *MARGINS))
    return margins.withColumns(
        {"b": with_drug - a, "c": with_term - a, "d": n - with_drug - with_term + a}
    )


def _cells(data_type: str) -> list[Column]:
    """Cast the four contingency cells to ``data_type`` so multiplying them does not overflow."""
    return [col(name).cast(data_type) for name in "abcd"]


def compute_pair_measures(corpus: DataFrame, min_reports: int = 3) -> DataFrame:
    """Compute cell counts, PRR, ROR and chi-square for pairs in ``min_reports`` or more reports."""
    drug_codebook, term_codebook = build_codebooks(
        corpus, report.drug_entry_names(), col(report.TERM_PATH)
    )
    cases = get_eligible_cases(
        corpus,
        products=drug_codebook.encode(report.products()),
        terms=term_codebook.encode(report.terms()),
    )
    with tasks_sized_for_codes(corpus.sparkSession):
        cooccurrence = Cooccurrence(
            cases, min_count=min_reports, drug_name="products", reaction_term="terms"
        )
    pairs = cooccurrence.attach(cooccurrence.counts("a", *PAIR_KEY), **MARGINS)
    pairs = term_codebook.decode(
        drug_codebook.decode(pairs, "drug_name"), "reaction_term"
    )
    a, b, c, d = cells = _cells("double")
    odds_ratio = try_divide(a * d, b * c)
    standard_error = sqrt(sum(try_divide(lit(1), cell) for cell in cells))
    margin_product = (a + b) * (c + d) * (a + c) * (b + d)
    return _add_contingency_cells(pairs).select(
        *PAIR_KEY,
        *"abcd",
        try_divide(a / (a + b), try_divide(c, c + d)).alias("prr"),
        odds_ratio.alias("ror"),
        (odds_ratio * exp(-_Z_95 * standard_error)).alias("ror_low95"),
        try_divide(col("n") * (a * d - b * c) ** 2, margin_product).alias("chi_square"),
    )


def compute_adjusted_odds_ratios(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS, min_reports: int = 3
) -> DataFrame:
    """Compute Mantel-Haenszel odds ratios and expected counts, stratified by sex and year."""
    strata = sex_and_year_strata()
    cooccurrence = Cooccurrence(
        get_eligible_cases(corpus, **strata),
        list(strata),
        drug_name=listed("products", products),
        reaction_term="terms",
    )
    # Include every stratum that has the term, since it can contribute even without the pair.
    term_strata = cooccurrence.counts("with_term", "reaction_term")
    pair_strata = skew_join(
        term_strata, _find_frequent_pairs(cooccurrence, min_reports), ["reaction_term"]
    )
    margins = cooccurrence.attach(
        pair_strata, a=PAIR_KEY, with_drug=["drug_name"], n=[]
    )
    (a, b, c, d), n = _cells("double"), col("n")
    by_pair = _add_contingency_cells(margins).groupBy(PAIR_KEY)
    return by_pair.agg(
        F.sum("a").alias("reports"),
        F.sum((a + b) * (a + c) / n).alias("expected"),
        try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_ror"),
    )


def detect_first_signals(
    corpus: DataFrame,
    products: Sequence[str] = TARGET_PRODUCTS,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
    min_reports: int = 3,
    min_ratio: int = 2,
) -> DataFrame:
    """Find the first quarter in which each pair's cumulative counts meet the signal thresholds.

    Pairs that never meet them are omitted.
    """
    cases = get_eligible_cases(corpus, quarter=trunc(report.receive_date(), "quarter"))
    cooccurrence = Cooccurrence(
        cases.filter(year("quarter").between(*years)),
        ["quarter"],
        drug_name=listed("products", products),
        reaction_term="terms",
    )
    # Expand each pair to all quarters: it can become a signal in a quarter where it has no reports.
    start = lit(date(years[0], 1, 1))
    end = lit(date(years[1], 10, 1))
    quarters = explode(sequence(start, end, make_ym_interval(months=lit(3))))
    pair_quarters = _find_frequent_pairs(cooccurrence, min_reports).withColumn(
        "quarter", quarters
    )
    cumulative_window = Window.partitionBy(PAIR_KEY).orderBy("quarter")
    running_totals = cooccurrence.attach(
        pair_quarters, a=PAIR_KEY, **MARGINS
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("a", *MARGINS)}
    )
    a, b, c, d = _cells("decimal(17,0)")
    is_signal = (a >= min_reports) & (c >= 1) & (a * (c + d) >= c * (a + b) * min_ratio)
    by_pair = _add_contingency_cells(running_totals).groupBy(PAIR_KEY)
    summary = by_pair.agg(
        F.min(when(is_signal, col("quarter"))).alias("first_quarter"),
        F.min(when(is_signal, col("a"))).alias("reports_then"),
        F.max("a").alias("reports_now"),
        max_by(is_signal, "quarter").alias("still_signal"),
    )
    return summary.filter(col("first_quarter").isNotNull())


def _find_frequent_pairs(cooccurrence: Cooccurrence, min_reports: int) -> DataFrame:
    pair_totals = (
        cooccurrence.counts("a", *PAIR_KEY).groupBy(PAIR_KEY).agg(F.sum("a").alias("a"))
    )
    return pair_totals.filter(col("a") >= min_reports).select(PAIR_KEY)


def disproportionality_signals(
    spark: SparkSession, data_dir: str, min_reports: int = 3
) -> DataFrame:
    """Screen all product-reaction pairs for disproportionate reporting.

    Returns the proportional reporting ratio (PRR), the reporting odds ratio (ROR) with its lower
    95% confidence bound, and chi-square. A measure is null if its formula divides by zero.
    """
    return compute_pair_measures(read_cases(spark, data_dir), min_reports)


def stratified_signals(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    min_reports: int = 3,
) -> DataFrame:
    """Compute each target product's reporting odds ratios, adjusted for sex and year received."""
    return compute_adjusted_odds_ratios(
        read_cases(spark, data_dir), products, min_reports
    )


def signal_first_detection(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] = TARGET_PRODUCTS,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Find the quarter in which each product-reaction pair first became a signal.

    A signal requires at least three reports to date and a cumulative PRR of at least 2.
    """
    return detect_first_signals(read_cases(spark, data_dir), products, years)
