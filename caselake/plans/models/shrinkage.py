"""Signal scores with empirical Bayes shrinkage, to limit false positives from low-count pairs."""

import logging
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, coalesce, col, floor, lit, when

from caselake.domain import PLAUSIBLE_YEARS, SEX_LABELS
from caselake.functions import report
from caselake.functions.expressions import total
from caselake.operators.cooccurrence import Cooccurrence
from caselake.operators.gamma_poisson import fit_prior, posterior_ratio
from caselake.operators.joins import skew_join
from caselake.plans.signals.disproportionality import PAIR_KEY, get_eligible_cases
from caselake.sources.corpus import read_cases
from caselake.workspace import materialize, spread

log = logging.getLogger(__name__)

_PERIOD_YEARS = 5
_NUM_PERIODS = (PLAUSIBLE_YEARS[1] - PLAUSIBLE_YEARS[0]) // _PERIOD_YEARS + 2
_NUM_STRATA = (len(SEX_LABELS) + 1) * _NUM_PERIODS


def _stratum_id() -> Column:
    """Encode sex and five-year period as one id below ``_NUM_STRATA``. For each, 0 is unknown."""
    year = F.year(report.receive_date())
    period = floor((PLAUSIBLE_YEARS[1] - year) / _PERIOD_YEARS) + 1
    sex = coalesce(
        array_position(lit(list(SEX_LABELS)), report.valid_sex_code()), lit(0)
    )
    return sex * _NUM_PERIODS + when(year.between(*PLAUSIBLE_YEARS), period).otherwise(
        0
    )


def compute_observed_and_expected(corpus: DataFrame) -> DataFrame:
    """Compute each observed pair's ``reports`` and its ``expected`` count under independence.

    The expected count is the dot product of the product's counts and the term's rates by stratum.
    """
    cases = get_eligible_cases(corpus, stratum=_stratum_id())
    cooccurrence = Cooccurrence(
        cases, ["stratum"], drug_name="products", reaction_term="terms"
    )

    def sum_by_stratum(value: Column) -> Column:
        return array(
            *(total(when(col("stratum") == s, value)) for s in range(_NUM_STRATA))
        )

    drug_counts = cooccurrence.counts("m", "drug_name").groupBy("drug_name")
    drug_counts = drug_counts.agg(sum_by_stratum(col("m")).alias("volumes"))
    rates = cooccurrence.attach(
        cooccurrence.counts("m", "reaction_term"), n=[]
    ).groupBy("reaction_term")
    rates = rates.agg(sum_by_stratum(col("m") / col("n")).alias("rates"))
    pairs = (
        cooccurrence.counts("m", *PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(F.sum("m").alias("reports"))
    )
    expected = reduce(
        add, (col("volumes")[s] * col("rates")[s] for s in range(_NUM_STRATA))
    )
    joined = skew_join(
        skew_join(pairs, drug_counts, ["drug_name"]), rates, ["reaction_term"]
    )
    return joined.select(*PAIR_KEY, "reports", expected.alias("expected"))


def compute_shrinkage_scores(corpus: DataFrame, signal_ratio: float = 2.0) -> DataFrame:
    """Compute raw and shrunk observed-to-expected ratios for every observed pair."""
    pair_counts = materialize(compute_observed_and_expected(corpus), "pairs")
    prior = fit_prior(pair_counts, "reports", "expected")
    log.info("learned prior: %s", prior)
    scored = spread(pair_counts).withColumn(
        "score", posterior_ratio(prior, "reports", "expected")
    )
    return scored.select(
        *pair_counts.columns,
        (col("reports") / col("expected")).alias("raw_ratio"),
        "score.*",
        (col("score.eb05") >= signal_ratio).alias("is_signal"),
    )


def shrunk_signal_scores(
    spark: SparkSession, data_dir: str, signal_ratio: float = 2.0
) -> DataFrame:
    """Score all product-reaction pairs by their observed-to-expected ratio, with shrinkage.

    ``ebgm`` is the ratio shrunk using a two-component prior fitted to all pairs, and ``eb05`` to
    ``eb95`` is its 90% credible interval. ``is_signal`` is true when ``eb05`` is at least
    ``signal_ratio``. Expected counts are stratified by sex and five-year period.
    """
    return compute_shrinkage_scores(read_cases(spark, data_dir), signal_ratio)
