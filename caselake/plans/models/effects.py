"""Odds ratios of a serious report for each product, adjusted for confounders."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    count,
    exp,
    explode,
    lit,
    when,
)

from caselake.domain import FEMALE, TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import listed
from caselake.sources.corpus import get_current_cases, read_cases
from caselake.workspace import materialize

_EFFECTS_SCHEMA = pa.schema(
    {"feature": pa.string(), "reports": pa.int64(), "odds_ratio": pa.float64()}
)


def _confounders() -> dict[str, Column]:
    age = report.age_in_years()
    return {
        "female": col("patient.patientsex") == FEMALE,
        "us": col("primarysourcecountry") == "US",
        "age_65_plus": age >= 65,
        "age_unknown": age.isNull(),
    }


def estimate_seriousness_odds(
    corpus: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Return each feature's odds ratio, or no rows unless both outcome classes are present.

    All features are binary, so the outcome counts per feature pattern are sufficient statistics.
    Spark aggregates them from the corpus in one pass, giving at most 192 rows for four products.
    """
    confounders = _confounders()
    targets = listed(report.products(), products)
    cases = get_current_cases(
        corpus, outcome=report.serious_flag(), targets=targets, **confounders
    )
    features = {
        "intercept": lit(True),
        **{product: array_contains("targets", product) for product in products},
        **{name: col(name).eqNullSafe(True) for name in confounders},
    }
    active_indices = array(
        *(when(is_active, index) for index, is_active in enumerate(features.values()))
    )
    by_pattern = cases.dropna(subset="outcome").groupBy(
        array_compact(active_indices).alias("active")
    )
    pattern_counts = by_pattern.agg(
        count("*").alias("trials"), F.sum("outcome").alias("successes")
    )
    patterns = materialize(pattern_counts, "patterns")

    by_feature = patterns.withColumn("place", explode("active")).groupBy("place")
    report_counts, serious_counts = np.zeros((2, len(features)), np.int64)
    for index, trials, successes in by_feature.sum("trials", "successes").collect():
        report_counts[index], serious_counts[index] = trials, successes
    effects = _EFFECTS_SCHEMA.empty_table()
    if 0 < serious_counts[0] < report_counts[0]:
        odds_ratios = np.exp(fit_ridge_logistic(patterns, len(features)))
        effects = pa.table(
            [list(features), report_counts, odds_ratios], schema=_EFFECTS_SCHEMA
        )
    return corpus.sparkSession.createDataFrame(effects)


def fit_ridge_logistic(patterns: DataFrame, n_features: int) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method.

    Minimises the log loss plus half the sum of squared coefficients, excluding the intercept at
    index 0. ``patterns`` holds the ``active`` feature indices, ``trials`` and ``successes``. Spark
    sums the gradient and Hessian over any number of patterns, so only a feature-by-feature matrix
    is collected to the driver. Steps are scaled so that no coefficient changes by more than 1.
    """
    penalty = np.diag([0.0] + [1.0] * (n_features - 1))
    coefficients = np.zeros(n_features)
    for _ in range(500):
        gradient = penalty @ coefficients
        hessian = penalty.copy()
        for row, column, gradient_term, hessian_term in _compute_derivatives(
            patterns, coefficients
        ).collect():
            hessian[row, column] += hessian_term
            gradient[row] += gradient_term if row == column else 0.0
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        coefficients -= step / max(1.0, step_norm)
        if step_norm < 1e-7:
            return coefficients
    raise ArithmeticError("the logistic regression did not converge")


def _compute_derivatives(patterns: DataFrame, coefficients: np.ndarray) -> DataFrame:
    weights = lit(coefficients)
    log_odds = aggregate("active", lit(0.0), lambda acc, index: acc + weights[index])
    probability = col("chance")
    trials = col("trials")
    return (
        patterns.withColumn("chance", 1 / (1 + exp(-log_odds)))
        .withColumn("row", explode("active"))
        .withColumn("column", explode("active"))
        .groupBy("row", "column")
        .agg(
            F.sum(trials * probability - col("successes")),
            F.sum(trials * probability * (1 - probability)),
        )
    )


def adjusted_seriousness_effects(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Estimate each target product's odds of a serious report, adjusted for age, sex and country.

    A small ridge penalty keeps the estimate finite for a product with very few reports.
    """
    return estimate_seriousness_odds(read_cases(spark, data_dir), products)
