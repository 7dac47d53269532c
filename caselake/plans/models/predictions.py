"""Seriousness prediction and age imputation. Models train on earlier reports and score the rest."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    least,
    lit,
    upper,
)

from caselake.domain import PLAUSIBLE_AGES
from caselake.functions import report
from caselake.functions.expressions import prefix_with_tag
from caselake.operators.linear_models import predict_from_tokens
from caselake.sources.corpus import get_current_cases, read_cases
from caselake.workspace import materialize

DEFAULT_CUTOFF = "2024-01-01"


def _build_tokens(
    array_features: dict[str, Column], scalar_features: dict[str, Column]
) -> Column:
    """Build one token per array element and per scalar feature. A null scalar also gets a token."""
    scalar_tokens = [
        concat_ws(":", lit(name), value) for name, value in scalar_features.items()
    ]
    return concat(
        array(*scalar_tokens),
        *(prefix_with_tag(name, values) for name, values in array_features.items())
    )


def _origin() -> dict[str, Column]:
    return {"sex": report.valid_sex_code(), "country": upper("primarysourcecountry")}


def seriousness_scores(
    corpus: DataFrame, cutoff: str = DEFAULT_CUTOFF, penalty: float = 3.0
) -> DataFrame:
    """Predict the probability that each report received on or after ``cutoff`` is serious."""
    tokens = _build_tokens(
        {"term": report.terms(), "drug": report.products()},
        {**_origin(), "decade": floor(report.age_in_years() / 10)},
    )
    cases = get_current_cases(
        corpus,
        received=report.receive_date(),
        label=report.serious_flag(),
        tokens=tokens,
    )
    cases = materialize(cases, "cases")
    is_new = col("received") >= date.fromisoformat(cutoff)
    training = cases.filter(~is_new & col("label").isNotNull())
    scored = predict_from_tokens(
        training, cases.filter(is_new), True, penalty, default=0.5
    )
    return scored.select(
        "safety_report_id", "label", col("prediction").alias("probability")
    )


def estimated_ages(
    corpus: DataFrame, cutoff: str = DEFAULT_CUTOFF, penalty: float = 100.0
) -> DataFrame:
    """Train on reports with a known age received before ``cutoff`` and predict all other ages."""
    tokens = _build_tokens(
        {
            "term": report.terms(),
            "drug": report.products(),
            "for": report.indications(),
        },
        _origin(),
    )
    cases = get_current_cases(
        corpus,
        received=report.receive_date(),
        label=report.age_in_years(),
        tokens=tokens,
    )
    cases = materialize(cases, "cases")
    is_before_cutoff = (col("received") < date.fromisoformat(cutoff)).eqNullSafe(True)
    is_training = is_before_cutoff & col("label").isNotNull()
    min_age, max_age = map(float, PLAUSIBLE_AGES)
    scored = predict_from_tokens(
        cases.filter(is_training),
        cases.filter(~is_training),
        False,
        penalty,
        default=(min_age + max_age) / 2,
    )
    return scored.select(
        "safety_report_id",
        col("label").alias("known_age"),
        least(greatest("prediction", lit(min_age)), lit(max_age)).alias(
            "predicted_age"
        ),
    )


def seriousness_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which new reports are serious, for triage.

    Trains a logistic regression on the reactions, drugs, age, sex and country of reports before
    ``cutoff``. Later reports' ``label`` is returned for evaluation but never used for training.
    """
    return seriousness_scores(read_cases(spark, data_dir), cutoff)


def age_imputation(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Impute missing patient ages by ridge regression on drugs, indications and reactions.

    Reports on or after ``cutoff`` are scored even if their age is known, to measure holdout error.
    """
    return estimated_ages(read_cases(spark, data_dir), cutoff)
