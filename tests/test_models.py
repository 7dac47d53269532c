"""Tests for model accuracy on held-out data, recovery of known synthetic structure and edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    sequence,
    transform,
    trim,
    when,
)

from caselake import jobs
from caselake.operators.gamma_poisson import GammaMixture, fit_prior
from caselake.operators.linear_models import predict_from_tokens
from caselake.plans.models.effects import estimate_seriousness_odds
from caselake.plans.models.groupings import estimate_syndrome_mix
from caselake.plans.models.predictions import estimated_ages, seriousness_scores
from caselake.plans.shared_sql import BRANDS, CASES_CTES
from caselake.sources.corpus import read_corpus
from tests.builders import count_rows, make_corpus_df, report
from tests.cross_check import run_sql


def query_cases(data_dir, query):
    return run_sql(data_dir, f"WITH {CASES_CTES} {query}")[1]


def test_seriousness_model_meets_auc_threshold_on_held_out_reports(spark, sample_dir):
    scores = jobs.seriousness_model(spark, sample_dir).toPandas()
    holdout_rows = query_cases(
        sample_dir, "SELECT id FROM cases WHERE year(received) >= 2024"
    )
    assert sorted(scores.safety_report_id) == sorted(
        report_id for (report_id,) in holdout_rows
    )
    assert scores.probability.between(0, 1).all()
    positive_scores, negative_scores = (
        scores.probability[scores.label == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_age_imputation_beats_median_baseline_on_held_out_reports(spark, sample_dir):
    ages = jobs.age_imputation(spark, sample_dir).toPandas()
    train_filter = "coalesce(year(received) < 2024 AND age IS NOT NULL, false)"
    ((median_age, non_train_count),) = query_cases(
        sample_dir,
        f"SELECT median(age) FILTER ({train_filter}), count_if(NOT {train_filter}) FROM cases",
    )
    assert len(ages) == non_train_count and ages.predicted_age.between(0, 120).all()
    mae = (ages.known_age - ages.predicted_age).abs().mean()
    assert mae <= 0.85 * (ages.known_age - median_age).abs().mean()


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root):
    corpus_df = read_corpus(spark, str(data_root / "sf0.001"))
    is_holdout = trim("receivedate") >= "2024"
    altered_age = when(is_holdout, "99").otherwise(col("patient.patientonsetage"))
    altered_age_df = corpus_df.withColumn(
        "patient", col("patient").withField("patientonsetage", altered_age)
    )
    altered_serious_df = corpus_df.withColumn(
        "serious", when(is_holdout, "1").otherwise(col("serious"))
    )
    for predict, altered_df in (
        (seriousness_scores, altered_serious_df),
        (estimated_ages, altered_age_df),
    ):
        before, after = (
            {
                report_id: prediction
                for report_id, _, prediction in predict(df).collect()
            }
            for df in (corpus_df, altered_df)
        )
        assert after == pytest.approx(before, rel=1e-4)


def test_single_class_input_gives_constant_prediction_and_no_effects(spark):
    corpus_df = make_corpus_df(
        spark, [report("1"), report("2", [], [], receivedate="20240601")]
    )
    assert count_rows(seriousness_scores(corpus_df)) == {("2", 1, 1.0): 1}
    assert estimate_seriousness_odds(corpus_df).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_effects_minimise_l2_regularised_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    feature_conditions = {
        "intercept": "true",
        **{
            name: f"'{name}' IN products"
            for name in ("XYREM", "XYWAV", "WAKIX", "SUNOSI")
        },
        "female": "patient.patientsex = '2'",
        "us": "primarysourcecountry = 'US'",
        "age_65_plus": "age >= 65",
        "age_unknown": "age IS NULL",
    }
    features_sql = ", ".join(
        f"coalesce({condition}, false)" for condition in feature_conditions.values()
    )
    rows = query_cases(
        data_dir,
        f"SELECT is_serious, {features_sql} FROM cases WHERE serious IN ('1', '2')",
    )
    labels = np.array(rows, float)[:, 0]
    design_matrix = np.array(rows, float)[:, 1:]

    effects = (
        jobs.adjusted_seriousness_effects(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    effects = effects.loc[list(feature_conditions)]
    coefficients = np.log(effects.odds_ratio.to_numpy())
    residuals = 1 / (1 + np.exp(-design_matrix @ coefficients)) - labels
    assert np.abs(design_matrix.T @ residuals + [0, *coefficients[1:]]).max() < 1e-7
    assert effects.reports.tolist() == design_matrix.sum(axis=0).tolist()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_excess_rates_match_dense_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cases = query_cases(
        data_dir, "SELECT products, terms FROM cases WHERE len(terms) > 0"
    )
    design_matrix, outcomes = (
        pd.DataFrame([dict.fromkeys(items, 1.0) for items in column]).fillna(0)
        for column in zip(*cases)
    )
    design_matrix = design_matrix.filter(
        [brand for (brand,) in run_sql(data_dir, BRANDS)[1]]
    ).assign(base=1.0)
    cooccurrences = design_matrix.T @ outcomes
    ridge_penalty = np.diag(design_matrix.columns != "base")
    rates = cooccurrences * 0 + np.linalg.solve(
        design_matrix.T @ design_matrix + ridge_penalty, cooccurrences
    )

    actual_rows = jobs.comedication_adjusted_profile(spark, data_dir).collect()
    assert len(actual_rows) == np.count_nonzero(cooccurrences.drop("base"))
    report_counts = design_matrix.sum()
    for drug, term, *metrics in actual_rows:
        expected = (
            cooccurrences.at[drug, term],
            report_counts[drug],
            rates.at[drug, term],
        )
        assert metrics == pytest.approx(expected, abs=1e-9)


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample_dir):
    cases = query_cases(sample_dir, "SELECT products, terms FROM cases")
    term_counts = Counter(term for _, terms in cases for term in terms)
    top_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[:100]
    vectors_by_brand = {brand: [] for (brand,) in run_sql(sample_dir, BRANDS)[1]}
    for products, terms in cases:
        for name in vectors_by_brand.keys() & products:
            vectors_by_brand[name].append([term in terms for term in top_terms])

    actual = jobs.product_profile_clusters(spark, sample_dir).toPandas()
    report_counts = {
        name: len(vectors)
        for name, vectors in vectors_by_brand.items()
        if len(vectors) >= 20
    }
    assert dict(zip(actual.drug_name, actual.reports)) == report_counts
    assert set(actual.cluster) == set(range(8))
    profiles = np.array(
        [np.mean(vectors_by_brand[name], axis=0) for name in actual.drug_name]
    )
    centroids = np.array(
        [profiles[actual.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (actual.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_syndrome_mix_recovers_synthetic_syndromes(spark):
    rng = random.Random(2)
    terms_by_syndrome = {
        name: [f"{name} {n}" for n in range(8)] for name in ("SKIN", "GUT", "SLEEP")
    }
    documents = []
    for report_id in range(600):
        syndrome = rng.choice(sorted(terms_by_syndrome))
        drugs = [syndrome] if syndrome == "SLEEP" else [syndrome, "BOTH"]
        documents.append(
            report(str(report_id), drugs, rng.sample(terms_by_syndrome[syndrome], 5))
        )
    documents.append(report("once", ["RARE"], ["Seen once"]))
    syndrome_mix = estimate_syndrome_mix(
        make_corpus_df(spark, documents), syndromes=4
    ).toPandas()

    assert set(syndrome_mix.drug_name) == {*terms_by_syndrome, "BOTH", "RARE"}
    assert syndrome_mix.groupby("drug_name").share.sum().to_numpy() == pytest.approx(1)
    syndrome_mix["theme"] = [terms[0].split()[0] for terms in syndrome_mix.top_terms]
    shares = syndrome_mix.groupby(["drug_name", "theme"]).share.sum()
    assert all(shares[name, name] > 0.8 for name in terms_by_syndrome)
    assert shares["BOTH", "SKIN"] > 0.35 and shares["BOTH", "GUT"] > 0.35


PRIOR = GammaMixture(np.array([0.1, 0.9]), np.array([0.8, 6.0]), np.array([0.1, 6.0]))


def test_posterior_matches_numerical_integration():
    ratio_grid = np.exp(np.linspace(-15, 9, 400_001))
    prior_density = sum(
        weight
        * rate**shape
        / math.gamma(shape)
        * ratio_grid**shape
        * np.exp(-rate * ratio_grid)
        for weight, shape, rate in zip(PRIOR.weights, PRIOR.shapes, PRIOR.rates)
    )
    cells = np.array([(1, 0.001), (1, 30), (3, 0.5), (20, 2), (5000, 4000)])
    for (observed, expected), actual in zip(
        cells, PRIOR.posterior(*cells.T).to_numpy()
    ):
        log_likelihood = observed * np.log(ratio_grid) - ratio_grid * expected
        posterior_mass = prior_density * np.exp(log_likelihood - log_likelihood.max())
        posterior_mass /= posterior_mass.sum()
        bounds = ratio_grid[np.searchsorted(posterior_mass.cumsum(), [0.05, 0.95])]
        assert actual == pytest.approx(
            [np.exp(posterior_mass @ np.log(ratio_grid)), *bounds], rel=0.01
        )


def test_fitted_prior_gives_calibrated_credible_intervals(spark):
    rng = np.random.default_rng(4)
    component = rng.choice(2, 60_000, p=PRIOR.weights)
    cells = pd.DataFrame(
        {"ratio": rng.gamma(PRIOR.shapes[component], 1 / PRIOR.rates[component])}
    )
    cells["expected"] = rng.lognormal(-1, 1.5, len(cells))
    cells["observed"] = rng.poisson(cells.ratio * cells.expected)
    cells = cells[cells.observed > 0]

    prior = fit_prior(spark.createDataFrame(cells), "observed", "expected")
    assert sorted(prior.weights) == pytest.approx(PRIOR.weights, abs=0.03)
    scores = prior.posterior(cells.observed.to_numpy(float), cells.expected.to_numpy())
    true_ratios = cells.ratio.to_numpy()
    assert (
        (scores.eb05 < true_ratios) & (true_ratios < scores.eb95)
    ).mean() == pytest.approx(0.9, abs=0.02)


def test_expected_counts_sum_over_strata_and_rare_pairs_are_shrunk(spark, sample_dir):
    sql = """, used AS (
            SELECT id, products, terms, concat(
                if(patient.patientsex IN ('1', '2'), patient.patientsex, NULL), '/',
                if(year(received) BETWEEN 2000 AND 2025, (2025 - year(received)) // 5, NULL)) AS s
            FROM cases WHERE len(products) > 0 AND len(terms) > 0)
        SELECT term, sum(has_drug), sum(rate) FROM (
            SELECT unnest(terms) AS term, ('XYREM' IN products)::INTEGER AS has_drug,
                avg(has_drug) OVER (PARTITION BY s) AS rate FROM used)
        GROUP BY term HAVING sum(has_drug) > 0"""
    scores = jobs.shrunk_signal_scores(spark, sample_dir).toPandas()
    xyrem_scores = scores[scores.drug_name == "XYREM"]
    assert dict(
        zip(
            zip(xyrem_scores.reaction_term, xyrem_scores.reports), xyrem_scores.expected
        )
    ) == pytest.approx(
        {
            (term, observed): expected
            for term, observed, expected in query_cases(sample_dir, sql)
        }
    )
    single_report_pairs = scores[scores.reports == 1]
    assert (
        single_report_pairs.raw_ratio > 10
    ).any() and not single_report_pairs.is_signal.any()
    assert scores.is_signal.any()


def compute_all_pair_weights(records, model):
    total_weights = 0
    for field, level_weights in model.weights.items():
        values = records[field]
        if field in ("products", "terms"):
            multi_hot = (
                pd.get_dummies(values.explode()).groupby(level=0).sum().to_numpy(float)
            )
            intersections = multi_hot @ multi_hot.T
            sizes = values.map(len).replace(0, np.nan).to_numpy()
            distances = 1 - intersections / (sizes[:, None] + sizes - intersections)
        else:
            is_categorical = field in ("sex", "country")
            numeric_values = (
                values.rank(method="dense") if is_categorical else values
            ).to_numpy(float)
            distances = abs(numeric_values[:, None] - numeric_values)
        thresholds = sorted(
            float(level.split()[1]) for level in level_weights if level != "apart"
        )
        weights = [
            *(level_weights[f"within {threshold:g}"] for threshold in thresholds),
            level_weights.get("apart", 0),
        ]
        total_weights += np.select(
            [distances <= threshold for threshold in (*thresholds, np.inf)], weights
        )
    return total_weights


def test_rarest_token_in_large_vocabulary_affects_prediction(spark):
    common_tokens = transform(
        sequence(lit(1), lit(100)), lambda n: concat_ws("-", "id", n)
    )
    background_df = spark.range(700).select(
        common_tokens.alias("tokens"), explode(lit([0, 1])).alias("label")
    )
    train_df = background_df.union(spark.createDataFrame([(["rare"], 1)]))
    test_df = spark.createDataFrame([(["rare"],), (["new"],)], "tokens array<string>")
    scored_df = predict_from_tokens(train_df, test_df, True, penalty=1.0, default=0.5)
    probabilities = {
        tokens[0]: probability for tokens, probability in scored_df.collect()
    }
    assert probabilities["rare"] > probabilities["new"] + 0.05
