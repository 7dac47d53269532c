"""Unsupervised models: product clustering by reaction profile and syndrome topic modelling."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    mode,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from caselake.functions import report
from caselake.operators.cooccurrence import Cooccurrence
from caselake.operators.joins import filter_by_allowlist
from caselake.operators.linear_models import (
    bucket_of,
    fit_vectorizer,
    with_hash_buckets,
)
from caselake.operators.ranking import top_k
from caselake.operators.topics import fit_topics
from caselake.sources.corpus import get_current_cases, read_cases
from caselake.sources.tables import read_catalog_brands
from caselake.workspace import run_concurrently, materialize, spread

_SYNDROME_MIX_SCHEMA = "drug_name string, reports bigint, syndrome int, share double, top_terms array<string>"
_KMEANS_STARTS = 3


def build_profile_vectors(
    corpus: DataFrame,
    products: Sequence[str] | DataFrame,
    num_terms: int = 100,
    min_reports: int = 20,
) -> DataFrame:
    """Build a reaction profile for each product with at least ``min_reports`` reports.

    The profile holds the share of the product's reports with each of the top ``num_terms`` terms.
    """
    cases = get_current_cases(corpus, products=report.products(), terms=report.terms())
    cooccurrence = Cooccurrence(cases, drug_name="products", term="terms")
    top_terms = top_k(
        cooccurrence.counts("n", "term"), [desc("n"), "term"], num_terms, "axis"
    ).drop("n")
    counts_by_axis = map_from_entries(collect_list(struct("axis", "n"))).alias(
        "by_axis"
    )
    pair_counts = cooccurrence.counts("n", "drug_name", "term").join(
        broadcast(top_terms), "term"
    )
    report_counts = cooccurrence.counts("reports", "drug_name").filter(
        col("reports") >= min_reports
    )
    profile = transform(
        sequence(lit(1), lit(num_terms)),
        lambda axis: coalesce(try_element_at("by_axis", axis), lit(0)) / col("reports"),
    )
    return (
        filter_by_allowlist(report_counts, "drug_name", products)
        .join(pair_counts.groupBy("drug_name").agg(counts_by_axis), "drug_name", "left")
        .select("drug_name", "reports", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Replace ``profile`` with its k-means ``cluster`` and its ``distance`` to the centroid."""
    points = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if points.isEmpty():
        assigned = points.withColumn("cluster", lit(0))
    else:
        assigned = _fit_best_kmeans(points, clusters, seed).transform(points)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = assigned.join(
        broadcast(assigned.groupBy("cluster").agg(centroid)), "cluster"
    )
    return with_centroids.select(
        "drug_name", "reports", "cluster", distance.alias("distance")
    )


def _fit_best_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model over several seeds, as k-means converges to a local optimum."""

    def fit(run_index: int) -> KMeansModel:
        # The row solver, unlike the block solver, handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=clusters, tol=0.0, maxIter=100, solver="row", predictionCol="cluster"
        )
        return kmeans.setSeed(seed * _KMEANS_STARTS + run_index).fit(points)

    tasks = (partial(fit, run_index) for run_index in range(_KMEANS_STARTS))
    return min(
        run_concurrently(points.sparkSession, *tasks),
        key=lambda m: m.summary.trainingCost,
    )


def estimate_syndrome_mix(
    corpus: DataFrame, syndromes: int = 12, passes: int = 20, seed: int = 0
) -> DataFrame:
    """Estimate each latent syndrome's mean ``share`` per product, skipping reports without terms."""
    cases = get_current_cases(corpus, products=report.products(), terms=report.terms())
    cases = materialize(cases.filter(size("terms") > 0), "cases")
    if cases.isEmpty():
        return corpus.sparkSession.createDataFrame([], _SYNDROME_MIX_SCHEMA)

    bucketed = with_hash_buckets(spread(cases), "terms")
    vocabulary = sorted(fit_vectorizer(bucketed).vocabulary)
    model = fit_topics(bucketed, "buckets", vocabulary, syndromes, passes, seed)

    top_buckets = _get_distinctive_buckets(model.weights, vocabulary)
    top_terms = lit(_map_buckets_to_terms(top_buckets, cases))
    mixes = model.with_mixes(bucketed.select("products", "buckets"), "buckets")
    by_product = mixes.withColumn("drug_name", explode("products")).groupBy("drug_name")
    means = by_product.agg(
        F.count("*").alias("reports"),
        array(*(avg(col("mix")[index]) for index in range(syndromes))).alias("mix"),
    )
    shares = means.select(
        "drug_name", "reports", posexplode("mix").alias("syndrome", "share")
    )
    return shares.withColumn("top_terms", top_terms[col("syndrome")])


def _get_distinctive_buckets(
    weights: np.ndarray, vocabulary: list[str], count: int = 8
) -> list[list[str]]:
    """Return each syndrome's top buckets by KL divergence term, so globally common ones rank low."""
    conditional = weights / weights.sum(axis=0)
    marginal = weights.sum(axis=1) / weights.sum()
    kl_contributions = conditional * np.log(conditional / marginal[:, None])
    top_indices = (-kl_contributions).argsort(axis=0, kind="stable")[:count].T
    return [[vocabulary[index] for index in indices] for indices in top_indices]


def _map_buckets_to_terms(
    top_buckets: list[list[str]], cases: DataFrame
) -> list[list[str]]:
    """Replace each hash bucket with its most frequently reported term."""
    terms = cases.select(explode("terms").alias("term"))
    matching_terms = terms.withColumn("bucket", bucket_of(col("term"))).filter(
        col("bucket").isin([bucket for buckets in top_buckets for bucket in buckets])
    )
    term_by_bucket = dict(
        matching_terms.groupBy("bucket").agg(mode("term", deterministic=True)).collect()
    )
    return [[term_by_bucket[bucket] for bucket in buckets] for buckets in top_buckets]


def product_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 8,
    min_reports: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster catalogue products by their reporting rates for the 100 most common reactions."""
    corpus = read_cases(spark, data_dir)
    brands = read_catalog_brands(spark, data_dir)
    profiles = build_profile_vectors(corpus, brands, min_reports=min_reports)
    return cluster_profiles(profiles, clusters, seed)


def reaction_syndromes(
    spark: SparkSession,
    data_dir: str,
    syndromes: int = 12,
    passes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Discover overlapping syndromes among the reactions and return each product's syndrome mix.

    Uses latent Dirichlet allocation with reports as documents and terms as words, so a term may
    belong to several syndromes. ``top_terms`` describes a syndrome, and each product's shares
    sum to 1. Each of the ``passes`` scans every report. Every product is included, and
    ``reports`` is the sample size behind its mix.
    """
    return estimate_syndrome_mix(read_cases(spark, data_dir), syndromes, passes, seed)
