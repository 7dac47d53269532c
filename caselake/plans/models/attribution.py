"""Attribution of reactions to individual products, adjusted for co-medication."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from caselake.functions import report
from caselake.functions.expressions import listed
from caselake.operators.cooccurrence import Cooccurrence
from caselake.sources.corpus import get_current_cases, read_cases
from caselake.sources.tables import read_catalog_brands
from caselake.workspace import run_concurrently, materialize


def estimate_excess_rates(
    corpus: DataFrame, products: DataFrame, max_products: int = 10_000
) -> DataFrame:
    """Fit a ridge regression of each reaction term's presence on all ``products`` jointly.

    All terms share one design matrix, so a single Gram matrix of product co-occurrence counts is
    inverted regardless of the number of reports. The inverse is sent to the tasks that solve each
    term. It takes eight bytes per product pair, so ``max_products`` bounds its memory use.
    """
    product_names = sorted(
        name for (name,) in products.dropna().distinct().take(max_products + 1)
    )
    if len(product_names) > max_products:
        raise ValueError(
            f"more than {max_products} products; raise max_products if memory allows"
        )
    cases = get_current_cases(
        corpus, products=listed(report.products(), product_names), terms=report.terms()
    )
    cases = materialize(cases.filter(size("terms") > 0), "cases")
    n_reports = max(cases.count(), 1)
    product_pairs, term_cooccurrence = run_concurrently(
        corpus.sparkSession,
        lambda: Cooccurrence(cases, a="products", b="products")
        .counts("n", "a", "b")
        .toArrow(),
        lambda: Cooccurrence(cases, drug_name="products", reaction_term="terms"),
    )

    def get_product_indices(column: pa.ChunkedArray) -> np.ndarray:
        return np.searchsorted(sorted_names, column.to_pylist())

    sorted_names = np.array(product_names, object)
    gram = np.zeros((len(product_names), len(product_names)))
    gram[
        get_product_indices(product_pairs["a"]), get_product_indices(product_pairs["b"])
    ] = product_pairs["n"].to_numpy()
    # Centring the counts eliminates the unpenalised intercept from the normal equations.
    product_counts = gram.diagonal()
    inverse = _invert_blockwise(
        gram
        - np.outer(product_counts, product_counts) / n_reports
        + np.eye(len(product_names))
    )
    centring_correction = inverse @ product_counts / n_reports

    def solve_term(term_counts: pa.Table) -> pa.Table:
        indices = get_product_indices(term_counts["drug_name"])
        rates = inverse[np.ix_(indices, indices)] @ term_counts["reports"].to_numpy()
        rates -= centring_correction[indices] * term_counts["term_reports"].to_numpy()
        return term_counts.drop_columns("term_reports").append_column(
            "excess_rate", [rates]
        )

    pairs = term_cooccurrence.counts("reports", "drug_name", "reaction_term")
    pairs = term_cooccurrence.attach(
        pairs, drug_reports=["drug_name"], term_reports=["reaction_term"]
    )
    base_schema = (
        "drug_name string, reaction_term string, reports long, drug_reports long"
    )
    return pairs.groupBy("reaction_term").applyInArrow(
        solve_term, f"{base_schema}, excess_rate double"
    )


def _invert_blockwise(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by recursive block inversion using the Schur complement.

    One large call to LAPACK can stall for minutes when its threads compete with Spark for cores.
    """
    if len(matrix) <= 80:
        return np.linalg.inv(matrix)
    half = len(matrix) // 2
    a_inv = _invert_blockwise(matrix[:half, :half])
    b = matrix[:half, half:]
    a_inv_b = a_inv @ b
    schur_inv = _invert_blockwise(matrix[half:, half:] - b.T @ a_inv_b)
    top_right = -a_inv_b @ schur_inv
    return np.block(
        [[a_inv - top_right @ a_inv_b.T, top_right], [top_right.T, schur_inv]]
    )


def comedication_adjusted_profile(
    spark: SparkSession, data_dir: str, max_products: int = 10_000
) -> DataFrame:
    """Estimate each catalogue product's reaction profile, adjusted for co-reported drugs.

    ``excess_rate`` is the increase in the probability that a report has the term when it lists
    the product, holding all other products fixed. It is near zero for a product that is
    associated with the term only through co-medication.
    """
    return estimate_excess_rates(
        read_cases(spark, data_dir), read_catalog_brands(spark, data_dir), max_products
    )
