"""The stored corpus of typed reports: one row per delivery of a report version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    explode,
    flatten,
    lit,
    max_by,
    size,
    struct,
    transform,
)

from caselake.functions import report
from caselake.functions.cleaning import words
from caselake.operators.joins import filter_by_allowlist
from caselake.schemas import SAFETY_REPORTS
from caselake.sources import files
from caselake.sources.releases import StoredTable
from caselake.sources.tables import read_table

CURRENT_REPORTS = "current_reports"
# Marker column added only by :func:`read_cases`, when the rows are already deduplicated.
_IS_CURRENT_COLUMN = "_is_current"


def read_corpus(spark: SparkSession, data_dir: str, *paths: str) -> DataFrame:
    """Read ``safety_reports`` with its declared nested schema, optionally pruned to ``paths``."""
    return read_table(spark, data_dir, "safety_reports", *paths)


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input to :func:`get_current_cases` for jobs that need only current versions.

    Prefers the corpus in ``data_dir``, which cannot be stale. If a lake has no corpus, falls back
    to its published ``current_reports`` table, so that many jobs share one deduplication pass.
    """
    current_table = StoredTable(spark, f"{data_dir}/{CURRENT_REPORTS}", SAFETY_REPORTS)
    if current_table.exists() and not files.list_matching_paths(
        spark, str(data_dir), "safety_reports*"
    ):
        return current_table.read().withColumn(_IS_CURRENT_COLUMN, lit(True))
    return read_corpus(spark, data_dir)


def search(corpus: DataFrame, terms: Sequence[str] | DataFrame) -> DataFrame:
    """Return each corpus row once per term that matches a whole word in one of its drug names.

    Adds ``search_term`` and ``matching_entries``. Matching is case-insensitive, but a DataFrame of
    terms must already be uppercase. Drug names are tokenized and each token is looked up in
    ``terms``, so the cost does not grow with the number of terms.
    """
    if not isinstance(terms, DataFrame):
        terms = [term.upper() for term in terms]
    drug_names = array_compact(col(report.PRODUCT_PATH))
    tokens = flatten(transform(drug_names, lambda name: array_distinct(words(name))))
    candidates = corpus.withColumn("mentions", tokens).withColumn(
        "search_term", explode(array_distinct("mentions"))
    )
    other_tokens = array_remove("mentions", col("search_term"))
    return (
        filter_by_allowlist(candidates, "search_term", terms)
        .withColumn("matching_entries", size("mentions") - size(other_tokens))
        .drop("mentions")
    )


def get_current_cases(corpus: DataFrame, **fields: Column) -> DataFrame:
    """Deduplicate to one row per report id, with ``fields`` computed from its current version.

    The fields are projected before the shuffle and versions are partially aggregated map-side,
    which keeps the shuffle small and avoids skew from reports with many deliveries. Already
    deduplicated rows from :func:`read_cases` skip the shuffle entirely.
    """
    fields_struct = struct(*(column.alias(name) for name, column in fields.items()))
    versions = corpus.filter(col("safetyreportid").isNotNull()).select(
        col("safetyreportid").alias("safety_report_id"),
        fields_struct.alias("fields"),
        report.precedence().alias("precedence"),
    )
    if _IS_CURRENT_COLUMN in corpus.columns:
        return versions.select("safety_report_id", "fields.*")
    latest = max_by("fields", "precedence").alias("fields")
    return (
        versions.groupBy("safety_report_id")
        .agg(latest)
        .select("safety_report_id", "fields.*")
    )
