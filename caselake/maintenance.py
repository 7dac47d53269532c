"""Maintenance commands for individual lake layers. Each returns a DataFrame to display."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caselake.domain import PAGE_SIZE, MAX_RECORDS, TARGET_PRODUCTS
from caselake.operators.constraints import ConstraintViolation
from caselake.plans.cases.case_star import CaseStar
from caselake.plans.layers.backups import restore_from_archive, restore_from_files
from caselake.plans.layers.gold import refresh_gold, refresh_gold_strictly
from caselake.plans.layers.ingest import FAILED_PULLS, ingest_pages, land_new_pull
from caselake.plans.layers.refresh import finish_refresh
from caselake.plans.layers.release_changes import compare_releases
from caselake.plans.layers.warehouse import refresh_warehouse
from caselake.plans.quality.reconciliation import reconcile, compute_warehouse_metrics
from caselake.sources.archive import read_backup_folder
from caselake.sources.lake import Lake
from caselake.sources.service import HttpTransport

__all__ = [
    "pull",
    "restore",
    "warehouse",
    "gold",
    "resume",
    "check",
    "sql",
    "releases",
    "compare",
    "superseded",
]


def pull(
    spark: SparkSession,
    lake_dir: str,
    url: str,
    terms: Sequence[str] = TARGET_PRODUCTS,
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
    connections: int = 4,
) -> DataFrame:
    """Fetch records for the search terms from ``url``, archive them and overwrite the raw layer.

    If the service rejects any request, the command fails and the raw layer is left unchanged.
    """
    lake = Lake(spark, lake_dir)
    pages = land_new_pull(lake, HttpTransport(url), terms, page_size, cap, connections)
    records = ingest_pages(lake, pages, page_size, cap)
    failure = lake.quarantine(FAILED_PULLS).read().first()
    if failure:
        raise ConnectionError(
            f"the fetch of {failure.search_term} ended with {failure.outcome}"
        )
    return records.groupBy("search_term").count()


def restore(
    spark: SparkSession, lake_dir: str, backup_dir: str | None = None
) -> DataFrame:
    """Restore the raw layer from the lake's archive, or from a directory of JSON array files."""
    lake = Lake(spark, lake_dir)
    if backup_dir:
        records = restore_from_files(lake, read_backup_folder(spark, backup_dir))
    else:
        records = restore_from_archive(lake)
    return records.groupBy("search_term").count()


def warehouse(
    spark: SparkSession, lake_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Rebuild the warehouse from the stored raw layer and return its metrics."""
    return compute_warehouse_metrics(refresh_warehouse(Lake(spark, lake_dir), products))


def gold(spark: SparkSession, lake_dir: str, strict: bool = False) -> DataFrame:
    """Rebuild the gold layer from the stored warehouse and return its drug dimension.

    With ``strict``, conflicting reports fail the command instead of being quarantined.
    """
    lake = Lake(spark, lake_dir)
    if not strict:
        return refresh_gold(lake).drugs
    sample_ids = [row.safety_report_id for row in refresh_gold_strictly(lake).take(5)]
    if sample_ids:
        raise ConstraintViolation(
            f"reports break the report key, for example {sample_ids}"
        )
    return lake.gold.star().drugs


def resume(
    spark: SparkSession, lake_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Rebuild the layers left stale by an interrupted refresh, then reconcile the result."""
    finish_refresh(Lake(spark, lake_dir), products)
    return check(spark, lake_dir, products)


def check(
    spark: SparkSession, lake_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Reconcile the stored warehouse with the stored gold layer."""
    return reconcile(Lake(spark, lake_dir), products)


def sql(spark: SparkSession, lake_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query with the published layers registered as views."""
    Lake(spark, lake_dir).register_views()
    return spark.sql(query)


def releases(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the published releases of the gold layer, oldest first."""
    rows = [(name,) for name in Lake(spark, lake_dir).gold.published()]
    return spark.createDataFrame(rows, "release string")


def compare(spark: SparkSession, lake_dir: str, before: str, after: str) -> DataFrame:
    """Show how reports and reaction profiles changed between two gold releases."""
    return compare_releases(Lake(spark, lake_dir), before, after)


def superseded(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List each layer's superseded and unpublished folders, for a retention policy to expire."""
    lake = Lake(spark, lake_dir)
    folders = []
    star_layers = lake.gold, lake.loaded_star, CaseStar(lake)
    for layer in (lake.pages, lake.archive, lake.raw, lake.warehouse, *star_layers):
        folders += [(folder, "replaced") for folder in layer.superseded()]
        folders += [(folder, "unpublished") for folder in layer.unpublished()]
    return spark.createDataFrame(folders, "folder string, state string")
