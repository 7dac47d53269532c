"""Diffs between two published releases of the gold layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from caselake.domain import TARGET_PRODUCTS
from caselake.functions.expressions import percentage, timestamp_ntz_literal
from caselake.operators.joins import skew_join, union_all
from caselake.plans.layers.gold import refresh_gold
from caselake.plans.layers.warehouse import warehouse_rows
from caselake.sources.documents import read_raw
from caselake.sources.lake import Lake
from caselake.sources.releases import NotPublished
from caselake.star import VIEW_NAME
from caselake.workspace import materialize

_SIDES = "before", "after"
_PAIR_KEY = ["drug_name", "reaction_term"]


def diff_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two analysis views by drug and reaction term.

    Returns row counts, percentages and the number of reports added and removed. The views are
    unioned and aggregated rather than joined, and surrogate keys are ignored.
    """
    combined = union_all(
        [df.withColumn("side", lit(side)) for side, df in zip(_SIDES, (before, after))]
    )
    counts = (count_if(col("side") == side).alias(side) for side in _SIDES)
    by_report = combined.groupBy(*_PAIR_KEY, "safety_report_id").agg(*counts)
    by_pair = by_report.groupBy(_PAIR_KEY).agg(
        *(F.sum(side).alias(f"rows_{side}") for side in _SIDES),
        count_if(col("before") == 0).alias("reports_added"),
        count_if(col("after") == 0).alias("reports_removed"),
    )
    pairs = materialize(by_pair, "pairs")
    totals = pairs.groupBy("drug_name").agg(
        *(F.sum(f"rows_{side}").alias(side) for side in _SIDES)
    )
    return skew_join(pairs, totals, ["drug_name"]).select(
        *_PAIR_KEY,
        *(f"rows_{side}" for side in _SIDES),
        *(percentage(f"rows_{side}", side).alias(f"pct_{side}") for side in _SIDES),
        "reports_added",
        "reports_removed",
    )


def compare_releases(lake: Lake, before: str, after: str) -> DataFrame:
    """Register the views of two published releases and compare them with :func:`diff_views`."""
    if unpublished := {before, after}.difference(lake.gold.published()):
        raise NotPublished(f"{lake.gold.root} has no release {min(unpublished)}")
    releases = zip(_SIDES, (before, after))
    views = (
        lake.gold.star(release).register(f"{VIEW_NAME}_{side}")
        for side, release in releases
    )
    return diff_views(*views)


def compare_gold_releases(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: str = "2024-01-01",
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Publish gold from the loads before ``cutoff``, then from all loads, and return the diff.

    A later load can also remove a report by introducing conflicting values. The comparison runs
    in a new session given only the lake's path, as an analyst would run it.
    """
    lake, releases = Lake(spark, lake_dir), []
    all_rows = warehouse_rows(read_raw(spark, data_dir), products)
    for snapshot in (
        all_rows.filter(col("loaded_at") < timestamp_ntz_literal(cutoff)),
        all_rows,
    ):
        lake.warehouse.replace(
            snapshot, source=lake.raw.newest() if snapshot is all_rows else None
        )
        refresh_gold(lake)
        releases.append(lake.gold.current())
    reopened_lake = Lake(spark.newSession(), lake.root)
    changes = reopened_lake.table("gold_changes").replace(
        compare_releases(reopened_lake, *releases)
    )
    return lake.table("gold_changes", changes.schema).read()
