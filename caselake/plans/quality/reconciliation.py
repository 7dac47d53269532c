"""Post-build warehouse metrics and reconciliation checks between layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from caselake.domain import PLAUSIBLE_YEARS, TARGET_PRODUCTS
from caselake.functions.expressions import total
from caselake.operators.joins import union_all
from caselake.plans.layers.gold import CONFLICT_QUARANTINE, refresh_gold
from caselake.plans.layers.warehouse import build_lake_with_warehouse, warehouse_rows
from caselake.sources.documents import read_raw
from caselake.sources.lake import Lake


def compute_warehouse_metrics(warehouse: DataFrame) -> DataFrame:
    """Compute row count, distinct counts and date range per drug, and overall as drug ``ALL``."""
    # Pre-aggregate by report and by term so that the rollup only processes the summaries.
    keys = "safety_report_id", "reaction_term"
    by_key = warehouse.groupingSets(
        [["drug_name", key] for key in keys], "drug_name", *keys
    )
    summaries = by_key.agg(
        count("*").alias("rows"),
        F.min("receive_date").alias("earliest"),
        F.max("receive_date").alias("latest"),
    )
    # Add an all-null row so that an empty table still gets a total row. It affects no metric.
    padded = summaries.unionByName(
        warehouse.sparkSession.range(1), allowMissingColumns=True
    )
    metrics = padded.rollup("drug_name").agg(
        (grouping("drug_name") == 1).alias("is_total"),
        total(when(col("safety_report_id").isNotNull(), col("rows"))).alias(
            "row_count"
        ),
        count_distinct("safety_report_id").alias("unique_reports"),
        count_distinct("reaction_term").alias("unique_reactions"),
        F.min("earliest").alias("earliest_report"),
        F.max("latest").alias("latest_report"),
    )
    # Only one row per target product remains, so an unpartitioned window is safe.
    window = Window.orderBy(desc("is_total"), desc("row_count"), "drug_name")
    remaining_drug_count = count("drug_name").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    return metrics.filter(col("is_total") | col("drug_name").isNotNull()).select(
        coalesce("drug_name", lit("ALL")).alias("drug_name"),
        (row_number().over(window) - 1).alias("position"),
        "row_count",
        "unique_reports",
        when(col("is_total"), remaining_drug_count).otherwise(1).alias("unique_drugs"),
        "unique_reactions",
        "earliest_report",
        "latest_report",
    )


def reconcile(
    lake: Lake,
    products: Sequence[str] = TARGET_PRODUCTS,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Run six checks on the stored warehouse and gold layers, measuring each table directly."""
    warehouse = lake.warehouse.read()
    star = lake.gold.star()
    row_count = count("*")
    metric_specs = {
        "warehouse": (warehouse, row_count),
        "report_ids": (warehouse, count_distinct("safety_report_id")),
        "stray_dates": (warehouse, count_if(~col("receive_year").between(*years))),
        "drugs": (star.drugs, row_count),
        "reports": (star.reports, row_count),
        "facts": (star.reactions, row_count),
        "view": (star.view(), row_count),
        "quarantined": (lake.gold.table(CONFLICT_QUARANTINE), row_count),
    }
    metric_rows = union_all(
        [
            table.select(lit(name).alias("name"), value.alias("value"))
            for name, (table, value) in metric_specs.items()
        ]
    )
    metrics = {
        name: total(when(col("name") == name, col("value"))) for name in metric_specs
    }
    expected_and_actual = {
        "fact_rows": (metrics["warehouse"], metrics["facts"]),
        "rows_accounted_for": (
            metrics["warehouse"],
            metrics["facts"] + metrics["quarantined"],
        ),
        "view_rows": (metrics["facts"], metrics["view"]),
        "report_rows": (metrics["report_ids"], metrics["reports"]),
        "drug_rows": (lit(len(set(products))), metrics["drugs"]),
        "dates_outside_range": (lit(0), metrics["stray_dates"]),
    }
    checks = [
        struct(
            lit(name).alias("check_name"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
        for name, (expected, actual) in expected_and_actual.items()
    ]
    results = metric_rows.agg(array(*checks).alias("checks")).select(inline("checks"))
    return results.withColumn("passed", col("expected") == col("actual"))


def warehouse_sanity_report(
    spark: SparkSession, data_dir: str, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Return sanity check metrics for the warehouse build, overall and per drug."""
    return compute_warehouse_metrics(
        warehouse_rows(read_raw(spark, data_dir), products)
    )


def layer_reconciliation(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Build the warehouse and gold layers, then reconcile row counts and check plausibility.

    A failed check returns a row with ``passed`` false instead of raising. Quarantined reports fail
    ``fact_rows`` and ``report_rows`` but must never fail ``rows_accounted_for``.
    """
    lake = build_lake_with_warehouse(spark, data_dir, lake_dir, products)
    refresh_gold(lake)
    return reconcile(lake, products)
