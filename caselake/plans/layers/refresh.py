"""End-to-end refresh of all layers, and recovery from an interrupted run."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from caselake.domain import PAGE_SIZE, MAX_RECORDS, TARGET_PRODUCTS
from caselake.operators.joins import union_all
from caselake.plans.analysis.reactions import build_profile_matrix
from caselake.plans.layers.gold import GoldBuild, refresh_gold
from caselake.plans.layers.ingest import ingest_reports
from caselake.plans.layers.warehouse import build_lake_with_warehouse, refresh_warehouse
from caselake.sources.documents import read_raw
from caselake.sources.lake import Lake

log = logging.getLogger(__name__)


def count_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each relation."""
    return union_all(
        [
            df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, df in relations.items()
        ]
    )


def finish_refresh(lake: Lake, products: Sequence[str] = TARGET_PRODUCTS) -> list[str]:
    """Rebuild only the layers that are stale relative to their source, and return their names.

    Each release records its source release, so no separate checkpoint is needed.
    """
    rebuilt_layers = []
    if lake.warehouse.notes().get("source") != lake.raw.newest():
        refresh_warehouse(lake, products)
        rebuilt_layers.append("warehouse")
    if lake.gold.notes().get("source") != lake.warehouse.current():
        refresh_gold(lake)
        rebuilt_layers.append("gold")
    return rebuilt_layers


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
    page_size: int = PAGE_SIZE,
    cap: int = MAX_RECORDS,
) -> DataFrame:
    """Refresh raw, warehouse and gold from the response pages and return the reaction profile.

    Each stage reads the previous stage's stored output. A failed stage raises and leaves its own
    layer and downstream layers unchanged. Row counts are logged and written to ``layer_counts``.
    """
    lake = Lake(spark, lake_dir)
    ingest_reports(spark, data_dir, lake.root, page_size, cap)
    refresh_warehouse(lake, products)
    star = refresh_gold(lake)
    counts = lake.table("layer_counts").replace(count_rows(lake.relations()))
    log.info("rows per layer: %s", dict(counts.collect()))
    return build_profile_matrix(star, products)


def resume_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Simulate an interrupted gold build, resume the refresh and return row counts for each layer.

    The two runs share no state except the lake's files. To recover from a real failure, call
    ``finish_refresh`` directly.
    """
    lake = build_lake_with_warehouse(spark, data_dir, lake_dir, products)
    GoldBuild(lake).write_reports()

    reopened_lake = Lake(spark, lake.root)
    finish_refresh(reopened_lake, products)
    return count_rows(
        {**reopened_lake.relations(), "raw_adverse_events": read_raw(spark, data_dir)}
    )
