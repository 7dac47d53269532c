"""The gold layer: the warehouse normalised into a star schema with validated constraints."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, row_number, when

from caselake.domain import TARGET_PRODUCTS
from caselake.operators.joins import lookup_join, skew_join
from caselake.operators.numbering import number_rows
from caselake.operators.ranking import ascending
from caselake.plans.layers.warehouse import (
    get_drug_descriptions,
    build_lake_with_warehouse,
)
from caselake.schemas import GOLD_REPORTS
from caselake.sources.lake import Lake
from caselake.star import Star
from caselake.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

CONFLICT_QUARANTINE = "quarantine/conflicting_reports"

_REPORT_KEY = ["safety_report_id"]
_REPORT_ATTRIBUTES = [
    "receive_date",
    "source_country",
    "seriousness",
    "patient_age",
    "patient_sex",
]
_FACT_ORDER = ["safety_report_id", "drug_name", "reaction_term", "drug_indication"]


def summarize_reports(warehouse: DataFrame) -> DataFrame:
    """Materialise the row ``count`` per combination of report and drug attributes.

    Conflict detection and the dimension tables are derived from this summary.
    """
    drug_columns = "drug_name", "generic_name", "manufacturer_name"
    return materialize(
        warehouse.groupBy(*GOLD_REPORTS.names, *drug_columns).count(), "report-summary"
    )


def conflicting_reports(summary: DataFrame) -> DataFrame:
    """Return the report ids whose rows in :func:`summarize_reports` have conflicting attributes.

    ``variants`` counts the distinct attribute combinations, and ``differing`` lists the attributes
    that conflict. Null counts as a distinct value.
    """

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    differing = concat_ws(
        ",", *(when(has_conflict(name), name) for name in _REPORT_ATTRIBUTES)
    )
    variants = summary.groupBy(*_REPORT_KEY, *_REPORT_ATTRIBUTES).agg(
        F.sum("count").alias("count")
    )
    by_report = variants.groupBy(_REPORT_KEY).agg(
        count("*").alias("variants"),
        F.sum("count").alias("warehouse_rows"),
        differing.alias("differing"),
    )
    return by_report.filter(col("variants") > 1)


class GoldBuild:
    """A single write-audit-publish build of the gold layer from the lake's stored warehouse.

    Tables are written to a draft release that readers cannot see. Only ``finish`` publishes, and
    only after the written tables pass validation, so a build can be safely aborted at any point.
    """

    def __init__(self, lake: Lake):
        self.gold = lake.gold
        self.source = lake.warehouse.current()
        self.release = lake.gold.draft()
        self.warehouse = lake.warehouse.read(self.source)
        summary = summarize_reports(self.warehouse)
        self.conflict_details = conflicting_reports(summary)
        self.conflicts = materialize(
            self.conflict_details.select(_REPORT_KEY), "conflicts"
        )
        self.accepted = skew_join(summary, self.conflicts, _REPORT_KEY, "left_anti")

    def write_reports(self) -> DataFrame:
        """Write and return the report dimension."""
        reports = self.accepted.select(GOLD_REPORTS.names).distinct()
        return self.gold.write(self.release, "gold_reports", reports)

    def write_quarantine(self) -> None:
        """Write all warehouse rows of the conflicting reports to the quarantine table."""
        conflicting_rows = lookup_join(
            self.warehouse, self.conflicts, _REPORT_KEY, "left_semi"
        )
        self.gold.write(self.release, CONFLICT_QUARANTINE, conflicting_rows)

    def write_drugs(self) -> DataFrame:
        """Write and return the drug dimension, with ``drug_id`` assigned from 1 in name order."""
        drugs = get_drug_descriptions(self.accepted)
        # The warehouse only holds the few listed products, so an unpartitioned window is safe.
        drug_id = row_number().over(Window.orderBy("drug_name"))
        return self.gold.write(
            self.release, "gold_drugs", drugs.withColumn("drug_id", drug_id)
        )

    def number_facts(self) -> DataFrame:
        """Return the accepted warehouse rows with a consecutive ``reaction_id`` starting at 1."""
        accepted = lookup_join(self.warehouse, self.conflicts, _REPORT_KEY, "left_anti")
        return number_rows(
            accepted.select(_FACT_ORDER), ascending(*_FACT_ORDER), "reaction_id"
        )

    def finish(self) -> Star:
        """Write all tables, validate the stored data, publish it and register the analysis view."""
        tasks = (
            self.number_facts,
            self.write_drugs,
            self.write_reports,
            self.write_quarantine,
        )
        facts, drugs, _, _ = run_concurrently(self.gold.spark, *tasks)
        self.gold.write(
            self.release, "gold_reactions", lookup_join(facts, drugs, ["drug_name"])
        )
        self.gold.publish(self.release, source=self.source)
        star = self.gold.star(self.release)
        star.register()
        return star


def refresh_gold(lake: Lake) -> Star:
    """Rebuild the gold layer from the stored warehouse, quarantining conflicting reports."""
    return GoldBuild(lake).finish()


def refresh_gold_strictly(lake: Lake) -> DataFrame:
    """Rebuild the gold layer unless a report conflicts. Return the conflicts, empty on success."""
    build = GoldBuild(lake)
    conflicts_table = lake.quarantine("gold_refusals")
    conflicts = conflicts_table.replace(build.conflict_details)
    if conflicts.isEmpty():
        build.finish()
    else:
        log.warning(
            "gold was not published: reports break the key; see %s",
            conflicts_table.root,
        )
    return conflicts


def build_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Build the warehouse, normalise it into a validated star schema and return the analysis view.

    A report with conflicting date, country, seriousness, age or sex values cannot be reduced to
    one row in the report dimension, so all its rows are quarantined.
    """
    return refresh_gold(
        build_lake_with_warehouse(spark, data_dir, lake_dir, products)
    ).view()


def build_gold_strict(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Build the gold layer only if no reports conflict, and return any conflicting reports.

    An empty result means that gold was published. Otherwise any existing gold layer is unchanged.
    """
    return refresh_gold_strictly(
        build_lake_with_warehouse(spark, data_dir, lake_dir, products)
    )


def _build_gold_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[GoldBuild], DataFrame],
) -> DataFrame:
    published = Lake(spark, data_dir).gold
    if published.exists():
        return published.table(name)
    return build(GoldBuild(build_lake_with_warehouse(spark, data_dir)))


def gold_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published drug dimension in ``data_dir``, or build it from the raw layer."""
    return _build_gold_table(spark, data_dir, "gold_drugs", GoldBuild.write_drugs)


def gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published report dimension in ``data_dir``, or build it from the raw layer."""
    return _build_gold_table(spark, data_dir, "gold_reports", GoldBuild.write_reports)


def gold_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published fact table in ``data_dir``, or build it from the raw layer."""
    return _build_gold_table(
        spark, data_dir, "gold_reactions", lambda build: build.finish().reactions
    )
