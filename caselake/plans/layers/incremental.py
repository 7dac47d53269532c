"""Incremental batch updates that avoid full table rebuilds. Every step is idempotent."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, lit, struct
from pyspark.sql.types import BinaryType, StructField, StructType

from caselake.domain import TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import digest, timestamp_ntz_literal
from caselake.operators.joins import skew_join, union_all
from caselake.operators.numbering import number_rows
from caselake.plans.layers.warehouse import (
    WAREHOUSE_PATHS,
    get_drug_descriptions,
    flatten_reports,
)
from caselake.schemas import BIGINT, INT, TEXT, WAREHOUSE, conform_to_schema, record
from caselake.sources.corpus import read_corpus
from caselake.sources.documents import parse_reports, read_raw
from caselake.sources.lake import Lake
from caselake.sources.releases import KeyedTable, PartitionedTable
from caselake.workspace import materialize

DEFAULT_CUTOFFS = ("2020-01-01", "2024-01-01")

_REPORT_KEY = ["safety_report_id"]
_REPORT_LOAD_KEY = [*_REPORT_KEY, "loaded_at"]
_RECORD_KEY = [*_REPORT_LOAD_KEY, "record_digest"]


def split_by_time(
    df: DataFrame, column: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches, starting a new one at each ascending cutoff."""
    batches = []
    for start, end in pairwise([None, *cutoffs, None]):
        batch = df.filter(col(column) >= timestamp_ntz_literal(start)) if start else df
        batches.append(
            batch.filter(col(column) < timestamp_ntz_literal(end)) if end else batch
        )
    return batches


class MergedWarehouse:
    """A warehouse that stores only the deduplicated records of each report's latest load.

    Each record also writes a marker row with a null drug name. Markers detect replayed records
    and act as tombstones, so an older load cannot restore a report whose rows were deleted.
    """

    SCHEMA = StructType([*WAREHOUSE, StructField("record_digest", BinaryType())])

    def __init__(self, lake: Lake, products: Sequence[str] = TARGET_PRODUCTS):
        self.table = KeyedTable(
            lake.spark, lake.path("merged_warehouse"), self.SCHEMA, _REPORT_KEY
        )
        self.products = products

    def read(self) -> DataFrame:
        """Return the current warehouse rows, excluding marker rows."""
        return (
            self.table.read()
            .filter(col("drug_name").isNotNull())
            .select(WAREHOUSE.names)
        )

    def merge(self, raw: DataFrame) -> None:
        """Upsert or delete the reports in a batch of raw records. Batch order does not matter."""
        records = materialize(self._distinct_records(raw), "records")
        min_loaded_at = records.agg(F.min("loaded_at").cast("string")).first()[0]
        if min_loaded_at is None:
            return
        # Earlier loads cannot supersede any record in the batch, so the scan can skip their files.
        existing = self.table.read().filter(
            col("loaded_at") >= timestamp_ntz_literal(min_loaded_at)
        )
        markers = existing.filter(col("drug_name").isNull()).select(_RECORD_KEY)
        record_keys = records.select(_RECORD_KEY).union(markers)
        latest_loads = record_keys.groupBy(_REPORT_KEY).agg(
            F.max("loaded_at").alias("loaded_at")
        )
        latest_records = skew_join(records, latest_loads, _REPORT_LOAD_KEY, "left_semi")
        new_records = latest_records.join(markers, _RECORD_KEY, "left_anti")

        same_load_rows = skew_join(
            existing,
            new_records.select(_REPORT_LOAD_KEY),
            _REPORT_LOAD_KEY,
            "left_semi",
        )
        rows = union_all(
            [
                conform_to_schema(
                    flatten_reports(new_records, self.products), self.SCHEMA
                ),
                same_load_rows,
            ]
        )
        self.table.upsert(
            rows.unionByName(new_records.select(_RECORD_KEY), allowMissingColumns=True)
        )

    @staticmethod
    def _distinct_records(raw: DataFrame) -> DataFrame:
        key_columns = {
            "safety_report_id": col("safetyreportid"),
            "record_digest": digest("record_json"),
        }
        reports = (
            parse_reports(raw, *WAREHOUSE_PATHS)
            .withColumns(key_columns)
            .drop("record_json")
        )
        return reports.filter(col("safety_report_id").isNotNull()).dropDuplicates(
            _RECORD_KEY
        )


class DrugDimension:
    """A dimension table of all reported products, with stable surrogate keys."""

    SCHEMA = record(
        drug_name=TEXT,
        drug_id=BIGINT,
        first_batch=INT,
        generic_name=TEXT,
        manufacturer_name=TEXT,
    )
    _DESCRIPTIONS = ("generic_name", "manufacturer_name")

    def __init__(self, lake: Lake):
        self.table = KeyedTable(
            lake.spark, lake.path("drug_dimension"), self.SCHEMA, ["drug_name"]
        )

    def read(self) -> DataFrame:
        """Return the current dimension rows."""
        return self.table.read()

    def merge(self, reports: DataFrame, batch_number: int) -> None:
        """Upsert the products in a batch of corpus rows, assigning surrogate keys to new ones."""
        existing = self.read()
        entry = explode(
            report.drug_entries("medicinalproduct", "drugindication", "openfda")
        )
        entries = reports.select(entry.alias("entry"))
        drugs = entries.withColumns(report.drug_attributes(col("entry")))
        incoming = get_drug_descriptions(drugs.filter(col("drug_name") != ""))
        before = existing.select("drug_name", struct("*").alias("before"))
        joined = materialize(incoming.join(before, "drug_name", "left"), "products")

        max_id = existing.agg(F.max("drug_id")).first()[0] or 0
        new_drugs = joined.filter(col("before").isNull()).drop("before")
        inserts = number_rows(new_drugs, ["drug_name"], "drug_id", first=max_id + 1)

        merged_columns = [
            greatest(name, f"before.{name}").alias(name) for name in self._DESCRIPTIONS
        ]
        is_unchanged = struct(*merged_columns) == struct(
            *(f"before.{name}" for name in self._DESCRIPTIONS)
        )
        updates = joined.filter(col("before").isNotNull() & ~is_unchanged).select(
            "drug_name", "before.drug_id", "before.first_batch", *merged_columns
        )
        self.table.upsert(
            union_all([updates, inserts.withColumn("first_batch", lit(batch_number))])
        )


class YearlyWarehouse:
    """An append-only warehouse partitioned by ``receive_year``."""

    SCHEMA = MergedWarehouse.SCHEMA

    def __init__(self, lake: Lake, products: Sequence[str] = TARGET_PRODUCTS):
        root = lake.path("warehouse_by_year")
        self.table = PartitionedTable(lake.spark, root, "receive_year", replacing=False)
        self.products = products

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.table.read(WAREHOUSE)

    def add_loads(self, raw: DataFrame) -> None:
        """Append records not yet stored. A late-arriving report adds a file to its year partition.

        Records are keyed by load time and content hash, so a load may span several batches, and
        batches may overlap or be replayed. Duplicate records are kept only within a single batch.
        """
        min_loaded_at = raw.agg(F.min("loaded_at").cast("string")).first()[0]
        # Earlier loads cannot contain these records, so the scan skips their files.
        existing = self.table.read(self.SCHEMA).filter(
            col("loaded_at") >= timestamp_ntz_literal(min_loaded_at)
        )
        existing_keys = materialize(
            existing.select("loaded_at", "record_digest").distinct(), "stored"
        )
        records = raw.withColumn("record_digest", digest("record_json"))
        new_records = skew_join(
            records, existing_keys, existing_keys.columns, "left_anti"
        )
        rows = flatten_reports(
            parse_reports(new_records, *WAREHOUSE_PATHS), self.products
        )
        self.table.write(
            conform_to_schema(rows, self.SCHEMA).hint("rebalance", "receive_year")
        )


def merge_warehouse_loads(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Merge the raw layer into a warehouse in batches split by load time, and return the table.

    A newer load of a report replaces all its earlier rows, even if it produces no rows itself.
    The result does not depend on ``cutoffs``.
    """
    warehouse = MergedWarehouse(Lake(spark, lake_dir), products)
    raw = read_raw(spark, data_dir)
    for batch in split_by_time(raw, "loaded_at", cutoffs):
        warehouse.merge(batch)
    return warehouse.read()


def merge_drug_dimension(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Build the drug dimension incrementally, in batches split by publication time.

    New products in each batch are assigned the next available ids in name order.
    """
    dimension = DrugDimension(Lake(spark, lake_dir))
    batches = split_by_time(read_corpus(spark, data_dir), "published_at", cutoffs)
    for batch_number, batch in enumerate(batches, start=1):
        dimension.merge(batch, batch_number)
    return dimension.read()


def backfill_late_years(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: str = "2026-01-01",
    products: Sequence[str] = TARGET_PRODUCTS,
) -> DataFrame:
    """Write the loads before ``cutoff``, append the rest and compare row counts per year received.

    Existing files are never rewritten, and partitions without new rows are left untouched.
    """
    warehouse = YearlyWarehouse(Lake(spark, lake_dir), products)
    raw = read_raw(spark, data_dir)
    counts = []
    for batch, count_column in zip(
        split_by_time(raw, "loaded_at", [cutoff]), ("before", "rows_after")
    ):
        warehouse.add_loads(batch)
        counts.append(
            warehouse.read().groupBy("receive_year").agg(count("*").alias(count_column))
        )
    before, after = counts
    rows_before = coalesce("before", lit(0))
    return after.join(
        before, after.receive_year.eqNullSafe(before.receive_year), "left"
    ).select(
        after.receive_year,
        rows_before.alias("rows_before"),
        "rows_after",
        (col("rows_after") > rows_before).alias("touched"),
    )
