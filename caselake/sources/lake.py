"""Data lake layout: the archive, the raw, warehouse and gold layers, and auxiliary tables."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caselake import schemas
from caselake.sources.archive import Archive
from caselake.sources.releases import ReleaseStore, StoredTable
from caselake.sources.tables import read_table
from caselake.star import VIEW_NAME, Star
from caselake.workspace import create_scratch_path

log = logging.getLogger(__name__)

STAR_NAMES = ("gold", "loaded_star")
GOLD_TABLES = ("gold_drugs", "gold_reports", "gold_reactions")
STAGED_TABLES = ("staged_drugs", "staged_reports", "staged_reactions")


class TableSet(ReleaseStore):
    """Tables that are published together. Those listed in ``table_schemas`` use that schema."""

    def __init__(
        self, spark: SparkSession, root: str, table_schemas: Mapping[str, StructType]
    ):
        super().__init__(spark, root)
        self.declared = table_schemas

    def write(self, release: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of a draft release and return a DataFrame that reads it back."""
        if name in self.declared:
            df = schemas.conform_to_schema(df, self.declared[name])
        path = f"{self.folder(release)}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str, release: str | None = None) -> DataFrame:
        """Read one table from the given release, defaulting to the latest."""
        reader = self.spark.read
        if name in self.declared:
            reader = reader.schema(self.declared[name])
        return reader.parquet(f"{self.folder(release or self.current())}/{name}")


class StoredStar(TableSet):
    """The three gold tables, stored with the given schemas, and their quarantined rows."""

    def __init__(
        self, spark: SparkSession, root: str, table_schemas: Sequence[StructType]
    ):
        super().__init__(spark, root, dict(zip(GOLD_TABLES, table_schemas)))

    def star(self, release: str | None = None) -> Star:
        """Read the star schema from the given published release, defaulting to the latest."""
        release = release or self.current()
        return Star(*(self.table(name, release) for name in GOLD_TABLES), checked=True)

    def publish(self, release: str, **metadata: Any) -> None:
        """Validate a draft's stored tables and publish it; raise if a constraint is violated."""
        Star(*(self.table(name, release) for name in GOLD_TABLES)).enforce()
        super().publish(release, **metadata)


class Lake:
    """All stored outputs under ``root``, which defaults to a temporary directory for the run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_path(spark, "lake")
        )
        self.pages = self.table("response_pages", schemas.RESPONSE_PAGES)
        self.archive = Archive(spark, self.path("archive"))
        self.raw = self.table("raw_adverse_events", schemas.RAW)
        self.warehouse = self.table("warehouse_adverse_events", schemas.WAREHOUSE)
        gold_schemas = (
            schemas.GOLD_DRUGS,
            schemas.GOLD_REPORTS,
            schemas.GOLD_REACTIONS,
        )
        self.gold = StoredStar(spark, self.path("gold"), gold_schemas)
        # An external star schema keeps its 64-bit drug ids, which may not fit our 32-bit keys.
        staged_schemas = [schemas.INPUT_TABLES[name] for name in STAGED_TABLES]
        self.loaded_star = StoredStar(spark, self.path("loaded_star"), staged_schemas)

    def path(self, name: str) -> str:
        """Return the directory of a named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> StoredTable:
        """Return a table that is overwritten in full, such as a history or feature table."""
        return StoredTable(self.spark, self.path(name), schema)

    def quarantine(self, name: str) -> StoredTable:
        """Return a quarantine table for input that a job rejected."""
        return self.table(f"quarantine/{name}")

    def relations(self) -> dict[str, DataFrame]:
        """Return the published raw, warehouse and gold tables and the gold view, keyed by name."""
        layers = {
            "raw_adverse_events": self.raw,
            "warehouse_adverse_events": self.warehouse,
        }
        tables = {
            name: layer.read() for name, layer in layers.items() if layer.exists()
        }
        if self.gold.exists():
            star = self.gold.star()
            tables.update(zip(GOLD_TABLES, (star.drugs, star.reports, star.reactions)))
            tables[VIEW_NAME] = star.view()
        return tables

    def register_views(self) -> None:
        """Register the published layers as temporary views for ``spark.sql``."""
        for name, df in self.relations().items():
            df.createOrReplaceTempView(name)


def read_staged_star(spark: SparkSession, data_dir: str) -> Star:
    """Read an unvalidated star schema from the three ``staged_*`` tables in ``data_dir``."""
    return Star(*(read_table(spark, data_dir, name) for name in STAGED_TABLES))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the published star schema if ``data_dir`` is a lake, otherwise the staged tables.

    A lake can hold two star schemas. Pass ``<lake>/gold`` or ``<lake>/loaded_star`` to select one.
    """
    parent, _, name = str(data_dir).rstrip("/").rpartition("/")
    if (
        name in STAR_NAMES
        and (selected := getattr(Lake(spark, parent or "."), name)).exists()
    ):
        return selected.star()
    lake = Lake(spark, data_dir)
    published = [
        store for name in STAR_NAMES if (store := getattr(lake, name)).exists()
    ]
    if len(published) > 1:
        log.warning(
            "analysing %s; name %s for the other star", *(s.root for s in published)
        )
    return published[0].star() if published else read_staged_star(spark, data_dir)
