"""Batch and streaming readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
Batch jobs can also use a lake as the data directory, reading its published pages and raw layer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from caselake.schemas import INPUT_TABLES, prune_schema
from caselake.sources import files
from caselake.sources.releases import StoredTable

DEFAULT_BATCH_BYTES = 64 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, *field_paths: str
) -> DataFrame:
    """Read an input table with its declared schema, pruned to any dotted ``field_paths`` given.

    Spark prunes nested fields automatically, except in structs carried through an explode.
    """
    schema = (
        prune_schema(INPUT_TABLES[name], field_paths)
        if field_paths
        else INPUT_TABLES[name]
    )
    lake_table = StoredTable(spark, f"{data_dir}/{name}", schema)
    if lake_table.exists():
        return lake_table.read()
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with roughly ``batch_bytes`` per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    if not files.is_folder(spark, path):
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def read_catalog_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog's uppercased brand names as a single-column allowlist."""
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return catalog_df.select(upper("brand_name").alias("brand"))
