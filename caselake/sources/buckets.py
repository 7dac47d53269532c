"""Bucketed Parquet tables, which avoid a shuffle in joins and aggregations on the bucket key.

Spark reads bucketing metadata only from its catalog, so each table is registered there temporarily
while it is written or opened. The table is external, so dropping it leaves the files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caselake.sources import files


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketSpec:
    """A bucket layout equivalent to hash partitioning by ``column`` into ``count`` partitions."""

    column: str
    count: int

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` to a new directory and return a DataFrame that reads the bucketed files.

        Each task writes one file per bucket it has rows for, so ``df`` should already be
        partitioned to match the buckets.
        """
        spark = df.sparkSession
        with _temporary_table_name(spark) as name:
            writer = df.write.bucketBy(self.count, self.column)
            writer.saveAsTable(name, "parquet", path=files.qualify_path(spark, path))
            return spark.table(name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this exact bucket spec."""
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION :path",
                args={"path": files.qualify_path(spark, path)},
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"caselake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
