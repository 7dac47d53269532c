"""Join helpers that handle skewed keys."""

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)

from caselake.functions.expressions import total
from caselake.sources import files

_KEY_HASH = "_key_hash"
_NUM_BUCKETS = 4096
_MAX_SALTS = 2048


def skew_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and nothing downstream relies on its partitioning. An aggregation on the join key before or
    after the join silently prevents that. Adding the key's hash to the join keys gives the join its
    own partitioning. There is no broadcast hint: AQE broadcasts a side that is small at runtime.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[column] != right_types[column] for column in on):
        raise TypeError(f"the join columns {on} must have the same types on both sides")
    key_hash = xxhash64(*on)
    hashed = left.withColumn(_KEY_HASH, key_hash)
    return hashed.join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *on], how
    ).drop(_KEY_HASH)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a large materialized table to a lookup, by broadcast if it fits and otherwise salted.

    This does not rely on AQE, which detects skew by byte size and so misses large numbers of
    identical, highly compressible rows. ``how`` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    return salted_join(facts, lookup, on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the broadcast threshold.

    ``df`` may be filtered or aggregated. File size alone is unreliable, since millions of duplicate
    rows compress to kilobytes, so if the files are small the in-memory size is estimated as well.
    """
    spark = df.sparkSession
    threshold = _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    disk_bytes = 0
    for path in df.inputFiles():
        disk_bytes += files.size(spark, unquote(path))
        if disk_bytes > threshold:
            return False

    def estimate_bytes(name: str, dtype: str) -> Column:
        content = to_json(name) if "<" in dtype else col(name)
        is_var_length = "<" in dtype or dtype in ("string", "binary")
        return coalesce(octet_length(content), lit(0)) + 8 if is_var_length else lit(8)

    row_bytes = sum((estimate_bytes(*column) for column in df.dtypes), lit(8))
    return disk_bytes > 0 and df.agg(total(row_bytes)).first()[0] <= threshold


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)\s*([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to spread hot keys over several tasks, at the cost of an extra key scan.

    Fact rows are counted in a fixed number of hash buckets, and each bucket gets salts in
    proportion to its share of rows. Only lookup rows in hot buckets are replicated, once per salt.
    """
    bucket = pmod(xxhash64(*on), lit(_NUM_BUCKETS)).alias("_bucket")
    sizes = facts.groupBy(bucket).count()
    share = col("count") / F.sum("count").over(Window.partitionBy())
    salts = broadcast(
        sizes.select("_bucket", ceil(share * _MAX_SALTS).cast("int").alias("_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salts = df.select("*", bucket).join(salts, "_bucket")
        return with_salts.select(*df.columns, salt.alias("_salt"))

    fact_salt = spark_partition_id() % col("_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    joined = skew_join(
        add_salt(facts, fact_salt), add_salt(lookup, all_salts), [*on, "_salt"], how
    )
    return joined.drop("_salt")


def flag_matches(df: DataFrame, keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Add a boolean column ``flag`` marking rows whose key is in ``keys``, which must be unique."""
    flagged_keys = keys.select(*on, lit(True).alias(flag))
    return skew_join(df, flagged_keys, on, "left").fillna({flag: False})


def filter_by_allowlist(
    df: DataFrame, column: str, allowed: Sequence[str] | DataFrame
) -> DataFrame:
    """Keep rows whose ``column`` is in a literal list or a single-column DataFrame of any size."""
    if isinstance(allowed, DataFrame):
        return skew_join(df, allowed.toDF(column), [column], "left_semi").select(
            df.columns
        )
    return df.filter(col(column).isin(list(allowed)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
