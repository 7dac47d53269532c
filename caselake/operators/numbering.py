"""Row numbers and running aggregates over a global order, without a single-partition shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from caselake.workspace import materialize

SLICE, PLACE = "_slice", "_place"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = 2**33 - 1


def range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` into sorted partitions of similar size.

    Adds ``SLICE``, the partition ID, which increases in sort order, and ``PLACE``, the zero-based
    row index within the partition. Range boundaries are sampled, so the result is materialized to
    keep them stable. The input partition ID breaks ties: it spreads out large runs of equal rows
    and is stable across task retries.
    """
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            spark_partition_id().alias(SLICE),
            monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK).alias(PLACE),
        )
    )
    return materialize(partitioned, "slices")


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add a bigint column ``name`` of consecutive row numbers by ``order``, starting at ``first``."""
    partitioned = range_partition(df, order)
    # One row per shuffle partition regardless of table size, so it is safe to window and broadcast.
    running_count = F.sum("count").over(Window.orderBy(SLICE))
    sizes = partitioned.groupBy(SLICE).count()
    offsets = sizes.select(
        SLICE, (running_count - col("count") + first).alias("_start")
    )
    row_number = col("_start") + col(PLACE)
    return partitioned.join(broadcast(offsets), SLICE).select(
        row_number.alias(name), *df.columns
    )


def with_preceding_max(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over preceding rows with the same ``key``.

    ``df`` must come from :func:`range_partition`, with the non-null ``key`` as first sort column.
    """
    return _with_running_extreme(df, key, value, name, F.max, asc)


def with_following_min(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add column ``name`` with the minimum non-null ``value`` over following rows per ``key``."""
    return _with_running_extreme(df, key, value, name, F.min, desc)


def _with_running_extreme(
    df: DataFrame,
    key: str,
    value: Column,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    direction: Callable[[str], Column],
) -> DataFrame:
    """Compute a running min or max per ``key`` in two stages, so a hot key can span many tasks.

    Rows are sorted by key, so the running min or max of the (key, value) struct always belongs to
    the most recent key. Each partition is seeded with the aggregate of the partitions before it.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    pair = struct(col(key).alias("key"), value.alias("value"))
    partition_aggs = df.groupBy(SLICE).agg(agg_fn(pair).alias("_own"))
    prefix_agg = agg_fn("_own").over(preceding_rows(Window.orderBy(direction(SLICE))))
    prefixes = partition_aggs.select(SLICE, prefix_agg.alias("_carried"))

    local = agg_fn(pair).over(
        preceding_rows(Window.partitionBy(SLICE, key).orderBy(direction(PLACE)))
    )
    combine = greatest if agg_fn is F.max else least
    running = df.join(broadcast(prefixes), SLICE).withColumn(
        name, combine(local, "_carried")
    )
    same_key_value = when(col(name)["key"] == col(key), col(name)["value"])
    return running.withColumn(name, same_key_value).drop("_carried")
