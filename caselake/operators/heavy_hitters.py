"""Heavy-hitter pairs across two array columns, without counting the long tail of rare pairs."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
)

from caselake.functions.expressions import length, total
from caselake.workspace import materialize


def find_heavy_hitter_pairs(
    df: DataFrame, left: str, right: str, min_share: Fraction
) -> DataFrame:
    """Return the exact ``count`` of each pair that makes up at least ``min_share`` of all pairs.

    Pairs are the per-row Cartesian product of the arrays ``left`` and ``right``, which must not
    contain nulls. A value's weight, the number of pairs it appears in, can be computed from array
    lengths alone and is an upper bound on the count of any of those pairs. The first pass finds
    the heavy-hitter values, at most ``1 / min_share`` per side, and the second pairs only those.
    """
    non_empty = df.filter((length(left) > 0) & (length(right) > 0))

    def add_weights(side: str, other_side: str) -> Column:
        weight = size(other_side).alias("weight")
        return transform(
            side,
            lambda value: struct(lit(side).alias("side"), value.alias("value"), weight),
        )

    values = non_empty.select(
        inline(concat(add_weights(left, right), add_weights(right, left)))
    )
    weights = values.groupBy("side", "value").agg(F.sum("weight").alias("weight"))
    weights = materialize(weights, "weights")
    total_pairs = weights.filter(col("side") == left).agg(total("weight")).first()[0]
    min_count = math.ceil(total_pairs * min_share)

    pairs = df
    for side in (left, right):
        heavy_hitters = weights.filter(
            (col("side") == side) & (col("weight") >= min_count)
        )
        candidates = broadcast(heavy_hitters.select(col("value").alias(side)))
        pairs = pairs.withColumn(side, explode(side)).join(
            candidates, side, "left_semi"
        )
    return pairs.groupBy(left, right).count().filter(col("count") >= min_count)
