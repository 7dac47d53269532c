"""Exact quantiles of low-cardinality values, such as days or ages.

Rows are pre-aggregated by value before the shuffle, so the task that sorts a group processes one
row per distinct value regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the ``frequency`` of each non-null value per group, as input to :func:`quantile`."""
    frequency = F.sum(weight) if weight else count("*")
    non_null = df.filter(col(value_col).isNotNull())
    bins = non_null.groupBy(*group_cols, value_col).agg(frequency.alias("frequency"))
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "_at_or_below": F.sum("frequency").over(running_window),
            "_group_size": F.sum("frequency").over(full_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a group's histogram to its nearest-rank percentile, ``ceil(n * percent / 100)``."""
    reaches_rank = col("_at_or_below") * 100 >= col("_group_size") * percent
    return F.min(when(reaches_rank, col(value_col)))
