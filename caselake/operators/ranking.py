"""Top-k selection. Each task computes a local top-k, so few rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number, spark_partition_id

_NUM_SALTS = 256


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions, the convention for all ordered results."""
    return [asc_nulls_last(column) for column in columns]


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, prepending a 1-based rank as ``rank_col``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a 1-based rank in ``rank_col``.

    Groups are salted and ranked in two stages, so the final ranking sees at most ``256 * k`` rows
    of even the largest group. All rows of an input partition share the same salt, which lets
    Spark limit them to ``k`` per group before the shuffle.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= k)

    salted_df = df.withColumn("_heat", spark_partition_id() % _NUM_SALTS)
    return rank_and_limit(
        rank_and_limit(salted_df, *group_by, "_heat").drop("_heat"), *group_by
    )
