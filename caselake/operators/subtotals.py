"""Subtotals that preserve the partitioning of their input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_get, col, explode, lit, when


def with_subtotals(df: DataFrame, *columns: str) -> DataFrame:
    """Repeat each row for every subset of ``columns``, with the others set to null.

    ``rolled_up`` is a bitmask of the nulled columns, with the first column as the highest bit.
    ``cube`` produces the same rows but loses the input partitioning. Here, input that is already
    partitioned by an id supports a distinct count of that id without another shuffle.
    """
    expanded_df = df.withColumn(
        "rolled_up", explode(lit(list(range(2 ** len(columns)))))
    )
    return expanded_df.withColumns(
        {
            name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
            for bit, name in enumerate(reversed(columns))
        }
    )
