"""Joint and marginal contingency counts over set-valued columns, computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, explode_outer, lit

from caselake.operators.joins import skew_join
from caselake.workspace import materialize


class Cooccurrence:
    """Row counts for every combination of one element from each of several set-valued columns.

    ``sets`` maps each dimension to an array of distinct, non-null values. A null is appended to
    each array as a wildcard, so one aggregation yields the joint counts and all marginals. Counts
    are partially aggregated before the shuffle, and the materialized result scales with vocabulary
    size rather than row count. Counts are stratified by the non-null columns in ``strata``. Those
    below ``min_count`` are dropped. A marginal is never smaller than its joint count, so every
    retained count still has all its marginals.
    """

    def __init__(
        self,
        rows: DataFrame,
        strata: Sequence[str] = (),
        min_count: int = 1,
        **sets: Column | str,
    ):
        self.strata = list(strata)
        self.dimensions = list(sets)
        padded = [
            array_append(array, lit(None)).alias(name) for name, array in sets.items()
        ]
        combinations = rows.select(*strata, *padded)
        for name in sets:
            combinations = combinations.withColumn(name, explode_outer(name))
        counts = combinations.groupBy(*strata, *sets).count()
        self._counts = materialize(counts.filter(col("count") >= min_count), "counts")

    def counts(self, name: str, *dimensions: str) -> DataFrame:
        """Return the row count, as ``name``, per stratum and combination of ``dimensions``."""
        margin = self._counts
        for dimension in self.dimensions:
            value = col(dimension)
            margin = margin.filter(
                value.isNotNull() if dimension in dimensions else value.isNull()
            )
        return margin.select(*self.strata, *dimensions, col("count").alias(name))

    def attach(self, rows: DataFrame, /, **margins: Sequence[str]) -> DataFrame:
        """Add a count column to ``rows`` for each named list of dimensions, defaulting to 0."""
        for name, dimensions in margins.items():
            counts = self.counts(name, *dimensions)
            join_keys = [*self.strata, *dimensions]
            if join_keys:
                rows = skew_join(rows, counts, join_keys, "left")
            else:
                rows = rows.withColumn(name, counts.scalar())
        return rows.fillna(0, list(margins))
