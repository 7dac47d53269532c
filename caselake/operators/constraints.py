"""Queries that find relational constraint violations, since file storage enforces no constraints.

Violations are rare, so the offending keys are found first, using only the key column. That small
set can usually be broadcast to select the matching rows, which avoids shuffling full rows.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from caselake.operators.joins import flag_matches, lookup_join, union_all
from caselake.workspace import run_concurrently, materialize


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a declared constraint."""


def enforce_key_constraints(
    *constraints: tuple[str, DataFrame, str, Sequence[DataFrame]]
) -> None:
    """Raise ``ConstraintViolation``, with examples, on any primary or foreign key violation.

    Each constraint is a tuple of table name, DataFrame, key column and referencing tables. A single
    aggregation checks that every key value in use is non-null and matches exactly one parent row.
    """
    violations = []
    for table_name, df, column, children in constraints:
        key_values = df.select(column, lit(1).alias("owners"))
        for child in children:
            key_values = key_values.union(child.select(column, lit(0)))
        key_counts = key_values.groupBy(column).agg(F.sum("owners").alias("owners"))
        invalid_keys = key_counts.filter(col(column).isNull() | (col("owners") != 1))
        value = col(column).cast("string")
        message = format_string(
            f"%s rows of {table_name} have {column} %s", "owners", value
        )
        violations.append(invalid_keys.select(message.alias("message")))
    examples = union_all(violations).orderBy("message").take(10)
    if examples:
        raise ConstraintViolation("; ".join(example.message for example in examples))


def find_duplicate_keys(df: DataFrame, column: str, allow_null: bool) -> DataFrame:
    """Find duplicate values of ``column``, and nulls unless ``allow_null`` is set.

    Returns ``key_value`` as a string, with its ``row_count`` and ``distinct_rows``. A
    ``distinct_rows`` of 1 means the rows are exact duplicates.
    """
    key = col(column)
    duplicate_keys = (
        df.filter(key.isNotNull()).groupBy(column).count().filter(col("count") > 1)
    )
    invalid_rows = lookup_join(
        df, materialize(duplicate_keys, "keys"), [column], "left_semi"
    )
    if not allow_null:
        invalid_rows = invalid_rows.unionByName(df.filter(key.isNull()))
    by_key = _count_row_copies(invalid_rows).groupBy(
        key.cast("string").alias("key_value")
    )
    return by_key.agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )


def _count_row_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias("_copies"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` per column, in a single scan."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
        )
        for column in columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def find_orphans(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the ``child`` rows whose non-null foreign key has no match in ``parent``."""
    return lookup_join(
        child, _find_unmatched_keys(child, parent, column), [column], "left_semi"
    )


def _find_unmatched_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    child_keys, parent_keys = (
        df.select(column).dropna().distinct() for df in (child, parent)
    )
    return materialize(child_keys.join(parent_keys, column, "left_anti"), "keys")


def classify_rows(
    df: DataFrame,
    required: Sequence[str],
    unique: Sequence[str],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Validate rows for loading, adding an ``outcome`` and the ``row_count`` it applies to.

    Exact duplicates beyond the first are labelled ``copy``. The remaining row is ``null_required``
    if a required column is null, ``duplicate_key`` if another complete row shares a unique key,
    ``orphan`` if a foreign key has no match in its table in ``parents``, and otherwise ``loaded``.
    """
    is_complete = reduce(
        and_, (col(column).isNotNull() for column in required), lit(True)
    )
    deduplicated = materialize(_count_row_copies(df), "rows")

    def find_conflicting_keys(column: str) -> DataFrame:
        key_counts = deduplicated.filter(is_complete).groupBy(column).count()
        return materialize(key_counts.filter(col("count") > 1), "keys")

    checks = [("duplicate_key", column) for column in unique] + [
        ("orphan", c) for c in parents
    ]
    invalid_keys = run_concurrently(
        df.sparkSession,
        *(partial(find_conflicting_keys, column) for column in unique),
        *(
            partial(_find_unmatched_keys, df, parent, column)
            for column, parent in parents.items()
        ),
    )
    flagged = deduplicated
    outcome = when(~is_complete, "null_required")
    for (violation, column), keys in zip(checks, invalid_keys):
        flagged = flag_matches(flagged, keys, [column], f"_{violation}_{column}")
        outcome = outcome.when(col(f"_{violation}_{column}"), violation)

    def make_outcome(name: Column, row_count: Column) -> Column:
        return struct(name.alias("outcome"), row_count.cast("long").alias("row_count"))

    outcomes = array(
        make_outcome(outcome.otherwise("loaded"), lit(1)),
        make_outcome(lit("copy"), col("_copies") - 1),
    )
    return flagged.select(*df.columns, inline(outcomes)).filter(col("row_count") > 0)
