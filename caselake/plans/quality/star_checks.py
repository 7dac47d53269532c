"""Star schema constraint checks and a validated load, for storage that enforces no constraints."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caselake.operators.constraints import (
    count_nulls,
    find_orphans,
    find_duplicate_keys,
    classify_rows,
)
from caselake.operators.joins import union_all
from caselake.sources.lake import Lake, StoredStar, read_staged_star
from caselake.star import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    UNIQUE_KEYS,
    Star,
)
from caselake.workspace import run_concurrently

_KEYS = PRIMARY_KEYS | UNIQUE_KEYS


def find_key_violations(star: Star) -> DataFrame:
    """Return values that violate a primary or unique key, labeled with ``constraint_name``."""

    def check_constraint(name: str) -> DataFrame:
        table, column = _KEYS[name]
        violations = find_duplicate_keys(
            getattr(star, table), column, allow_null=name in UNIQUE_KEYS
        )
        return violations.select(lit(name).alias("constraint_name"), "*")

    return _for_each_constraint(star, check_constraint, _KEYS)


def _for_each_constraint(
    star: Star,
    check_constraint: Callable[[str], DataFrame],
    constraint_names: Iterable[str],
) -> DataFrame:
    checks = (partial(check_constraint, name) for name in constraint_names)
    return union_all(run_concurrently(star.reactions.sparkSession, *checks))


def count_missing_values(star: Star) -> DataFrame:
    """Count the nulls in each required column."""
    null_counts = union_all(
        [
            count_nulls(getattr(star, table), columns).select(
                lit(f"staged_{table}").alias("table_name"), "*"
            )
            for table, columns in REQUIRED_COLUMNS.items()
        ]
    )
    return null_counts.withColumn("passed", col("null_count") == 0)


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return orphaned fact rows, once per violated foreign key."""

    def check_constraint(name: str) -> DataFrame:
        parent, column = FOREIGN_KEYS[name]
        return find_orphans(star.reactions, getattr(star, parent), column).select(
            lit(name).alias("constraint_name"),
            "reaction_id",
            "safety_report_id",
            "drug_id",
        )

    return _for_each_constraint(star, check_constraint, FOREIGN_KEYS)


def load_valid_rows(star: Star, target: StoredStar) -> DataFrame:
    """Publish the rows of ``star`` that satisfy all constraints and return counts per outcome.

    Rejected rows are written to ``quarantine/<table>`` with their ``outcome``. Identical rejected
    rows are deduplicated and stored with a ``row_count``.
    """
    spark, release = target.spark, target.draft()

    def load_table(table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
        unique_keys = [
            column for key_table, column in _KEYS.values() if key_table == table
        ]
        classified = classify_rows(
            getattr(star, table), REQUIRED_COLUMNS[table], unique_keys, parents
        )
        is_loaded = col("outcome") == "loaded"
        loaded, rejected = run_concurrently(
            spark,
            partial(
                target.write, release, f"gold_{table}", classified.filter(is_loaded)
            ),
            partial(
                target.write,
                release,
                f"quarantine/{table}",
                classified.filter(~is_loaded),
            ),
        )
        outcomes = rejected.select("outcome", "row_count")
        outcomes = outcomes.union(loaded.select(lit("loaded"), lit(1)))
        by_outcome = outcomes.groupBy(
            lit(f"staged_{table}").alias("table_name"), "outcome"
        )
        return by_outcome.agg(F.sum("row_count").alias("row_count"))

    counts = run_concurrently(
        spark, partial(load_table, "drugs", {}), partial(load_table, "reports", {})
    )
    dimensions = {
        column: target.table(f"gold_{table}", release)
        for table, column in FOREIGN_KEYS.values()
    }
    counts.append(load_table("reactions", dimensions))
    target.publish(release)
    return union_all(counts)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged values that violate a primary key or the unique constraint on drug name.

    A null primary key is reported as one violation, even if only a single row has it.
    """
    return find_key_violations(read_staged_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the staged star schema."""
    return count_missing_values(read_staged_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged fact rows that reference a missing report or drug, which the view would drop."""
    return find_foreign_key_violations(read_staged_star(spark, data_dir))


def load_star_checked(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the staged rows that satisfy all constraints into typed tables and count each outcome.

    Each row's outcome is the first of ``copy``, ``null_required``, ``duplicate_key`` and
    ``orphan`` that applies, or else ``loaded``.
    """
    return load_valid_rows(
        read_staged_star(spark, data_dir), Lake(spark, lake_dir).loaded_star
    )
