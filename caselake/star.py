"""Star schema of drugs, reports and reactions, with its constraints and denormalized view."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from caselake.operators.constraints import enforce_key_constraints
from caselake.operators.joins import fits_broadcast, lookup_join, skew_join
from caselake.schemas import GOLD_DRUGS, GOLD_REPORTS

VIEW_NAME = "gold_analysis_view"
VIEW_COLUMNS = [
    "reaction_id",
    *GOLD_REPORTS.names,
    *GOLD_DRUGS.names,
    "drug_indication",
    "reaction_term",
]

# Constraint name -> (table, column). Foreign keys on `reactions` reference the listed table.
PRIMARY_KEYS = {
    "drugs_pk": ("drugs", "drug_id"),
    "reports_pk": ("reports", "safety_report_id"),
    "reactions_pk": ("reactions", "reaction_id"),
}
UNIQUE_KEYS = {"drug_name_unique": ("drugs", "drug_name")}
FOREIGN_KEYS = {
    "report_fk": ("reports", "safety_report_id"),
    "drug_fk": ("drugs", "drug_id"),
}
REQUIRED_COLUMNS = {
    "drugs": ["drug_id", "drug_name"],
    "reports": ["safety_report_id"],
    "reactions": ["reaction_id", "safety_report_id", "drug_id"],
}


@dataclass(frozen=True)
class Star:
    """A star schema with two dimension tables and one fact table.

    Key constraints are assumed to hold only if ``checked`` is set, meaning these exact tables
    passed ``enforce``. The flag enables cheaper query plans without changing results.
    """

    drugs: DataFrame
    reports: DataFrame
    reactions: DataFrame
    checked: bool = False

    def view(self) -> DataFrame:
        """Join facts to their reports and drugs. Null keys never match; duplicate keys fan out."""
        # Validated facts are unique, so they need no salting, which would block filter pushdown.
        join_fn = skew_join if self.checked else lookup_join
        with_drug_df = join_fn(self.reactions, self.drugs, ["drug_id"])
        return join_fn(with_drug_df, self.reports, ["safety_report_id"]).select(
            VIEW_COLUMNS
        )

    def register(self, name: str = VIEW_NAME) -> DataFrame:
        """Register the view as the SQL temp view ``name`` and return it, without materializing."""
        self.view().createOrReplaceTempView(name)
        return self.reactions.sparkSession.sql(
            "SELECT * FROM IDENTIFIER(?)", args=[name]
        )

    def tally(self, *columns: str) -> DataFrame:
        """Return a weighted projection of the view onto ``safety_report_id`` and ``columns``.

        Each row represents ``view_rows`` rows of the view, so callers must sum that column instead
        of counting. Tables are pre-aggregated before the shuffle, so a report with millions of
        facts or duplicates contributes only a few rows to the join.
        """

        def pre_aggregate(df: DataFrame, key: str, weight: Column) -> DataFrame:
            group_columns = [
                name for name in columns if name in df.columns and name != key
            ]
            return df.groupBy(key, *group_columns).agg(weight)

        # Join drugs first so that a drug filter reduces the facts before any shuffle.
        drugs_df = pre_aggregate(self.drugs, "drug_id", count("*").alias("_facts"))
        facts_df = skew_join(self.reactions, drugs_df, ["drug_id"])
        reports_df = pre_aggregate(
            self.reports, "safety_report_id", count("*").alias("_reports")
        )
        only_report_ids = set(columns).isdisjoint(self.reports.columns)
        if only_report_ids and self.checked:
            # Every fact matches exactly one report, so the large join can be skipped.
            joined_df = facts_df.withColumn("_reports", lit(1))
        elif only_report_ids and fits_broadcast(reports_df):
            joined_df = facts_df.join(broadcast(reports_df), "safety_report_id")
        else:
            facts_df = pre_aggregate(
                facts_df, "safety_report_id", F.sum("_facts").alias("_facts")
            )
            joined_df = facts_df.join(reports_df, "safety_report_id")
        view_rows = col("_facts") * col("_reports")
        return joined_df.select(
            "safety_report_id", *columns, view_rows.alias("view_rows")
        )

    def enforce(self) -> None:
        """Validate the key constraints, raising ``ConstraintViolation`` with examples on failure."""
        referencing_dfs = {key: [self.reactions] for key in FOREIGN_KEYS.values()}
        constraints = [
            (
                table,
                getattr(self, table),
                column,
                referencing_dfs.get((table, column), []),
            )
            for table, column in (*PRIMARY_KEYS.values(), *UNIQUE_KEYS.values())
        ]
        enforce_key_constraints(*constraints)
