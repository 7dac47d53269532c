"""A case-level star schema for all products, deduplicating follow-ups and flagged duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    max_by,
    posexplode,
    row_number,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StructType

from caselake.functions import report
from caselake.operators.constraints import enforce_key_constraints
from caselake.operators.joins import lookup_join, skew_join
from caselake.operators.numbering import number_rows
from caselake.plans.cases.duplicates import flagged_cases
from caselake.plans.quality.drug_names import match_to_catalog
from caselake.schemas import BIGINT, GOLD_REPORTS, INT, TEXT, conform_to_schema, record
from caselake.sources.buckets import BucketSpec, get_shuffle_partitions
from caselake.sources.corpus import get_current_cases, read_corpus
from caselake.sources.lake import Lake, TableSet
from caselake.sources.tables import read_table
from caselake.workspace import run_concurrently, materialize, create_scratch_path

VIEW_NAME = "case_analysis_view"
UNRESOLVED = "quarantine/unresolved_drug_entries"

_ATTRIBUTES = StructType(
    [field for field in GOLD_REPORTS if field.name != "receive_year"]
)
_TABLES = {
    "cases": StructType([*record(case_id=TEXT, case_size=BIGINT), *_ATTRIBUTES]),
    "case_drugs": record(drug_id=INT, drug_name=TEXT),
    "case_reactions": record(case_id=TEXT, drug_id=INT, reaction_term=TEXT),
    "case_reports": record(safety_report_id=TEXT, case_id=TEXT, case_size=BIGINT),
    UNRESOLVED: record(case_id=TEXT, entry_position=INT, product_text=TEXT),
}
_BUCKETED = ("cases", "case_reactions")
# Maximum number of spellings to broadcast (about 1 MB), regardless of corpus size.
_COMMON_SPELLINGS = 10_000


class CaseStar(TableSet):
    """Case, drug, fact, report-to-case mapping and quarantine tables, published together.

    Cases and facts are bucketed identically on ``case_id``, so neither validation nor the view
    shuffles the facts. A case takes its facts from one report, however many reports it contains.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.path("case_star"), _TABLES)

    def refresh(self, corpus: DataFrame, catalog: DataFrame) -> None:
        """Replace all tables, keeping the previous release if a constraint is violated."""
        release = self.draft()
        # A single-report case shares its report's id, so version selection already puts the row
        # in the right bucket.
        bucket_spec = BucketSpec("case_id", get_shuffle_partitions(self.spark))
        members, names = run_concurrently(
            self.spark,
            lambda: self.write(release, "case_reports", flagged_cases(corpus)),
            lambda: materialize(_resolve_drug_names(corpus, catalog), "names"),
        )
        cases = _select_representative_reports(corpus, members)
        entries = _join_drug_names(cases, names)
        unresolved = entries.filter(col("drug_name").isNull())
        unresolved = unresolved.withColumn("entry_position", col("index") + 1)

        def write_bucketed(name: str, df: DataFrame) -> None:
            bucket_spec.write(
                conform_to_schema(df, _TABLES[name]), f"{self.folder(release)}/{name}"
            )

        def write_drugs_and_facts() -> None:
            resolved = entries.select("case_id", "drug_name").dropna()
            numbered = number_rows(
                resolved.select("drug_name").distinct(), ["drug_name"], "drug_id"
            )
            drugs = self.write(release, "case_drugs", numbered)
            terms = cases.select("case_id", "terms")
            terms = bucket_spec.write(terms, create_scratch_path(self.spark, "terms"))
            facts = _get_distinct_case_drugs(resolved, drugs, bucket_spec).join(
                terms, "case_id"
            )
            write_bucketed(
                "case_reactions", facts.withColumn("reaction_term", explode("terms"))
            )

        run_concurrently(
            self.spark,
            write_drugs_and_facts,
            lambda: write_bucketed("cases", cases),
            lambda: self.write(release, UNRESOLVED, unresolved),
        )
        self._enforce(release, bucket_spec.count)
        self.publish(release, buckets=bucket_spec.count)

    def view(self) -> DataFrame:
        """Register and return the ``VIEW_NAME`` temp view: facts joined to cases and drugs."""
        release = self.current()
        cases, drugs, facts, *_ = self._tables(
            release, self.notes_of(release).get("buckets")
        )
        joined = skew_join(facts.join(cases, "case_id"), drugs, ["drug_id"])
        columns = "case_id", "drug_name", "reaction_term", *cases.columns[1:]
        joined.select(*columns).createOrReplaceTempView(VIEW_NAME)
        return self.spark.table(VIEW_NAME)

    def _tables(self, release: str, buckets: int | None) -> list[DataFrame]:
        """Read all tables of a release. ``buckets`` is its bucket count at write time, if any."""

        def load_table(name: str) -> DataFrame:
            if not buckets or name not in _BUCKETED:
                return self.table(name, release)
            path = f"{self.folder(release)}/{name}"
            return BucketSpec("case_id", buckets).read(self.spark, path, _TABLES[name])

        return [load_table(name) for name in _TABLES]

    def _enforce(self, release: str, buckets: int) -> None:
        cases, drugs, facts, members, _ = self._tables(release, buckets)
        fact_key = when(col("reaction_term").isNotNull(), struct("*")).alias("fact")
        enforce_key_constraints(
            ("cases", cases, "case_id", [facts, members]),
            ("case_drugs", drugs, "drug_id", [facts]),
            ("case_drugs", drugs, "drug_name", []),
            ("case_reactions", _find_invalid_facts(facts).select(fact_key), "fact", []),
            ("case_reports", members, "safety_report_id", []),
        )


def _get_distinct_case_drugs(
    entries: DataFrame, drugs: DataFrame, buckets: BucketSpec
) -> DataFrame:
    """Return distinct ``(case_id, drug_id)`` pairs, partitioned and sorted for a bucketed join.

    Deduplication reuses the sort that the join already requires, so it needs no extra memory.
    """
    pairs = skew_join(entries, drugs, ["drug_name"]).select("case_id", "drug_id")
    row_num = row_number().over(Window.partitionBy(pairs.columns).orderBy("drug_id"))
    numbered = pairs.repartition(buckets.count, "case_id").withColumn("copy", row_num)
    return numbered.filter(col("copy") == 1).drop("copy")


def _find_invalid_facts(facts: DataFrame) -> DataFrame:
    """Return facts that are duplicated or have a null ``reaction_term``.

    Duplicates share a bucket, so they are detected without a shuffle.
    """
    counted = facts.withColumn(
        "copies", count("*").over(Window.partitionBy(facts.columns))
    )
    return counted.filter((col("copies") > 1) | col("reaction_term").isNull()).drop(
        "copies"
    )


def _resolve_drug_names(corpus: DataFrame, catalog: DataFrame) -> DataFrame:
    matches = match_to_catalog(corpus, catalog)
    drug_name = upper("brand_name").alias("drug_name")
    return matches.select("product_text", drug_name, "entries").dropna()


def _join_drug_names(cases: DataFrame, names: DataFrame) -> DataFrame:
    """Return every drug entry of ``cases`` with its ``drug_name``, or null if unresolved.

    The number of spellings grows with the corpus, but most entries use a common one. Those are
    resolved with a broadcast join, and only the rest are shuffled to join against all ``names``.
    """
    common_names = names.orderBy(desc("entries"), "product_text").limit(
        _COMMON_SPELLINGS
    )
    entries = cases.select(
        "case_id", posexplode("texts").alias("index", "product_text")
    )
    joined = entries.join(
        broadcast(common_names.drop("entries")), "product_text", "left"
    )
    joined = materialize(joined, "entries")
    remaining = joined.filter(col("drug_name").isNull()).drop("drug_name")
    remaining = materialize(
        lookup_join(remaining, names.drop("entries"), ["product_text"], "left"), "rare"
    )
    return joined.filter(col("drug_name").isNotNull()).unionByName(remaining)


def _select_representative_reports(corpus: DataFrame, members: DataFrame) -> DataFrame:
    """Return the most recently published current report among each case's ``members``.

    Single-report cases need no deduplication, so only multi-report cases are shuffled by case.
    """
    fields = report.report_attributes()
    del fields["safety_report_id"], fields["receive_year"]
    fields |= {"texts": col(report.PRODUCT_PATH), "terms": report.terms()}
    sort_keys = {name: col(name) for name in ("published_at", "record_id")}
    current = get_current_cases(corpus, **fields, **sort_keys)
    reports = materialize(current.join(members, "safety_report_id"), "reports")

    latest = max_by(struct("case_size", *current.columns), struct(*sort_keys)).alias(
        "latest"
    )
    by_case = reports.filter(col("case_size") > 1).groupBy("case_id")
    deduplicated = materialize(
        by_case.agg(latest).select("case_id", "latest.*"), "winners"
    )
    return reports.filter(col("case_size") == 1).unionByName(deduplicated)


def build_case_star(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and validate the case star schema for all products and return its analysis view.

    A case groups all reports flagged as duplicates of each other and is represented by the most
    recently published of their current versions. Medication names are resolved against the
    catalogue, so different spellings of a brand count once. Unresolved entries are quarantined.
    """
    star = CaseStar(Lake(spark, lake_dir))
    star.refresh(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )
    return star.view()
