"""Maintain JSON backups and restore the raw layer from them without re-querying the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caselake.domain import TARGET_PRODUCTS
from caselake.functions.expressions import digest, length, timestamp_ntz_literal
from caselake.plans.layers.ingest import ingest_reports, load_raw
from caselake.schemas import SAFETY_REPORTS
from caselake.sources.archive import parse_backup_records, damaged_backups
from caselake.sources.corpus import read_corpus, search
from caselake.sources.lake import Lake
from caselake.sources.tables import read_table
from caselake.workspace import run_concurrently


def restore_from_files(lake: Lake, backups: DataFrame) -> DataFrame:
    """Load the raw layer from JSON array files and list corrupt files in a quarantine table."""
    records, _ = run_concurrently(
        lake.spark,
        lambda: load_raw(lake, parse_backup_records(backups)),
        lambda: lake.quarantine("damaged_backups").replace(damaged_backups(backups)),
    )
    return records


def restore_from_archive(lake: Lake) -> DataFrame:
    """Load the raw layer from the lake's archive, using the latest backup of each search term."""
    return load_raw(lake, lake.archive.records())


def archive_matching_reports(
    lake: Lake, corpus: DataFrame, terms: Sequence[str]
) -> None:
    """Archive the full corpus rows matching ``terms``. A term with no matches keeps its backup."""
    lake.archive.save_rows(search(corpus, terms).drop("matching_entries"))


def compare_with_archive(lake: Lake, loaded: DataFrame) -> DataFrame:
    """Reconcile ``loaded`` with the archive: record and difference counts per ``search_term``."""

    def hash_and_tag(records: DataFrame, loaded_flag: int) -> DataFrame:
        return records.select(
            "search_term",
            digest("record_json").alias("record"),
            lit(loaded_flag).alias("loaded"),
            lit(1 - loaded_flag).alias("archived"),
        )

    combined = hash_and_tag(loaded, 1).unionByName(
        hash_and_tag(lake.archive.records(), 0)
    )
    record_counts = combined.groupBy("search_term", "record").agg(
        F.sum("loaded").alias("loaded"), F.sum("archived").alias("archived")
    )
    return record_counts.groupBy("search_term").agg(
        F.sum("loaded").alias("loaded_records"),
        F.sum("archived").alias("archived_records"),
        F.sum(F.abs(col("loaded") - col("archived"))).alias("differences"),
    )


def replay_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw layer from ``archive_files`` and return one row per restored record.

    Blank or truncated files are rejected entirely, including any intact records they contain.
    """
    return restore_from_files(
        Lake(spark, lake_dir), read_table(spark, data_dir, "archive_files")
    )


def archive_overwrite_by_term(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    terms: Sequence[str] = TARGET_PRODUCTS,
    cutoff: str = "2024-01-01",
    later_runs: Sequence[Sequence[str]] = (("XYREM", "WAKIX"), ()),
) -> DataFrame:
    """Maintain one backup per search term over a series of runs and return the archived rows.

    The first run backs up rows published before ``cutoff`` for all ``terms``. Each of the
    ``later_runs`` backs up the newer rows for its own terms, overwriting only terms with matches.
    """
    lake = Lake(spark, lake_dir)
    corpus = read_corpus(spark, data_dir)
    is_recent = col("published_at") >= timestamp_ntz_literal(cutoff)
    archive_matching_reports(lake, corpus.filter(~is_recent), terms)
    for run_terms in later_runs:
        archive_matching_reports(lake, corpus.filter(is_recent), run_terms)
    return lake.archive.rows(SAFETY_REPORTS).select(
        "search_term",
        "record_id",
        col("safetyreportid").alias("safety_report_id"),
        "patient.narrative",
        length("patient.drug").alias("drug_entries"),
    )


def verify_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the landed pages, then verify per term that the archive can restore the raw layer."""
    lake = Lake(spark, lake_dir)
    return compare_with_archive(lake, ingest_reports(spark, data_dir, lake.root))
