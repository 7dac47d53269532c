"""Overlap between search results. A report returned by two search terms is stored twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence

from caselake.operators.joins import skew_join
from caselake.sources.pages import parse_envelope
from caselake.sources.tables import read_table
from caselake.workspace import materialize

_TERMS_PER_TILE = 256


def compute_term_overlap(pages: DataFrame) -> DataFrame:
    """Compute the overlap matrix of the search terms, one row per pair.

    Nothing is collected: shared reports are counted with a skew-aware self-join, and the matrix
    is partitioned into tiles of a few hundred terms.
    """
    search_results = pages.filter(col("http_status") == 200).select(
        "search_term",
        explode(parse_envelope()["results"]["safetyreportid"]).alias("report"),
    )
    term_reports = materialize(search_results.dropna().distinct(), "members")
    is_ordered_pair = col("term_a") < col("term_b")
    join_sides = (
        term_reports.toDF(term_col, "report") for term_col in ("term_a", "term_b")
    )
    by_pair = (
        skew_join(*join_sides, ["report"])
        .filter(is_ordered_pair)
        .groupBy("term_a", "term_b")
    )
    shared_counts = by_pair.agg(count("*").alias("shared_reports"))

    term_counts = materialize(term_reports.groupBy("search_term").count(), "terms")
    num_tiles = term_counts.count() // _TERMS_PER_TILE + 1
    tile_id = pmod(F.hash("search_term"), lit(num_tiles))
    tiled = term_counts.select(
        "*", tile_id, explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    matrix = tiled.toDF("term_a", "reports_a", "row", "column").join(
        tiled.toDF("term_b", "reports_b", "column", "row"), ["row", "column"]
    )
    pairs = matrix.filter(is_ordered_pair).select(
        "term_a", "term_b", "reports_a", "reports_b"
    )
    overlap = pairs.join(shared_counts, ["term_a", "term_b"], "left").fillna(
        {"shared_reports": 0}
    )
    union_size = col("reports_a") + col("reports_b") - col("shared_reports")
    return overlap.withColumn("jaccard", col("shared_reports") / union_size)


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports shared by each pair of search terms, over all pulls' parseable pages."""
    return compute_term_overlap(read_table(spark, data_dir, "response_pages"))
