"""Exploratory queries on the analysis view: row previews, column profiles and distributions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from caselake.functions.expressions import round_half_even, total
from caselake.operators.joins import lookup_join
from caselake.operators.ranking import ascending, top_k
from caselake.sources.lake import read_star
from caselake.star import VIEW_COLUMNS, Star

_JOIN_KEYS = ("safety_report_id", "drug_id")
_DIMENSIONS = ["drug_name", "seriousness", "receive_year"]


def profile_columns(star: Star) -> DataFrame:
    """Return the position, data type, row count and non-null count of each view column."""

    def mask_values(table: DataFrame) -> DataFrame:
        non_keys = [name for name in table.columns if name not in _JOIN_KEYS]
        return table.withColumns(
            {name: when(col(name).isNotNull(), True) for name in non_keys}
        )

    # Only nullness matters here, and masking the values lets rows aggregate into far fewer groups.
    masked = Star(
        mask_values(star.drugs), mask_values(star.reports), mask_values(star.reactions)
    )
    counts = masked.tally(
        *(name for name in VIEW_COLUMNS if name != "safety_report_id")
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            total("view_rows").alias("row_count"),
            total(when(col(name).isNotNull(), col("view_rows"))).alias(
                "non_null_count"
            ),
        )
        for position, (name, data_type) in enumerate(star.view().dtypes, start=1)
    ]
    return counts.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def get_first_view_rows(star: Star, n: int = 5) -> DataFrame:
    """Return the first ``n`` view rows, sorted by all columns.

    These can only come from the first ``n`` facts with a matching report and drug, so only those
    facts are joined to the report attributes.
    """
    report_ids = star.reports.select("safety_report_id").distinct()
    with_drug = lookup_join(star.reactions, star.drugs, ["drug_id"])
    facts = lookup_join(with_drug, report_ids, ["safety_report_id"], "left_semi")
    fact_order = ascending(*(name for name in VIEW_COLUMNS if name in facts.columns))
    first_facts = broadcast(facts.orderBy(fact_order).limit(n))
    rows = star.reports.join(first_facts, "safety_report_id").select(VIEW_COLUMNS)
    return top_k(rows, ascending(*VIEW_COLUMNS), n, "position")


def get_latest_reports(reports: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` distinct report rows with the latest ``receive_date``."""
    tiebreakers = ascending(
        *(name for name in reports.columns if name != "receive_date")
    )
    order = [desc_nulls_last("receive_date"), *tiebreakers]
    return top_k(reports.distinct(), order, n, "position")


def compute_distributions(star: Star) -> DataFrame:
    """Return the view row count, share and date range per non-null value of each dimension."""
    string_columns = [col(name).cast("string") for name in _DIMENSIONS]
    counts = (
        star.tally(*_DIMENSIONS, "receive_date")
        .select("view_rows", "receive_date", *string_columns)
        .unpivot(["view_rows", "receive_date"], _DIMENSIONS, "dimension", "value")
        .filter(col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(
            F.sum("view_rows").alias("row_count"),
            F.min("receive_date").alias("first_date"),
            F.max("receive_date").alias("last_date"),
        )
    )
    window = Window.partitionBy("dimension")
    share = col("row_count") / F.sum("row_count").over(window)
    return counts.select(
        "dimension",
        "value",
        row_number()
        .over(window.orderBy(_distribution_sort_key(), "value"))
        .alias("position"),
        "row_count",
        round_half_even(share, 3).alias("share"),
        "first_date",
        "last_date",
    )


def _distribution_sort_key() -> Column:
    """Sort years chronologically for readability, and other values by descending row count."""
    is_year = col("dimension") == "receive_year"
    return when(is_year, col("value").try_cast("long")).otherwise(-col("row_count"))


def star_analysis_view(
    spark: SparkSession, data_dir: str, name: str = "star_analysis_view"
) -> DataFrame:
    """Register the star schema as a denormalised SQL view called ``name`` and return its rows."""
    return read_star(spark, data_dir).register(name)


def view_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the analysis view: its row count, and each column's type and non-null count."""
    return profile_columns(read_star(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return a deterministic preview of the view rows with the lowest reaction ids."""
    return get_first_view_rows(read_star(spark, data_dir), n)


def latest_reports(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the most recently received reports, with duplicate rows removed."""
    return get_latest_reports(read_star(spark, data_dir).reports, n)


def analysis_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the view by drug, seriousness and year. The counts are view rows, not reports."""
    return compute_distributions(read_star(spark, data_dir))
