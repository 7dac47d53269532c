"""Source data quality: field validity, timeliness and JSON schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    min_by,
    struct,
    when,
    year,
)

from caselake import domain
from caselake.functions import report
from caselake.functions.cleaning import compact_date, whole_number
from caselake.operators.json_inventory import build_path_inventory
from caselake.operators.quantiles import histogram, quantile
from caselake.sources.documents import parse_reports, read_raw
from caselake.workspace import materialize

_CLEANED_PATHS = (
    "receivedate",
    "serious",
    "patient.patientonsetage",
    "patient.patientsex",
)


def compare_raw_and_cleaned_fields(raw: DataFrame) -> DataFrame:
    """Return one row per raw record with its cleaned report attributes and their raw values."""
    cleaned_cols = [
        column.alias(name) for name, column in report.report_attributes().items()
    ]
    raw_cols = [
        col(path).alias(f"raw_{path.split('.')[-1]}") for path in _CLEANED_PATHS
    ]
    return parse_reports(raw, *report.ATTRIBUTE_PATHS).select(
        *cleaned_cols, *raw_cols, "loaded_at"
    )


def count_field_statuses(raw: DataFrame) -> DataFrame:
    """Count records per cleaned field and status, validating each distinct value only once."""
    fields = parse_reports(raw, *_CLEANED_PATHS).select(*_CLEANED_PATHS)
    values = fields.unpivot([], fields.columns, "field_name", "text")
    value_counts = values.groupBy("field_name", "text").count()
    return value_counts.groupBy("field_name", _field_status().alias("status")).agg(
        F.sum("count").alias("records"),
        count("text").alias("distinct_values"),
        min_by("text", struct(-col("count"), "text")).alias("top_value"),
    )


def _field_status() -> Column:
    field, text = col("field_name"), col("text")
    is_plausible = (
        when(
            field == "receivedate",
            year(compact_date(text)).between(*domain.PLAUSIBLE_YEARS),
        )
        .when(
            field == "patientonsetage",
            whole_number(text).between(*domain.PLAUSIBLE_AGES),
        )
        .when((field == "serious") & text.isin(*domain.SERIOUSNESS_LABELS), True)
        .when((field == "patientsex") & text.isin(*domain.SEX_LABELS), True)
    )
    return (
        when(text.isNull(), "missing")
        .when(is_plausible.isNull(), "invalid")
        .when(is_plausible, "valid")
        .otherwise("implausible")
    )


def summarize_ages_by_unit(raw: DataFrame) -> DataFrame:
    """Summarize parseable ages per unit: record counts and mean age, as stored and in years."""
    reports = parse_reports(
        raw, "patient.patientonsetage", "patient.patientonsetageunit"
    )
    ages = reports.select(
        col("patient.patientonsetageunit").alias("unit_code"),
        whole_number(col("patient.patientonsetage")).alias("age"),
    )
    conversions = [
        when(col("unit_code") == code, col("age") * years)
        for code, years in domain.YEARS_PER_AGE_UNIT.items()
    ]
    age_in_years = coalesce(*conversions)
    is_misleading = col("age").between(*domain.PLAUSIBLE_AGES) & (
        F.abs(age_in_years - col("age")) >= 1
    )
    by_unit = ages.filter(col("age").isNotNull()).groupBy("unit_code")
    return by_unit.agg(
        count("*").alias("records"),
        count_if(is_misleading).alias("misleading_records"),
        avg("age").alias("mean_stored_age"),
        avg(age_in_years).alias("mean_age_in_years"),
    )


def compute_sender_quality(raw: DataFrame) -> DataFrame:
    """Compute volume, completeness and exact delay quantiles per sender. Nulls form one group."""
    paths = (
        "senderorganization",
        "safetyreportid",
        "receivedate",
        "patient.patientsex",
    )
    records = parse_reports(raw, *paths).select(
        col("senderorganization").alias("sender"),
        "safetyreportid",
        report.valid_sex_code().alias("sex"),
        datediff(col("loaded_at").cast("date"), report.receive_date()).alias("delay"),
    )
    records = materialize(records, "deliveries")
    volumes = records.groupBy("sender").agg(
        count("*").alias("records"),
        count_distinct("safetyreportid").alias("reports"),
        (count("sex") / count("*")).alias("sex_known_share"),
    )
    delays = (
        histogram(records, ["sender"], "delay")
        .groupBy(col("sender").alias("dated_sender"))
        .agg(
            F.sum("frequency").alias("dated_records"),
            quantile("delay", 50).alias("median_delay"),
            quantile("delay", 90).alias("p90_delay"),
        )
    )
    metrics = volumes.join(
        delays, col("sender").eqNullSafe(col("dated_sender")), "left"
    )
    return metrics.drop("dated_sender").fillna({"dated_records": 0})


def clean_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw record's date, age and codes before and after cleaning, to trace a value."""
    return compare_raw_and_cleaned_fields(read_raw(spark, data_dir))


def age_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse age, which ignores the unit, with the age in years.

    A record is misleading if its stored age is plausible but off by a year or more.
    """
    return summarize_ages_by_unit(read_raw(spark, data_dir))


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often dates, ages and codes are missing, invalid, implausible or valid.

    Cleaning silently converts bad values to null or Unknown. This audit counts them and reports
    the most frequent raw value for each status.
    """
    return count_field_statuses(read_raw(spark, data_dir))


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sending organisation on completeness and on the days from receipt to load."""
    return compute_sender_quality(read_raw(spark, data_dir))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the raw layer, with its first and last load times.

    The raw layer does not enforce a schema, so new fields and type changes are detected here.
    """
    inventory = build_path_inventory(
        read_raw(spark, data_dir), "record_json", "loaded_at"
    )
    return inventory.withColumnsRenamed(
        {
            "documents": "records",
            "first_seen": "first_loaded_at",
            "last_seen": "last_loaded_at",
        }
    )
