"""JSON backups: the per-term archive written by ingestion, and files containing one JSON array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    posexplode,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from caselake.functions import report
from caselake.functions.expressions import length
from caselake.functions.json_text import decode, split_json_array
from caselake.schemas import REPORT_DOCUMENT, TEXT, prune_schema, record
from caselake.sources.releases import PartitionedTable

_BACKUP_CONTENT_SCHEMA = ArrayType(
    prune_schema(
        REPORT_DOCUMENT, ["safetyreportid", report.PRODUCT_PATH, report.TERM_PATH]
    )
)


class Archive(PartitionedTable):
    """JSON Lines files partitioned by search term.

    A save overwrites only the partitions present in the incoming data.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "search_term", replacing=True)

    def save_records(self, records: DataFrame) -> None:
        """Save records already serialized as single-line JSON in ``record_json``."""
        self.write(records.select("search_term", "record_json"), "text")

    def save_rows(self, df: DataFrame) -> None:
        """Save typed rows, serializing all columns except ``search_term`` as a JSON object."""
        self.write(df, "json")

    def records(self) -> DataFrame:
        """Read the archive as ``search_term`` and ``record_json`` columns."""
        lines = self.read(record(search_term=TEXT, value=TEXT), "text")
        return lines.withColumnRenamed("value", "record_json")

    def rows(self, schema: StructType) -> DataFrame:
        """Read the archive as ``search_term`` plus the columns of ``schema``."""
        return self.read(
            StructType([StructField("search_term", TEXT), *schema]), "json"
        )


def read_backup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``<term>.json`` files under ``folder`` into the ``archive_files`` schema."""
    reader = spark.read.format("binaryFile")
    files_df = reader.options(pathGlobFilter="*.json", recursiveFileLookup=True).load(
        folder
    )
    return files_df.select(
        col("path").alias("file_path"),
        col("content").cast("string"),
        col("modificationTime").cast("timestamp_ntz").alias("saved_at"),
    )


def damaged_backups(backups: DataFrame) -> DataFrame:
    """Return backup files whose content is not exactly one valid JSON array, with the reason."""
    content = col("content")
    reason = when(content.rlike(r"\S"), "not_a_json_array").otherwise("blank")
    corrupt_df = backups.filter(decode(content, _BACKUP_CONTENT_SCHEMA).isNull())
    return corrupt_df.select("file_path", "saved_at", reason.alias("reason"))


def parse_backup_records(backups: DataFrame) -> DataFrame:
    """Explode each valid backup file into one row per array element, skipping corrupt files."""
    content = col("content")
    parsed_df = backups.withColumn("report", decode(content, _BACKUP_CONTENT_SCHEMA))
    json_strings = split_json_array(content, col("report")).alias("json")
    exploded_df = parsed_df.select(
        "file_path", posexplode(arrays_zip("report", json_strings))
    )
    file_name = substring_index("file_path", "/", -1)
    return exploded_df.select(
        "file_path",
        (col("pos") + 1).alias("seq"),
        regexp_replace(file_name, r"\.json\z", "").alias("search_term"),
        col("col.report.safetyreportid").alias("safety_report_id"),
        length("col.report.patient.drug").alias("drug_entries"),
        length("col.report.patient.reaction").alias("reaction_entries"),
        col("col.json").alias("record_json"),
    )
