"""Streaming jobs over the corpus: report upserts and alerts on serious drug-reaction pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from caselake.domain import TARGET_PRODUCTS
from caselake.functions import report
from caselake.functions.expressions import listed
from caselake.operators.joins import skew_join
from caselake.schemas import BIGINT, GOLD_REPORTS, INT, TEXT, record
from caselake.sources.corpus import get_current_cases
from caselake.sources.lake import Lake
from caselake.sources.releases import KeyedTable
from caselake.sources.tables import DEFAULT_BATCH_BYTES, stream_table
from caselake.streaming.runtime import start, build_upsert_writer

_CURRENT_REPORTS_SCHEMA = StructType(
    [*GOLD_REPORTS, *record(report_version=INT, record_id=BIGINT)]
)
_PAIR_KEY = ["drug_name", "reaction_term"]


def report_table(lake: Lake) -> KeyedTable:
    """Return the table holding the latest version of each report."""
    root = lake.path("streamed_reports")
    return KeyedTable(lake.spark, root, _CURRENT_REPORTS_SCHEMA, ["safety_report_id"])


def start_report_upserts(
    corpus_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest version of each report into ``report_table``.

    The state store holds the latest version seen for each report, so a micro-batch looks up only
    its own IDs and never scans the target table.
    """
    attributes = report.report_attributes()
    del attributes["safety_report_id"]
    latest_df = get_current_cases(
        corpus_df,
        **attributes,
        report_version=col("safetyreportversion"),
        record_id=col("record_id")
    )
    writer = build_upsert_writer(latest_df, report_table(lake))
    return start(writer, lake, "report_upserts", every, large_state=True)


class PairAlertMonitor:
    """Alerts once per drug-reaction pair when it reaches ``min_reports`` distinct serious reports.

    Pairs below the threshold store the report IDs seen so far, and the IDs are dropped once the
    alert fires, so state grows with the number of pairs rather than reports. IDs are deduplicated
    and written atomically with the alerts, so replaying a batch is idempotent.
    """

    SCHEMA = record(
        drug_name=TEXT,
        reaction_term=TEXT,
        witnesses=ArrayType(TEXT),
        reports_at_alert=BIGINT,
        alert_batch=BIGINT,
    )

    def __init__(
        self,
        lake: Lake,
        products: Sequence[str] = TARGET_PRODUCTS,
        min_reports: int = 3,
    ):
        self.lake = lake
        self.table = KeyedTable(
            lake.spark, lake.path("pair_alerts"), self.SCHEMA, _PAIR_KEY
        )
        self.products = products
        self.min_reports = min_reports

    def alerts(self) -> DataFrame:
        """Return all alerts so far, each with its triggering batch ID. Alerts are immutable."""
        return (
            self.table.read().filter(col("alert_batch").isNotNull()).drop("witnesses")
        )

    def start(self, corpus_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the alerting query on a stream of corpus rows."""
        writer = self.sightings(corpus_df).writeStream.foreachBatch(self.record)
        return start(writer, self.lake, "pair_alerts", every)

    def sightings(self, corpus_df: DataFrame) -> DataFrame:
        """Explode serious reports into one row per monitored product and reaction term.

        The ``witness`` column holds the report ID.
        """
        serious_df = corpus_df.filter(
            col("safetyreportid").isNotNull() & report.is_serious()
        )
        drugs_df = serious_df.select(
            explode(listed(report.products(), self.products)).alias("drug_name"),
            report.terms().alias("reaction_term"),
            col("safetyreportid").alias("witness"),
        )
        return drugs_df.withColumn("reaction_term", explode("reaction_term"))

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of ``sightings`` rows into the table and store any new alerts.

        Only pairs in the batch are written, regardless of how many others are pending.
        """
        incoming_df = skew_join(
            batch_df.distinct(), self.alerts().select(_PAIR_KEY), _PAIR_KEY, "left_anti"
        )
        matched_df = skew_join(
            self.table.read(),
            incoming_df.persist().select(_PAIR_KEY),
            _PAIR_KEY,
            "left_semi",
        )
        existing_df = matched_df.select(
            *_PAIR_KEY, explode("witnesses").alias("witness")
        )
        pair_reports_df = incoming_df.unionByName(existing_df).distinct().persist()
        try:
            counts_df = pair_reports_df.groupBy(_PAIR_KEY).agg(
                count("*").alias("reports_at_alert")
            )
            new_alerts_df = counts_df.filter(
                col("reports_at_alert") >= self.min_reports
            )
            pending_by_pair = skew_join(
                pair_reports_df, new_alerts_df, _PAIR_KEY, "left_anti"
            ).groupBy(_PAIR_KEY)
            updates_df = pending_by_pair.agg(
                collect_list("witness").alias("witnesses")
            ).unionByName(
                new_alerts_df.withColumn("alert_batch", lit(batch_id).cast("long")),
                allowMissingColumns=True,
            )
            self.table.upsert(updates_df)
        finally:
            pair_reports_df.unpersist()
            incoming_df.unpersist()


def stream_upsert_reports(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Upsert a stream of reports and their follow-ups into the report table and return it.

    Each ID has exactly one row, taken entirely from its latest version, so the primary key stays
    unique. Late-arriving older versions never overwrite newer ones.
    """
    lake = Lake(spark, lake_dir)
    corpus_df = stream_table(spark, data_dir, "safety_reports", batch_bytes)
    start_report_upserts(corpus_df, lake).awaitTermination()
    return report_table(lake).read()


def stream_pair_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    products: Sequence[str] = TARGET_PRODUCTS,
    min_reports: int = 3,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Alert when a drug-reaction pair reaches ``min_reports`` serious reports; return all alerts.

    ``reports_at_alert`` is the distinct report count at the end of the triggering batch.
    """
    monitor = PairAlertMonitor(Lake(spark, lake_dir), products, min_reports)
    monitor.start(
        stream_table(spark, data_dir, "safety_reports", batch_bytes)
    ).awaitTermination()
    return monitor.alerts().drop("alert_batch")
