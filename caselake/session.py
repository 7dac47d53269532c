"""SparkSession builder with defaults tuned for these jobs, which also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report JSON compresses well and is costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Small shuffle partitions often fan out, e.g. when reports explode into product-reaction pairs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A refresh compiles several hundred generated classes, which later batches reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Arguments take precedence over ``spark-submit`` settings, which override the defaults.
    """
    overrides = {**(settings or {}), **({"spark.master": master} if master else {})}
    # The spark-submit settings can only be read after the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll((DEFAULT_SETTINGS | overrides).items())
    )
    submit_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not submit_conf.contains(key)
    }
    return (
        SparkSession.builder.appName("caselake")
        .config(map=defaults | overrides)
        .getOrCreate()
    )
