"""Document keys and helpers for storing operator results and joining them back to their rows.

Operators read ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string.
- Rows with the same id and text are one document, and each receives that document's result.
- Rows with the same id but different text are distinct documents, ordered by a hash of the text.
- Documents with a null id sort last.
- Other columns pass through, unless a result column of the same name overwrites them.
- Empty input returns an empty DataFrame with the usual schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from caselake.operators.joins import skew_join

DOC_KEY_COLUMNS = ["_id", "_variant"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> list[Column]:
    """Return the non-null ``DOC_KEY_COLUMNS`` expressions that identify and order documents."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("_id"),
        xxhash64(doc_id.isNull(), text_or_empty()).alias("_variant"),
    ]


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results`` to ``docs`` on ``DOC_KEY_COLUMNS``, which must be unique in ``results``."""
    keyed_docs = docs.select(*document_key(), struct("*").alias("_row"))
    result_cols = [name for name in results.columns if name not in DOC_KEY_COLUMNS]
    passthrough_cols = [
        col("_row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return skew_join(keyed_docs, results, DOC_KEY_COLUMNS, how).select(
        *passthrough_cols, *result_cols
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise they accumulate until the next JVM garbage collection, so an operator with several
    materialized steps needs enough disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
