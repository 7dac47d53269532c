"""Schema-on-read for the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    raise_error,
    when,
)

from caselake.functions.json_text import decode, is_json
from caselake.schemas import REPORT_DOCUMENT, prune_schema
from caselake.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_adverse_events`` table with its declared schema."""
    return read_table(spark, data_dir, "raw_adverse_events")


def parse_reports(raw_df: DataFrame, *paths: str) -> DataFrame:
    """Parse the ``record_json`` fields named by the dotted ``paths`` and add them as typed columns.

    The result is structured like the typed corpus, so the same expressions work on both. Invalid
    JSON fails the job instead of being silently dropped; valid non-object JSON yields null fields.
    """
    json_col = col("record_json")
    parse_error = raise_error(
        concat_ws(": ", lit("raw record is not valid JSON"), json_col)
    )
    document = coalesce(
        decode(json_col, prune_schema(REPORT_DOCUMENT, paths)),
        when(~is_json(json_col), parse_error),
    )
    # The generator blocks predicate pushdown, so downstream filters do not each re-parse the JSON.
    return raw_df.select("*", inline(array(document)))
