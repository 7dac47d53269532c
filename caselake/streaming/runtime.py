"""Shared streaming utilities: checkpoints, triggers, state store config and exact deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caselake.sources.lake import Lake
from caselake.sources.releases import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter,
    lake: Lake,
    name: str,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the lake.

    ``large_state`` stores state in RocksDB instead of on the heap; existing session settings take
    precedence. The query copies the config at startup, so the temporary settings are then unset.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", lake.path(f"progress/{name}")
    )
    conf = lake.spark.conf
    temp_conf_keys = [
        key for key in _STATE_SETTINGS if large_state and conf.get(key, None) is None
    ]
    for key in temp_conf_keys:
        conf.set(key, _STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in temp_conf_keys:
            conf.unset(key)


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that idempotently upserts each micro-batch's updated groups into ``table``."""
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, batch_id: table.upsert(batch_df))


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, regardless of how late duplicates arrive.

    The state store holds only keys. Streaming deduplication has no map-side combine, so a hot key
    would send all its duplicates to one task. To avoid this skew, each Arrow batch is deduplicated
    first. Only the key columns are sent to Python; the other columns stay in the JVM.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(keys)
        row_indices = np.arange(len(keys))
        groups = table.append_column("_row", [row_indices]).group_by(
            table.column_names, False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
        )

    is_first_udf = arrow_udf(is_first_occurrence, "boolean").asNondeterministic()
    return stream_df.filter(is_first_udf(struct(*key_columns))).dropDuplicates(
        list(key_columns)
    )
