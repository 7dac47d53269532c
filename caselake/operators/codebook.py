"""Hash encoding of strings as integers, for cheaper shuffles and aggregations."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, posexplode, transform, xxhash64

from caselake.operators.joins import _get_conf_bytes
from caselake.workspace import run_concurrently, materialize

# Ordered by output width, so the narrowest collision-free hash is chosen.
_HASHES = (F.hash, xxhash64)
_TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_task_bytes_lock = threading.RLock()


class Codebook:
    """Maps each string in a single-column DataFrame of distinct, non-null values to a code.

    Codes are hashes, so encoding needs no join or broadcast regardless of vocabulary size. A hash
    function is used only if it has no collisions on the vocabulary, which keeps results exact.
    If every hash function collides, the strings are left unencoded.
    """

    def __init__(self, texts: DataFrame):
        self._texts = materialize(texts.toDF("_text"), "texts")
        self._code = next(filter(self._tells_apart, _HASHES), lambda text: text)

    def encode(self, texts: Column) -> Column:
        """Encode an array of strings, all of which must be in the codebook."""
        return transform(texts, lambda text: self._code(text))

    def decode(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the codes in ``column`` with their original strings."""
        lookup = self._texts.withColumn(column, self._code(col("_text")))
        return rows.join(lookup, column).withColumn(column, col("_text")).drop("_text")

    def excerpt(self, texts: Sequence[str]) -> dict[int | str, str]:
        """Collect a code-to-string mapping for a short list of ``texts``, skipping unknown ones."""
        text_col = col("_text")
        found = self._texts.filter(text_col.isin(list(texts))).select(
            self._code(text_col), text_col
        )
        return dict(found.collect())

    def _tells_apart(self, hash_fn: Callable[[Column], Column]) -> bool:
        hash_counts = self._texts.groupBy(hash_fn(col("_text"))).count()
        return hash_counts.filter(col("count") > 1).isEmpty()


def build_codebooks(rows: DataFrame, *arrays: Column) -> list[Codebook]:
    """Build one codebook per string array column, in a single scan of ``rows``."""
    tagged = rows.select(posexplode(array(*arrays)).alias("kind", "texts"))
    texts = materialize(
        tagged.select("kind", explode("texts")).dropna().distinct(), "vocabulary"
    )
    vocabs = [
        texts.filter(col("kind") == kind).drop("kind") for kind in range(len(arrays))
    ]
    return run_concurrently(
        rows.sparkSession, *(partial(Codebook, vocab) for vocab in vocabs)
    )


@contextmanager
def tasks_sized_for_codes(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the advisory partition size for adaptive query execution (AQE).

    AQE coalesces partitions by byte size, and encoded rows are about half as large. Otherwise each
    task would aggregate twice as many rows and need a larger hash table than with plain strings.
    """
    with _task_bytes_lock:
        original_size = spark.conf.get(_TASK_BYTES)
        spark.conf.set(_TASK_BYTES, max(1, _get_conf_bytes(spark, _TASK_BYTES) // 2))
        try:
            yield
        finally:
            spark.conf.set(_TASK_BYTES, original_size)
