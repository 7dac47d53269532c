"""Shared scratch space for intermediate results, and concurrent submission of Spark actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caselake.sources import files

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the run ends."""
    return f"{_get_run_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _get_run_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _run_folders_lock:
        if cache_key not in _run_folders:
            _run_folders[cache_key] = files.make_temporary_folder(
                spark, shared_dir, "caselake"
            )
    return _run_folders[cache_key]


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so it broadcasts the result in a join only when it is actually small.
    """
    return _write_and_read(rows, create_scratch_path(rows.sparkSession, label))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with files.passing_folder(spark, _get_run_dir(spark), "interim") as temp_dir:
        yield lambda rows: _write_and_read(rows, f"{temp_dir}/{uuid.uuid4().hex[:12]}")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scratch table with fewer files than cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
