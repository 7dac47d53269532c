"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the fully qualified paths under ``folder`` that match a glob pattern, sorted."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def find_last_matching_path(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last path :func:`list_matching_paths` would list, or None if nothing matches.

    Only that path is fetched from the JVM.
    """
    statuses = _glob(spark, folder, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary directory in ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
