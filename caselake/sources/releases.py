"""Atomic table updates on plain files: write a new directory, then publish it with a marker file.

Readers only see published releases, so a failed or rejected job leaves the table unchanged, and a
job can read the table it replaces. Nothing is overwritten or deleted; ``superseded()`` lists the
directories that a retention policy may expire. Each table supports one writer at a time.
"""

import json
import uuid
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from caselake.operators.joins import skew_join
from caselake.schemas import TEXT
from caselake.sources import files

_MARKERS_PER_FOLDER = 1000
# Spark's JSON writer truncates timestamps to milliseconds by default.
# Other formats ignore these options.
_EXACT_TIMES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class NotPublished(LookupError):
    """Raised when reading a table that has no published release."""


class ReleaseStore:
    """Manages the releases under a root directory. Release names sort in publication order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def published(self) -> list[str]:
        """Return the names of all published releases, oldest first."""
        return [
            PurePosixPath(marker).stem
            for folder in self._marker_folders()
            for marker in files.list_matching_paths(self.spark, folder, "*.json")
        ]

    def newest(self) -> str | None:
        """Return the name of the latest published release, or None if there is none."""
        for folder in reversed(self._marker_folders()):
            if marker := files.find_last_matching_path(self.spark, folder, "*.json"):
                return PurePosixPath(marker).stem
        return None

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return self.newest() is not None

    def current(self) -> str:
        """Return the name of the latest published release, or raise ``NotPublished``."""
        latest_release = self.newest()
        if latest_release is None:
            raise NotPublished(f"nothing is published in {self.root}")
        return latest_release

    def draft(self) -> str:
        """Generate the next release name. A random suffix avoids clashes with abandoned drafts."""
        latest_release = self.newest()
        next_number = _parse_release_number(latest_release) + 1 if latest_release else 1
        return f"v{next_number:09d}-{uuid.uuid4().hex[:8]}"

    def folder(self, release: str) -> str:
        """Return the data directory of a release."""
        return f"{self.root}/release={release}"

    def publish(self, release: str, **metadata: Any) -> None:
        """Make a written release visible to readers, recording metadata such as its lineage."""
        files.write_text_file(self.spark, self._marker(release), json.dumps(metadata))

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest release, or an empty dict if there is no release."""
        latest_release = self.newest()
        return (
            json.loads(files.read_text_file(self.spark, self._marker(latest_release)))
            if latest_release
            else {}
        )

    def notes_of(self, release: str) -> dict[str, Any]:
        """Return the metadata of a specific published release, even if it has been superseded."""
        return json.loads(files.read_text_file(self.spark, self._marker(release)))

    def superseded(self) -> list[str]:
        """Return the published directories that new readers no longer use."""
        return [self.folder(release) for release in self.published()[:-1]]

    def unpublished(self) -> list[str]:
        """Return the draft directories, including any that a running job is still writing."""
        published = set(self.published())
        all_folders = files.list_matching_paths(
            self.spark, self.root, self._folder_pattern()
        )
        return [
            folder
            for folder in all_folders
            if folder.rpartition("=")[2] not in published
        ]

    def _folder_pattern(self) -> str:
        return "release=*"

    def _marker(self, release: str) -> str:
        """Return the marker path. Markers are sharded so finding the latest never lists them all."""
        shard = _parse_release_number(release) // _MARKERS_PER_FOLDER
        folder = f"_published/later/{shard:06d}" if shard else "_published"
        return f"{self.root}/{folder}/{release}.json"

    def _marker_folders(self) -> list[str]:
        marker_root = f"{self.root}/_published"
        return [
            marker_root,
            *files.list_matching_paths(self.spark, marker_root, "later/*"),
        ]


class StoredTable(ReleaseStore):
    """A table where each release is a full snapshot."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ):
        super().__init__(spark, root)
        self.schema = schema

    def stage(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write ``rows`` without publishing, and return the release name and the staged data."""
        release = self.draft()
        rows.write.parquet(self.folder(release))
        return release, self.spark.read.schema(rows.schema).parquet(
            self.folder(release)
        )

    def replace(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Replace the table contents with ``rows`` and return them read back from storage."""
        release, staged_df = self.stage(rows)
        self.publish(release, **metadata)
        return staged_df

    def read(self, release: str | None = None) -> DataFrame:
        """Read the given release, defaulting to the latest."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self.folder(release or self.current()))


class PartitionedTable(ReleaseStore):
    """A table partitioned by ``column``. A write affects only the partitions present in its data.

    If ``replacing`` is true, a write supersedes those partitions; otherwise it appends to them.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, replacing: bool):
        super().__init__(spark, root)
        self.column = column
        self.replacing = replacing

    def write(self, rows: DataFrame, file_format: str = "parquet") -> None:
        """Write ``rows`` and publish all affected partitions atomically."""
        release = self.draft()
        writer = rows.withColumn("release", lit(release)).write.options(**_EXACT_TIMES)
        writer.partitionBy(self.column, "release").save(
            self.root, file_format, "append"
        )
        self.publish(release)

    def read(self, schema: StructType, file_format: str = "parquet") -> DataFrame:
        """Read the current rows. ``schema`` must include the partition column."""
        live_folders, _ = self._folders()
        return _read_release_folders(self, live_folders, schema, file_format).select(
            schema.names
        )

    def superseded(self) -> list[str]:
        return self._folders()[1]

    def _folder_pattern(self) -> str:
        return f"{self.column}=*/release=*"

    def _folders(self) -> tuple[list[str], list[str]]:
        published = set(self.published())
        all_folders = files.list_matching_paths(
            self.spark, self.root, self._folder_pattern()
        )
        folders = [
            folder for folder in all_folders if folder.rpartition("=")[2] in published
        ]
        if not self.replacing:
            return folders, []
        latest_by_partition = {folder.rpartition("/")[0]: folder for folder in folders}
        return list(latest_by_partition.values()), sorted(
            set(folders) - set(latest_by_partition.values())
        )


class KeyedTable(ReleaseStore):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each upsert writes only its own rows as a delta, and reads filter out older rows with the same
    keys. To keep reads cheap, deltas are compacted once there are ``max_changes`` of them. The
    base release is rewritten only when the deltas have reached a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: list[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.key = key
        self.max_changes = max_changes

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all stored rows with the same keys. Keys must not be null."""
        base, *deltas = self._store(rows, on_top_of=self._live())
        if len(deltas) < self.max_changes:
            return
        if 4 * sum(map(self._bytes, deltas)) < self._bytes(base):
            self._store(self._resolved(deltas), on_top_of=[base])
        else:
            self._store(self.read(), on_top_of=[])

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first upsert."""
        return self._resolved(self._live())

    def superseded(self) -> list[str]:
        live_releases = self._live()
        return [
            self.folder(release)
            for release in self.published()
            if release not in live_releases
        ]

    def _live(self) -> list[str]:
        return self.notes().get("live", [])

    def _bytes(self, release: str) -> int:
        return files.size(self.spark, self.folder(release))

    def _resolved(self, releases: list[str]) -> DataFrame:
        """Merge ``releases``, keeping each key's rows from the latest release that contains it."""
        df = self._rows_of(releases)
        if len(releases) > 1:
            deltas_by_key = self._rows_of(releases[1:]).groupBy(self.key)
            df = skew_join(
                df, deltas_by_key.agg(F.max("release").alias("last")), self.key, "left"
            )
            df = df.filter(col("release") == coalesce("last", "release"))
        return df.select(self.schema.names)

    def _rows_of(self, releases: list[str]) -> DataFrame:
        return _read_release_folders(
            self, [self.folder(release) for release in releases], self.schema, "parquet"
        )

    def _store(self, rows: DataFrame, on_top_of: list[str]) -> list[str]:
        release = self.draft()
        rows.select(self.schema.names).write.parquet(self.folder(release))
        live_releases = [*on_top_of, release]
        self.publish(release, live=live_releases)
        return live_releases


def _parse_release_number(release: str) -> int:
    return int(release[1:].partition("-")[0])


def _read_release_folders(
    table: ReleaseStore, folders: list[str], schema: StructType, file_format: str
) -> DataFrame:
    """Read ``folders``, including the ``release`` partition column."""
    reader = table.spark.read.schema(
        StructType([*schema, StructField("release", TEXT)])
    )
    if not folders:
        return reader.parquet()
    paths = [files.escape_glob(folder) for folder in folders]
    return reader.format(file_format).option("basePath", table.root).load(paths)
