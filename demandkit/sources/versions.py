"""Versioned table storage that never overwrites data in place.

Overwriting a folder deletes the old files before the new ones exist, so a cluster failure can lose the entire table.
Instead, each write is staged in a separate numbered folder and replaces the table only once it is complete::

    weekly_forecast/part-*.parquet, _commit.json            <- current version, readable by any tool
    _versions/weekly_forecast/v000001/                      <- previous version
    _versions/weekly_forecast/v000003/                      <- incomplete write

Each table assumes a single writer at a time. Retention applies only to versions written by the running process: it
keeps the current version and ``spark.demandkit.keptVersions`` earlier ones. Other versions are never deleted
automatically; ``superseded()`` lists them for cleanup.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.sources import csv_files
from demandkit.sources.files import Folder

FileFormat = Literal["parquet", "csv"]

COMMIT_FILE = "_commit.json"
RETAINED_VERSIONS_SETTING = "spark.demandkit.keptVersions"

_DEFAULT_RETAINED_VERSIONS = "2"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)")

# Maps each version folder committed by this process to the token in its commit file.
_own_commits: dict[str, str] = {}


class MissingTableError(KeyError):
    """Raised when the requested table does not exist."""

    def __str__(self) -> str:
        return str(self.args[0])


@dataclass(frozen=True)
class Version:
    """A single table version, with the writer's commit metadata in ``notes``."""

    name: str
    schema: StructType
    file_format: FileFormat = "parquet"
    notes: dict[str, Any] = field(default_factory=dict)


class VersionLog:
    """A log of numbered version folders, each visible once its commit file exists.

    Earlier versions listed under ``builds_on`` in the commit metadata are protected from cleanup.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def history(self) -> Iterator[Version]:
        """Yield the committed versions in the numbered folders, newest first."""
        for name in reversed(self._version_names()):
            if version := _read_committed_version(
                Folder(self.spark, self.folder.child(name))
            ):
                yield version

    def current(self) -> Version | None:
        """Return the version visible to readers, or ``None`` if nothing has been committed."""
        return next(self.history(), None)

    def location(self, version: Version | None = None) -> str:
        """Return the path of a version's Parquet or CSV folder. Defaults to the current version."""
        return self.folder.child((version or self.require_current()).name)

    def require_current(self) -> Version:
        """Return the current version, or raise :class:`MissingTableError` if nothing has been committed."""
        version = self.current()
        if version is None:
            raise MissingTableError(
                f"No version has been committed in {self.folder.path}"
            )
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version as a DataFrame. Defaults to the current version."""
        version = version or self.require_current()
        if version.file_format == "csv":
            return csv_files.read_export(
                self.spark, self.location(version), version.schema
            )
        return self.spark.read.schema(version.schema).parquet(self.location(version))

    def stage(
        self,
        frame: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write the next version without making it visible to readers, so that it can be validated first."""
        existing_names = [
            *self._version_names(),
            *[version.name for version in [self.current()] if version],
        ]
        version = Version(
            f"v{1 + max((int(name[1:]) for name in existing_names), default=0):06d}",
            frame.schema,
            file_format,
        )
        if file_format == "csv":
            csv_files.write_export(frame, self.folder.child(version.name))
        else:
            frame.write.partitionBy(*partition_by).parquet(
                self.folder.child(version.name)
            )
        return version

    def commit(self, version: Version, **notes: Any) -> None:
        """Make a staged version current. ``notes`` must be JSON-serializable and is written as part of the commit."""
        notes["token"] = _own_commits[self.folder.child(version.name)] = (
            uuid.uuid4().hex
        )
        record = {
            "name": version.name,
            "schema": version.schema.jsonValue(),
            "format": version.file_format,
        }
        self.folder.create_text(
            f"{version.name}/{COMMIT_FILE}", json.dumps(record | {"notes": notes})
        )
        self._show(version)
        self._remove_own_superseded()

    def publish(
        self,
        frame: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> DataFrame:
        """Stage and commit ``frame``, then read it back from storage."""
        version = self.stage(frame, file_format, partition_by)
        self.commit(version, **notes)
        return self.read(version)

    def superseded(self, num_retained: int = 0) -> list[str]:
        """List older version folders not needed by the current version or the ``num_retained`` versions before it."""
        if (current := self.current()) is None:
            return []
        retained_versions = [
            current,
            *islice(
                (version for version in self.history() if version.name != current.name),
                num_retained,
            ),
        ]
        referenced_names = {
            name
            for version in retained_versions
            for name in (version.name, *version.notes.get("builds_on", ()))
        }
        older_names = [
            name
            for name in self._version_names()
            if int(name[1:]) < int(current.name[1:])
        ]
        return [
            self.folder.child(name)
            for name in older_names
            if name not in referenced_names
        ]

    def _show(self, version: Version) -> None:
        """Make a committed version visible to readers. This is a no-op here because the commit file is sufficient."""

    def _remove_own_superseded(self) -> None:
        for path in self.superseded(
            int(
                self.spark.conf.get(
                    RETAINED_VERSIONS_SETTING, _DEFAULT_RETAINED_VERSIONS
                )
            )
        ):
            if token := _own_commits.pop(path, None):
                folder = Folder(self.spark, path)
                if (version := _read_committed_version(folder)) and version.notes.get(
                    "token"
                ) == token:
                    folder.remove()

    def _version_names(self) -> list[str]:
        return sorted(
            filter(_VERSION_NAME_PATTERN.fullmatch, self.folder.names()),
            key=lambda name: int(name[1:]),
        )


class VersionedTable(VersionLog):
    """A plain Parquet or CSV folder that each commit swaps with the new version using two renames.

    Between the renames, or after a crash at that point, this library reads the new version from its staging folder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Folder(spark, path)
        parent, separator, name = self.table.path.rpartition("/")
        super().__init__(spark, f"{parent}{separator}_versions/{name}")

    def current(self) -> Version | None:
        return _read_committed_version(self.table) or super().current()

    def location(self, version: Version | None = None) -> str:
        name = (version or self.require_current()).name
        return self.folder.child(name) if self.folder.has(name) else self.table.path

    def stage(
        self,
        frame: DataFrame,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Version:
        if not self.table.has(COMMIT_FILE) and any(self.table.names()):
            raise FileExistsError(
                f"{self.table.path} holds other files and cannot be replaced"
            )
        return super().stage(frame, file_format, partition_by)

    def _show(self, version: Version) -> None:
        if self.table.exists():
            previous = _read_committed_version(self.table)
            self.table.move_to(
                self.folder.child(
                    previous.name if previous else f"empty-before-{version.name}"
                )
            )
        Folder(self.spark, self.folder.child(version.name)).move_to(self.table.path)


def _read_committed_version(folder: Folder) -> Version | None:
    if not folder.has(COMMIT_FILE):
        return None
    record = json.loads(folder.read_text(COMMIT_FILE))
    name = record.get("name", folder.path.rpartition("/")[2])
    return Version(
        name, StructType.fromJson(record["schema"]), record["format"], record["notes"]
    )


class PartitionedTable:
    """A table with partition-level overwrites, so the cost of a write depends only on the affected partitions.

    Each commit records which version holds each partition. The partition column is used only in folder names: its
    values must consist of letters, digits and hyphens, and it is not returned on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionLog(spark, path)

    def partitions(self) -> dict[str, str]:
        """Return a mapping from partition value to folder path, relative to the table root."""
        current = self._versions.current()
        return current.notes["partitions"] if current else {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        current = self._versions.require_current()
        partition_paths = current.notes["partitions"]
        selected_partitions = (
            partition_paths
            if partitions is None
            else [name for name in partitions if name in partition_paths]
        )
        schema = StructType(
            [
                column
                for column in current.schema
                if column.name != current.notes["column"]
            ]
        )
        folders = [
            self._versions.folder.child(partition_paths[name])
            for name in selected_partitions
        ]
        return self._versions.spark.read.schema(schema).parquet(*folders)

    def replace(
        self, frame: DataFrame, partition_column: str, also_clear: Iterable[str] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``frame`` and drop any others listed in ``also_clear``."""
        partitions_to_drop = set(also_clear)
        partition_paths = {
            name: folder
            for name, folder in self.partitions().items()
            if name not in partitions_to_drop
        }
        version = self._versions.stage(frame, partition_by=[partition_column])
        for entry in Folder(
            self._versions.spark, self._versions.location(version)
        ).names():
            if entry.startswith(f"{partition_column}="):
                partition_paths[entry.removeprefix(f"{partition_column}=")] = (
                    f"{version.name}/{entry}"
                )
        referenced_versions = sorted(
            {folder.partition("/")[0] for folder in partition_paths.values()}
        )
        self._versions.commit(
            version,
            column=partition_column,
            partitions=partition_paths,
            builds_on=referenced_versions,
        )


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts such as streaming micro-batches.

    Each upsert writes only the changed rows as a delta layer, which readers merge with the older layers. When the
    layer count would exceed ``max_layers``, the newest layers are compacted, but never into a much larger layer. The
    base data is therefore rewritten only after a significant fraction has changed. Repeating the most recent upsert
    is idempotent.
    """

    LIVE = "_live"

    def __init__(self, spark: SparkSession, path: str, max_layers: int = 8) -> None:
        self._versions = VersionLog(spark, path)
        self._max_layers = max_layers

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current() is not None

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert at most one row per key. A row whose optional ``LIVE`` column is false is a tombstone for its key."""
        if self.LIVE not in changes.columns:
            changes = changes.withColumn(self.LIVE, F.lit(True))
        retained_layers = self._layer_sizes()
        layers_to_compact = {}
        if len(retained_layers) >= self._max_layers:
            for name in list(retained_layers):
                if layers_to_compact and retained_layers[name] > 2 * sum(
                    layers_to_compact.values()
                ):
                    break
                layers_to_compact[name] = retained_layers.pop(name)

        merged_df = self._overlay(
            [changes, *self._read_layers(layers_to_compact, changes.schema)], keys
        )
        version = self._versions.stage(
            merged_df if retained_layers else merged_df.filter(self.LIVE)
        )
        layer_sizes = {
            version.name: self._versions.folder.size_of(version.name),
            **retained_layers,
        }
        self._versions.commit(
            version,
            keys=list(keys),
            layers=layer_sizes,
            builds_on=list(retained_layers),
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``only``, a DataFrame of key columns."""
        current = self._versions.require_current()
        layers = self._read_layers(current.notes["layers"], current.schema)
        if only is not None:
            layers = [layer.join(only, only.columns, "left_semi") for layer in layers]
        return (
            self._overlay(layers, current.notes["keys"])
            .filter(self.LIVE)
            .drop(self.LIVE)
        )

    def _layer_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each active layer, newest first."""
        current = self._versions.current()
        return current.notes["layers"] if current else {}

    def _read_layers(self, names: Iterable[str], schema: StructType) -> list[DataFrame]:
        return [self._versions.read(Version(name, schema)) for name in names]

    @staticmethod
    def _overlay(
        layers_newest_first: Sequence[DataFrame], keys: Sequence[str]
    ) -> DataFrame:
        if len(layers_newest_first) == 1:
            return layers_newest_first[0]
        ranked_layers = [
            layer.withColumn("_age", F.lit(rank))
            for rank, layer in enumerate(layers_newest_first)
        ]
        latest_row = F.min_by(F.struct(*layers_newest_first[0].columns), "_age").alias(
            "_row"
        )
        return (
            reduce(lambda acc, layer: acc.unionByName(layer), ranked_layers)
            .groupBy(*keys)
            .agg(latest_row)
            .select("_row.*")
        )


def is_stored(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a table committed by any of the classes in this module."""
    return bool(
        VersionedTable(spark, path).current() or VersionLog(spark, path).current()
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by any of the classes in this module."""
    if current := VersionedTable(spark, path).current():
        return VersionedTable(spark, path).read(current)
    metadata = VersionLog(spark, path).require_current().notes
    table_class = (
        PartitionedTable
        if "partitions" in metadata
        else KeyedTable if "layers" in metadata else VersionLog
    )
    return table_class(spark, path).read()
