"""Parquet tables with atomic commits."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.storage import (
    OwnedFolder,
    get_folder_size,
    read_latest_json,
    list_names,
    listing_per_core,
    publish_json,
)

_COMMITS_FOLDER = "_commits"
_WRITE_COLUMN = "table_write"
_PART_COLUMN = "table_part"

_OWNED_WRITE_FOLDERS: dict[str, dict[str, OwnedFolder]] = defaultdict(dict)


@dataclass(frozen=True)
class StoredTable:
    """A table made of named parts, each a folder of Parquet files.

    Every write goes to a new folder and then commits a small manifest of the current parts. Files
    are never overwritten, so an interrupted job leaves the previous snapshot readable, and a write
    can read from the table it replaces. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last_commit() is not None

    def parts(self) -> list[str]:
        """Return the names of the current parts, oldest first."""
        return list(self._locations())

    def read(self, parts: Iterable[str | int] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``parts``. Unknown parts are ignored."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"No table has been committed in {self.folder}")
        schema = StructType.fromJson(commit["schema"])
        selected = commit["parts"].keys() if parts is None else set(map(str, parts))
        paths = [
            f"{self.folder}/{path}"
            for name, path in commit["parts"].items()
            if name in selected
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        with listing_per_core(self.spark):
            return reader.parquet(*paths).drop(_WRITE_COLUMN, _PART_COLUMN)

    def subfolders(self, partition_col: str) -> DataFrame:
        """List the partition values committed by ``put_part`` without opening any data files."""
        paths = [f"{self.folder}/{path}" for path in self._locations().values()]
        with listing_per_core(self.spark):
            files_df = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
        partition_value = F.regexp_extract(
            "path", f"/{partition_col}=([^/]+)/[^/]+$", 1
        ).alias(partition_col)
        return (
            files_df.select(partition_value)
            .coalesce(self.spark.sparkContext.defaultParallelism)
            .distinct()
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the whole table and return the newly committed snapshot."""
        self._commit(df.schema, {"all": self._write_files(df)})
        return self.read()

    def put_part(
        self, name: str | int, df: DataFrame, partition_col: str | None = None
    ) -> None:
        """Add or replace one part. This operation is idempotent.

        If given, ``partition_col`` partitions the files and must be built with ``folder_name``.
        """
        if partition_col:
            location = self._own(
                OwnedFolder.write_per_name(df, self._next_path(), partition_col)
            )
        else:
            location = self._write_files(df)
        self._commit(df.schema, self._locations() | {str(name): location})

    def add_layer(
        self, df: DataFrame, partition_expr: Column, replacing: Iterable[str] = ()
    ) -> set[int]:
        """Partition rows by ``partition_expr``, add a part to each partition, and return their IDs.

        The parts in ``replacing`` are dropped in the same commit. Files are sorted by their first
        column so that readers can use it to skip row groups.
        """
        partitioned_df = df.withColumn(_PART_COLUMN, partition_expr).hint(
            "rebalance", _PART_COLUMN
        )
        location = self._write_files(
            partitioned_df.sortWithinPartitions(_PART_COLUMN, df.columns[0]),
            [_PART_COLUMN],
        )
        partitions = _parse_partition_values(
            _PART_COLUMN, list_names(self.spark, f"{self.folder}/{location}")
        )
        replaced_parts = set(replacing)
        retained_parts = {
            name: path
            for name, path in self._locations().items()
            if name not in replaced_parts
        }
        new_parts = {
            f"{partition}@{location}": f"{location}/{_PART_COLUMN}={partition}"
            for partition in partitions
        }
        self._commit(df.schema, retained_parts | new_parts)
        return set(map(int, partitions))

    def layers(self) -> dict[int, list[str]]:
        """Return the parts written by ``add_layer`` for each partition, oldest first."""
        layers_by_partition = defaultdict(list)
        for name in self.parts():
            layers_by_partition[int(name.partition("@")[0])].append(name)
        return dict(layers_by_partition)

    def sizes(self, parts: Iterable[str]) -> list[int]:
        """Return the size in bytes of each given part."""
        locations = self._locations()
        return [
            get_folder_size(self.spark, f"{self.folder}/{locations[name]}")
            for name in parts
        ]

    def expire(self, retention: timedelta) -> None:
        """Delete this run's writes that have been unreferenced for at least ``retention``.

        Writes from earlier runs are not deleted; use ``unused_folders`` to list them.
        """
        owned_folders = _OWNED_WRITE_FOLDERS[self.folder]
        now = time.monotonic()
        for path in owned_folders.keys() & self.unused_folders():
            owned_folders[path].last_needed = min(owned_folders[path].last_needed, now)
            if now - owned_folders[path].last_needed >= retention.total_seconds():
                owned_folders.pop(path).remove()

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. A retention job may delete them between writes."""
        referenced = {
            location.partition("/")[0] for location in self._locations().values()
        }
        write_folders = [
            f"{_WRITE_COLUMN}={number}" for number in self._write_numbers()
        ]
        return [
            f"{self.folder}/{name}" for name in write_folders if name not in referenced
        ]

    def _write_files(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        return self._own(OwnedFolder.write(df, self._next_path(), partition_by))

    def _next_path(self) -> str:
        return (
            f"{self.folder}/{_WRITE_COLUMN}={max(self._write_numbers(), default=0) + 1}"
        )

    def _own(self, write_folder: OwnedFolder) -> str:
        _OWNED_WRITE_FOLDERS[self.folder][write_folder.path] = write_folder
        return write_folder.path.rpartition("/")[2]

    def _write_numbers(self) -> list[int]:
        return sorted(
            map(
                int,
                _parse_partition_values(
                    _WRITE_COLUMN, list_names(self.spark, self.folder)
                ),
            )
        )

    def _commit(self, schema: StructType, locations: dict[str, str]) -> None:
        manifest = {"schema": schema.toNullable().jsonValue(), "parts": locations}
        publish_json(self.spark, f"{self.folder}/{_COMMITS_FOLDER}", manifest)

    def _last_commit(self) -> dict[str, Any] | None:
        return read_latest_json(self.spark, f"{self.folder}/{_COMMITS_FOLDER}")

    def _locations(self) -> dict[str, str]:
        commit = self._last_commit()
        return commit["parts"] if commit else {}


def _parse_partition_values(key: str, folder_names: Iterable[str]) -> list[str]:
    return [
        name.removeprefix(f"{key}=")
        for name in folder_names
        if name.startswith(f"{key}=")
    ]
