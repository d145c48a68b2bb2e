"""Utilities for shared cluster storage and small files on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import math
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.task_files import write_partitioned

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_SAMPLE_SIZE = 16
_LISTING_LOCK = threading.Lock()

# Takes a DataFrame and a purpose label, writes the data to storage and reads it back.
Store = Callable[[DataFrame, str], DataFrame]
Rows = TypeVar("Rows", DataFrame, RDD)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadloom-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = generate_folder_path(spark, purpose)
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of ``materialize`` whose tables are deleted when the context exits.

    Within the context, shuffle files are cleaned up as each query finishes.
    """
    temp_folders: list[OwnedFolder] = []

    def materialize_temporary(rows: DataFrame, purpose: str) -> DataFrame:
        folder = OwnedFolder.write(rows, generate_folder_path(spark, purpose), ())
        temp_folders.append(folder)
        return spark.read.schema(rows.schema).parquet(folder.path)

    previous_value = spark.conf.get(RELEASE_SHUFFLES_SETTING)
    spark.conf.set(RELEASE_SHUFFLES_SETTING, "true")
    try:
        yield materialize_temporary
    finally:
        spark.conf.set(RELEASE_SHUFFLES_SETTING, previous_value)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def cached(rows: Rows) -> Iterator[Rows]:
    """Persist ``rows`` for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core instead of Spark's one task per folder."""
    with _LISTING_LOCK:
        previous_value = spark.conf.get(LISTING_TASKS_SETTING)
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS_SETTING, previous_value)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_json(spark: SparkSession, file_path: str, content: Any) -> None:
    """Atomically write ``content`` as JSON to ``file_path``, which must not already exist."""
    folder, _, name = file_path.rpartition("/")
    fs, target_path = _resolve_hadoop_path(spark, file_path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"Another writer has created {file_path}")


def publish_json(spark: SparkSession, folder: str, content: Any) -> None:
    """Write ``content`` as the next version in ``folder``, leaving earlier versions unchanged."""
    write_json(
        spark, f"{folder}/{_get_latest_version(spark, folder) + 1}.json", content
    )


def read_latest_json(spark: SparkSession, folder: str) -> Any | None:
    """Read the latest JSON version published in ``folder``, or return None if there is none."""
    version = _get_latest_version(spark, folder)
    if not version:
        return None
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{version}.json")
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(path).getLen()


def estimate_input_bytes(rows: DataFrame) -> float:
    """Estimate the total size in bytes of a DataFrame's input files by sampling them."""
    files = rows.inputFiles()
    sample = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    return sum(
        get_file_size(rows.sparkSession, file) * len(files) / len(sample)
        for file in sample
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


@dataclass
class OwnedFolder:
    """A Parquet folder that the current run created and may therefore delete."""

    spark: SparkSession
    path: str
    last_needed: float = math.inf

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, partition_by: Sequence[str]
    ) -> OwnedFolder:
        """Write ``rows`` to a new folder, failing if it already exists."""
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return cls(rows.sparkSession, path)

    @classmethod
    def write_per_name(
        cls, rows: DataFrame, path: str, partition_col: str
    ) -> OwnedFolder:
        """Like ``write``, but partition by a high-cardinality column of ``folder_name`` values.

        On a mounted file system, Hadoop without its native library spawns three processes per
        subfolder to set permissions. To avoid that cost, tasks write ``file:`` paths directly.
        """
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
        uri = fs.makeQualified(hadoop_path).toUri()
        if uri.getScheme() != "file":
            return cls.write(rows, path, [partition_col])
        os.makedirs(uri.getPath())
        write_partitioned(rows, uri.getPath(), partition_col)
        return cls(rows.sparkSession, path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(path, True)


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    stems = [name.removesuffix(".json") for name in list_names(spark, folder)]
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)


def _resolve_hadoop_path(spark: SparkSession, location: Any) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
