"""Write files directly from tasks when Spark lacks the format or has high per-file overhead."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

BUFFER_BYTES = 1 << 20


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it."""
    has_scheme = re.match(r"\w+:/", location)
    return fs.FileSystem.from_uri(location if has_scheme else os.path.abspath(location))


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream and publish the file atomically, so task retries are safe."""
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def write_partitioned(df: DataFrame, folder: str, partition_col: str) -> None:
    """Write Parquet in the ``partitionBy`` layout. Partition values must be safe folder names."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
        encoded_keys = pc.run_end_encode(batch[partition_col])
        data = batch.drop_columns(partition_col)
        chunks = (
            data[start:end]
            for start, end in pairwise([0, *encoded_keys.run_ends.to_pylist()])
        )
        return zip(encoded_keys.values.to_pylist(), chunks)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05}.parquet"
        for value, chunks in groupby(
            chain.from_iterable(map(split_batch, batches)), itemgetter(0)
        ):
            _, first_chunk = next(chunks)
            with published(f"{folder}/{partition_col}={value}", file_name) as stream:
                with pq.ParquetWriter(
                    stream, first_chunk.schema, write_page_checksum=True
                ) as writer:
                    writer.write_batch(first_chunk)
                    for _, chunk in chunks:
                        writer.write_batch(chunk)
        return iter(())

    df.sortWithinPartitions(partition_col).mapInArrow(
        write_partition, "unused int"
    ).collect()
