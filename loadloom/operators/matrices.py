"""Distributed matrix aggregation: tasks process Arrow batches and Spark merges their results."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = tuple[int | str, ...]
Partial = tuple[Key, np.ndarray]

CORES_PER_SALT = 16
MAX_COLLECTED_BYTES = 64 << 20
_CELLS_PER_PIECE = 1 << 18
_RECORDS_PER_BATCH = 64
_OPEN_GROUPS = 4096
_PIECES = "key string, piece bigint, shape string, cells binary"
_MOMENTS = "n bigint, mean binary, scatter binary"


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array of row vectors."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def map_vectors(
    vector: Column, matrix_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to a vector column, one batch of rows at a time."""

    @F.arrow_udf("array<double>")
    def mapped(vectors: pa.Array) -> pa.Array:
        return to_vectors(matrix_fn(to_matrix(vectors)))

    return mapped(vector)


def reduce_arrays(
    rows: DataFrame,
    partials_fn: Callable[[pa.RecordBatch], Iterable[Partial]],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    finalize_fn: Callable[[Key, np.ndarray], np.ndarray] | None = None,
) -> dict[Key, np.ndarray]:
    """Reduce by key the arrays that ``partials_fn`` yields for each batch of rows.

    The result is collected to the driver, so keys and shapes must depend on the model and not on
    the data volume. Each task combines its arrays locally first. Large arrays are then chunked
    along the last axis, so ``combine`` must treat positions on that axis independently. If
    ``finalize_fn`` is given, arrays are not chunked and only its output for each key is collected.
    """
    reduce_by_key = partial(_reduce_by_key, combine)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = reduce_by_key(
            item for batch in batches if len(batch) for item in partials_fn(batch)
        )
        yield from _serialize_chunks(
            ((json.dumps(key), chunk_id), chunk)
            for key, array in totals.items()
            for chunk_id, chunk in enumerate(
                [array] if finalize_fn else _split_into_chunks(array)
            )
        )

    def merge_partials(
        is_final: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = reduce_by_key(_deserialize_chunks(batches))
        if is_final and finalize_fn:
            totals = {
                chunk_key: finalize_fn(tuple(json.loads(chunk_key[0])), total)
                for chunk_key, total in totals.items()
            }
        yield from _serialize_chunks(totals.items())

    chunks_df = rows.mapInArrow(aggregate_partition, _PIECES)
    salts = _tree_merge_salts(rows)
    for salt in salts:
        merge = partial(merge_partials, salt is salts[-1])
        chunks_df = _repartition_with_salt(
            chunks_df, ["key", "piece"], salt
        ).mapInArrow(merge, _PIECES)
    arrays_by_key = _concat_chunks(
        _deserialize_chunks(chunks_df.toArrow().to_batches())
    )
    return {tuple(json.loads(key)): array for key, array in arrays_by_key.items()}


def sum_arrays(
    blocks_rdd: RDD, partials_fn: Callable[[Iterator], Iterable[Partial]], n_bytes: int
) -> dict[Key, np.ndarray]:
    """Sum by key the arrays that ``partials_fn`` yields for each partition of cached blocks.

    This skips query planning, which suits iterative jobs with hundreds of passes. The partial sums
    (at most ``n_bytes`` per task) are shuffled only if they are too large to collect together.
    """

    def sum_partition(blocks: Iterator) -> Iterator[tuple[tuple[Key, int], np.ndarray]]:
        for key, array in _reduce_by_key(np.add, partials_fn(blocks)).items():
            yield from (
                ((key, chunk_id), chunk)
                for chunk_id, chunk in enumerate(_split_into_chunks(array))
            )

    chunks_rdd = blocks_rdd.mapPartitions(sum_partition)
    if n_bytes * blocks_rdd.getNumPartitions() <= MAX_COLLECTED_BYTES:
        return _concat_chunks(_reduce_by_key(np.add, chunks_rdd.collect()).items())
    merged_rdd = chunks_rdd.reduceByKey(np.add, blocks_rdd.context.defaultParallelism)
    totals = _concat_chunks(merged_rdd.collect())
    merged_rdd.cleanShuffleDependencies()
    return totals


def _reduce_by_key(combine: Callable, items: Iterable[tuple]) -> dict:
    totals: dict = {}
    for key, array in items:
        totals[key] = combine(totals[key], array) if key in totals else array
    return totals


def _concat_chunks(chunks: Iterable[tuple[tuple, np.ndarray]]) -> dict:
    sorted_chunks = sorted(chunks, key=lambda item: item[0])
    return {
        key: np.concatenate([chunk for _, chunk in group], axis=-1)
        for key, group in groupby(sorted_chunks, key=lambda item: item[0][0])
    }


def _split_into_chunks(array: np.ndarray) -> list[np.ndarray]:
    return np.array_split(array, array.size // _CELLS_PER_PIECE + 1, axis=-1)


def _tree_merge_salts(rows: DataFrame) -> list[Column]:
    """Return a salt per tree aggregation level. Large clusters have too many tasks for one level."""
    n_salts = rows.sparkSession.sparkContext.defaultParallelism // CORES_PER_SALT
    return [F.spark_partition_id() % n_salts, F.lit(0)] if n_salts > 1 else [F.lit(0)]


def _repartition_with_salt(
    partials_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    salted_df = partials_df.withColumn("_salt", salt).repartition(*keys, "_salt")
    return salted_df.sortWithinPartitions(*keys, "_salt")


def _serialize_chunks(
    chunks: Iterable[tuple[tuple[str, int], np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    records = (
        {
            "key": key,
            "piece": chunk_id,
            "shape": json.dumps(chunk.shape),
            "cells": _to_bytes(chunk),
        }
        for (key, chunk_id), chunk in chunks
    )
    return _to_batches(records)


def _deserialize_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    for record in _to_records(batches):
        chunk = np.frombuffer(record["cells"]).reshape(json.loads(record["shape"]))
        yield (record["key"], record["piece"]), chunk


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (centred sums of products) of a set of vectors.

    Merging centred sums avoids the catastrophic cancellation of raw sums on near-constant columns.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix with one observation per row."""
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, shifted.T @ shifted)

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(n, self.mean + delta * (other.n / n), scatter)

    def to_record(self) -> dict:
        """Serialize the moments to a single record."""
        return {
            "n": self.n,
            "mean": _to_bytes(self.mean),
            "scatter": _to_bytes(self.scatter),
        }

    @classmethod
    def from_record(cls, record: dict) -> Moments:
        """Deserialize a record produced by ``to_record``."""
        mean = np.frombuffer(record["mean"])
        return cls(
            record["n"], mean, np.frombuffer(record["scatter"]).reshape(len(mean), -1)
        )


def map_group_moments(
    rows: DataFrame,
    keys: Sequence[str],
    vector: Column,
    finalize_fn: Callable[[Moments], Iterable[dict]],
    result_schema: str,
) -> DataFrame:
    """Compute the moments of ``vector`` per group and map them to records with ``finalize_fn``.

    ``vector`` must not contain nulls. Only moments are shuffled, and they are merged incrementally,
    so neither the group size nor the number of groups is limited by a single task's memory.
    """
    key_fields = [rows.schema[key] for key in keys]
    partial_type = StructType([*key_fields, *StructType.fromDDL(_MOMENTS)])
    result_type = StructType([*key_fields, *StructType.fromDDL(result_schema)])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals: dict[tuple, Moments] = {}
        for batch in filter(len, batches):
            matrix = to_matrix(batch["_vector"])
            for key, indices in _iter_group_indices(batch, keys):
                moments = Moments.of(matrix[indices])
                totals[key] = totals[key] + moments if key in totals else moments
            while len(totals) > _OPEN_GROUPS:
                key, moments = totals.popitem()
                yield dict(zip(keys, key)) | moments.to_record()
        yield from (
            dict(zip(keys, key)) | moments.to_record()
            for key, moments in totals.items()
        )

    def merge_partials(
        to_records: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for key, records in groupby(
            _to_records(batches), lambda row: {k: row[k] for k in keys}
        ):
            moments = reduce(add, map(Moments.from_record, records))
            yield from (key | record for record in to_records(moments))

    vectors_df = rows.select(*keys, vector.alias("_vector"))
    partials_df = _map_records(vectors_df, aggregate_partition, partial_type)
    *intermediate_salts, final_salt = _tree_merge_salts(rows)
    for salt in intermediate_salts:
        shuffled_df = _repartition_with_salt(partials_df, keys, salt)
        partials_df = _map_records(
            shuffled_df, partial(merge_partials, _moments_to_records), partial_type
        )
    shuffled_df = _repartition_with_salt(partials_df, keys, final_salt)
    return _map_records(shuffled_df, partial(merge_partials, finalize_fn), result_type)


def _moments_to_records(moments: Moments) -> list[dict]:
    return [moments.to_record()]


def compute_moments(rows: DataFrame, vector: Column) -> Moments | None:
    """Return the global moments of a vector column without nulls, or None for empty input."""
    moments_df = map_group_moments(rows, [], vector, _moments_to_records, _MOMENTS)
    return next(
        (Moments.from_record(record.asDict()) for record in moments_df.collect()), None
    )


def _iter_group_indices(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    row_indices = np.arange(len(batch))
    if not keys:
        yield (), row_indices
        return
    indexed_table = pa.table({**{key: batch[key] for key in keys}, "_row": row_indices})
    groups = indexed_table.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for key, indices in zip(
        zip(*[groups[key].to_pylist() for key in keys]), groups["_row_list"]
    ):
        yield key, indices.values.to_numpy()


def _map_records(
    rows: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: _to_batches(map_fn(batches), arrow_schema), schema
    )


def _to_batches(
    records: Iterable[dict], schema: pa.Schema | None = None
) -> Iterator[pa.RecordBatch]:
    for batch in batched(records, _RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _to_bytes(array: np.ndarray) -> bytes:
    return array.astype(np.float64, copy=False).tobytes()
