"""The ``sparse_ridge`` solver for models whose weight vector is small enough to broadcast.

Rows are cached on the executors in packed blocks. Only the head block of the Gram matrix is formed
explicitly: each pass computes a matrix-vector product, and tasks return only model-sized sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from loadloom.operators.matrices import Partial, sum_arrays, to_matrix
from loadloom.stages import InsufficientTrainingDataError
from loadloom.storage import cached

TOLERANCE = 1e-9
MAX_STEPS = 1000
_BYTES_PER_BLOCK = 16 << 20
_WEIGHTS_PER_ROW = 1 << 14


class _Block(NamedTuple):
    """A block of training rows. ``numbers`` map to the first weights; slot 0 means no category."""

    labels: np.ndarray
    numbers: np.ndarray
    slots: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> _Block:
        labels = np.frombuffer(row.labels)
        numeric = np.frombuffer(row.numbers)
        slots = np.frombuffer(row.slots, np.int32)
        return cls(
            labels, numeric.reshape(len(labels), -1), slots.reshape(len(labels), -1)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, where ``X`` is the block's design matrix."""
        categorical_sums = (
            np.concatenate([[0.0], weights[1:]]).take(self.slots).sum(axis=1)
        )
        return self.numbers @ weights[: self.numbers.shape[1]] + categorical_sums

    def spread(self, row_values: np.ndarray, size: int) -> np.ndarray:
        """Compute ``X.T @ row_values``, which has one entry per weight."""
        sums = np.zeros(size)
        sums += np.bincount(
            self.slots.ravel(), row_values.repeat(self.slots.shape[1]), size
        )
        sums[: self.numbers.shape[1]] = row_values @ self.numbers
        return sums


def solve_packed(df: DataFrame, size: int, alpha: float, head_size: int) -> DataFrame:
    """Solve for the ``weight`` of each ``slot``, given ``labels``, ``numbers`` and ``slots``."""
    packed = df.mapInArrow(_pack_blocks, "labels binary, numbers binary, slots binary")
    penalty = np.concatenate([[0.0], np.full(size - 1, alpha)])
    with cached(packed.rdd.map(_Block.from_row)) as blocks:
        diagonal, rhs = _total(blocks, partial(_diagonal_and_target, size), 2 * size)
        active, diagonal = np.flatnonzero(diagonal), diagonal + penalty
        head, tail = np.split(
            active[np.argsort(-diagonal[active], kind="stable")], [head_size]
        )
        head_gram = _total(blocks, partial(_head_products, head, size), len(head) ** 2)
        head_inverse = np.linalg.inv(head_gram + np.diag(penalty[head]))

        def matvec(vector: np.ndarray) -> np.ndarray:
            bc_vector = blocks.context.broadcast(vector)
            product = _total(
                blocks,
                lambda block: block.spread(block.times(bc_vector.value), size),
                size,
            )
            bc_vector.destroy()
            return product + penalty * vector

        weights, preconditioner = np.zeros((2, size))
        weights[head], preconditioner[tail] = (
            head_inverse @ rhs[head],
            1 / diagonal[tail],
        )
        weights += _descend(
            matvec, rhs - matvec(weights), preconditioner, head, head_inverse
        )

    offsets = np.arange(0, size, _WEIGHTS_PER_ROW, np.int32)
    chunks = pa.table({"first": offsets, "weights": np.split(weights, offsets[1:])})
    exploded = df.sparkSession.createDataFrame(chunks).selectExpr(
        "first", "posexplode(weights)"
    )
    return exploded.selectExpr("first + pos AS slot", "col AS weight")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_block(chunks: list[tuple]) -> pa.RecordBatch:
        fields = [[np.concatenate(field).tobytes()] for field in zip(*chunks)]
        return pa.record_batch(fields, list(_Block._fields))

    chunks, n_bytes = [], 0
    for batch in filter(len, batches):
        labels, numeric, slots = (batch[name] for name in _Block._fields)
        chunks.append(
            (
                labels.to_numpy(zero_copy_only=False),
                to_matrix(numeric),
                to_matrix(slots),
            )
        )
        if (n_bytes := n_bytes + batch.nbytes) >= _BYTES_PER_BLOCK:
            yield serialize_block(chunks)
            chunks, n_bytes = [], 0
    if chunks:
        yield serialize_block(chunks)


def _total(
    blocks: RDD, block_fn: Callable[[_Block], np.ndarray], n_elements: int
) -> np.ndarray:
    def compute_partials(partition: Iterator[_Block]) -> Iterator[Partial]:
        return (((), block_fn(block)) for block in partition)

    if not (totals := sum_arrays(blocks, compute_partials, 8 * n_elements)):
        raise InsufficientTrainingDataError("Ridge regression needs at least one row")
    return totals[()]


def _diagonal_and_target(size: int, block: _Block) -> np.ndarray:
    squared = block._replace(numbers=np.square(block.numbers))
    diagonal = squared.spread(np.ones_like(block.labels), size)
    return np.array([diagonal, block.spread(block.labels, size)])


def _head_products(head: np.ndarray, size: int, block: _Block) -> np.ndarray:
    """Compute the Gram matrix of the head features. All others map to one discarded index."""
    width = len(head) + 1
    head_index = np.full(size, len(head))
    head_index[head] = range(len(head))
    numeric_indices = head_index[: block.numbers.shape[1]].copy()
    head_index[0] = len(head)
    category_indices = head_index.take(block.slots.T)
    half_gram = np.zeros((width, width))
    half_gram[np.ix_(numeric_indices, numeric_indices)] = (
        block.numbers.T @ block.numbers / 2
    )
    for i, indices in enumerate(category_indices):
        half_gram[np.diag_indices(width)] += np.bincount(indices, minlength=width) / 2
        half_gram[numeric_indices] += [
            np.bincount(indices, values, width) for values in block.numbers.T
        ]
        pair_indices = (category_indices[:i] * width + indices).ravel()
        half_gram += np.bincount(pair_indices, minlength=half_gram.size).reshape(
            half_gram.shape
        )
    return (half_gram + half_gram.T)[:-1, :-1]


def _descend(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    preconditioner: np.ndarray,
    head: np.ndarray,
    head_inverse: np.ndarray,
) -> np.ndarray:
    """Solve the tail (non-zero ``preconditioner``) by conjugate gradients and the head exactly."""
    delta, direction = np.zeros((2, len(residual)))
    threshold = TOLERANCE**2 * (residual @ (preconditioner * residual))
    prev_rho = np.inf
    for _ in range(MAX_STEPS):
        preconditioned = preconditioner * residual
        if (rho := residual @ preconditioned) <= threshold:
            delta[head] += head_inverse @ residual[head]
            return delta
        preconditioned[head] = -head_inverse @ matvec(preconditioned)[head]
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        direction_product = matvec(direction)
        step_size = rho / (direction @ direction_product)
        delta = delta + step_size * direction
        residual = residual - step_size * direction_product
    raise ArithmeticError(f"Ridge regression did not converge in {MAX_STEPS} steps")
