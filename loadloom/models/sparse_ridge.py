"""Exact ridge regression on numeric features and one-hot columns of any cardinality.

One pass aggregates the non-zero entries of the normal equations. The numeric features and the most
frequent categories form a fixed-size head. They are nearly collinear and cause almost all of the
ill-conditioning, so they are eliminated exactly. The remaining system for the long tail is well
conditioned, and conjugate gradients solve it in a few dozen iterations at any size. The tail
vectors and the fitted weights stay in DataFrames throughout. When the weights are small enough to
broadcast, ``packed_ridge`` runs the same algorithm without a join per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.encoders.numbers import FEATURES
from loadloom.functions.arrays import array_literal
from loadloom.functions.names import column
from loadloom.models.packed_ridge import MAX_STEPS, TOLERANCE, solve_packed
from loadloom.models.ridge import dot
from loadloom.operators.joins import MAX_BROADCAST_BYTES, join_lookup
from loadloom.stages import FittedStage, InsufficientTrainingDataError, Stage
from loadloom.storage import materialize

HEAD_WEIGHTS = 1024
_BYTES_PER_WEIGHT = 32


def _sparse_entries(n_numeric: int, widths: dict[str, int]) -> dict[str, Column]:
    """Return the indices and values of a row's sparse feature vector, with the intercept first.

    A null numeric feature or an unseen category still gets an entry, with the value 0.
    """
    offsets = accumulate(widths.values(), initial=1 + n_numeric)
    slots = [
        F.zeroifnull(column(name) + offset) for name, offset in zip(widths, offsets)
    ]
    indicators = [column(name).isNotNull().cast("double") for name in widths]
    numeric = F.transform(FEATURES, lambda x: F.coalesce(x, F.lit(0.0)))
    return {
        "_slots": F.array(*map(F.lit, range(1 + n_numeric)), *slots),
        "_values": F.concat(
            F.array(F.lit(1.0)), numeric, F.array(*indicators).cast("array<double>")
        ),
    }


@dataclass(eq=False)
class SparseRidgeModel(FittedStage):
    """A linear model that adds a ``prediction`` column. ``weights`` has one row per slot."""

    n_numbers: int
    widths: dict[str, int]
    weights: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        sparse = _sparse_entries(self.n_numbers, self.widths)
        n_dense = 1 + self.n_numbers
        weight_by_slot = dict(self.weights.where(F.col("slot") < n_dense).collect())
        dense_weights = array_literal(
            [weight_by_slot.get(slot, 0.0) for slot in range(n_dense)]
        )
        df = df.withColumn(
            "prediction", dot(dense_weights, F.slice(sparse["_values"], 1, n_dense))
        )

        lookup = self.weights.toDF("_slot", "_weight")
        offsets = accumulate(self.widths.values(), initial=n_dense)
        for (name, width), offset in zip(self.widths.items(), offsets):
            keyed = df.withColumn("_slot", column(name) + offset)
            category_weights = lookup.where(
                F.col("_slot").between(offset, offset + width - 1)
            )
            if width * _BYTES_PER_WEIGHT <= MAX_BROADCAST_BYTES:
                joined = keyed.join(F.broadcast(category_weights), "_slot", "left")
            else:
                joined = join_lookup(keyed, category_weights, ["_slot"], "left")
            df = joined.withColumn(
                "prediction", F.col("prediction") + F.zeroifnull("_weight")
            )
            df = df.drop(*lookup.columns)
        return df


@dataclass(eq=False)
class SparseRidge(Stage):
    """Ridge regression on the numeric vector and on columns from a ``OneHotEncoderModel``.

    ``head_weights`` affects performance only, not the fitted model.
    """

    label: str
    n_numbers: int
    widths: dict[str, int]
    alpha: float = 1.0
    head_weights: int = HEAD_WEIGHTS

    def _fit(self, df: DataFrame) -> SparseRidgeModel:
        size = 1 + self.n_numbers + sum(self.widths.values())
        can_broadcast = size * _BYTES_PER_WEIGHT <= MAX_BROADCAST_BYTES
        weights = (
            self._solve_packed(df, size)
            if can_broadcast
            else self._solve_joined(df, size)
        )
        return SparseRidgeModel(
            self.n_numbers, self.widths, materialize(weights, "weights")
        )

    def _solve_packed(self, df: DataFrame, size: int) -> DataFrame:
        sparse = _sparse_entries(self.n_numbers, self.widths)
        n_dense = 1 + self.n_numbers
        encoded = df.select(
            F.zeroifnull(column(self.label).cast("double")).alias("labels"),
            F.slice(sparse["_values"], 1, n_dense).alias("numbers"),
            F.slice(sparse["_slots"], n_dense + 1, len(self.widths))
            .cast("array<int>")
            .alias("slots"),
        )
        return solve_packed(encoded, size, self.alpha, self.head_weights)

    def _solve_joined(self, df: DataFrame, size: int) -> DataFrame:
        entries = materialize(self._upper_entries(df, size), "normal-equations")
        if entries.isEmpty():
            raise InsufficientTrainingDataError(
                "Ridge regression needs at least one row"
            )
        penalty = F.when(F.col("row") > 0, self.alpha).otherwise(0.0)
        slots = entries.groupBy("row").agg(
            (F.expr("sum(if(column = row, value, 0))") + penalty).alias("diagonal"),
            F.expr(f"sum(if(column = {size}, value, 0))").alias("target"),
        )
        off_diagonal = entries.where(f"column NOT IN (row, {size})").selectExpr(
            "stack(2, row, column, column, row) AS (slot, other)", "value"
        )
        return _solve(
            slots.withColumnRenamed("row", "slot"), off_diagonal, self.head_weights
        )

    def _upper_entries(self, df: DataFrame, size: int) -> DataFrame:
        """Compute the sparse Gram matrix's upper triangle, with the label as column ``size``."""
        sparse = _sparse_entries(self.n_numbers, self.widths)
        slots, values = F.col("_slots"), F.col("_values")
        augmented = df.select(
            F.array_append(sparse["_slots"], size).alias("_slots"),
            F.array_append(sparse["_values"], column(self.label).cast("double")).alias(
                "_values"
            ),
        )
        row_indices, col_indices = np.triu_indices(
            2 + self.n_numbers + len(self.widths)
        )
        index_pairs = F.arrays_zip(
            array_literal(row_indices, "int").alias("a"),
            array_literal(col_indices, "int").alias("b"),
        )
        a, b = F.col("a"), F.col("b")
        products = augmented.select("*", F.inline(index_pairs)).select(
            slots[a].alias("row"),
            slots[b].alias("column"),
            (values[a] * values[b]).alias("value"),
        )
        by_entry = products.where("value != 0").groupBy("row", "column")
        return by_entry.agg(F.sum("value").alias("value"))


def _solve(slots: DataFrame, off_diagonal: DataFrame, head_size: int) -> DataFrame:
    """Solve for the weights, given ``off_diagonal`` and each slot's ``diagonal`` and ``target``."""
    head = slots.orderBy(F.desc("diagonal"), "slot").limit(head_size).toArrow()
    head_index = head.select(["slot"]).append_column(
        "place", [np.arange(len(head), dtype=np.int32)]
    )
    head_index = slots.sparkSession.createDataFrame(head_index)
    off_diagonal = off_diagonal.join(F.broadcast(head_index), "slot", "left")
    off_diagonal = off_diagonal.join(
        F.broadcast(head_index.toDF("other", "other_place")), "other", "left"
    )
    off_diagonal = materialize(off_diagonal, "links")

    head_entries = (
        off_diagonal.select("place", "other_place", "value").dropna().toArrow()
    )
    *indices, values = (values.to_numpy() for values in head_entries.columns)
    head_gram = np.diag(head["diagonal"].to_numpy())
    head_gram[*indices] = values
    head_inverse = np.linalg.inv(head_gram)
    head_weights = head_inverse @ head["target"].to_numpy()

    tail_entries = off_diagonal.where("place IS NULL")
    cross_term = F.when(
        F.col("other_place").isNotNull(), F.struct("other_place", "value")
    )
    cross_terms = tail_entries.groupBy("slot").agg(
        F.collect_list(cross_term).alias("to_head")
    )
    tail = slots.join(F.broadcast(head_index), "slot", "left_anti").join(
        cross_terms, "slot", "left"
    )
    tail = tail.withColumn("residual", F.col("target") - _dot_with_head(head_weights))
    tail_weights, correction = _descend(
        materialize(tail, "tail"), tail_entries, head_inverse
    )
    corrected_weight = array_literal(head_weights + correction)[F.col("place")]
    return head_index.select("slot", corrected_weight.alias("weight")).unionByName(
        tail_weights
    )


def _dot_with_head(vector: np.ndarray) -> Column:
    """Return the dot product of ``vector`` and a tail slot's cross terms with the head."""
    vector_lit = array_literal(vector)
    products = F.transform(
        "to_head", lambda term: term["value"] * vector_lit[term["other_place"]]
    )
    return F.zeroifnull(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))


def _descend(
    tail: DataFrame, off_diagonal: DataFrame, head_inverse: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Solve for the tail weights and the resulting correction to the head weights.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which needs only one
    matrix-vector product and one global reduction per iteration.
    """
    tail = tail.withColumns(dict.fromkeys(["weight", "direction", "image"], F.lit(0.0)))
    correction = head_direction = np.zeros(len(head_inverse))
    preconditioned = F.col("residual") / F.col("diagonal")
    threshold, prev_rho, step_size = None, np.inf, 1.0
    for _ in range(MAX_STEPS):
        terms = off_diagonal.join(
            tail.select("slot", preconditioned.alias("eased")), "slot"
        )
        products = terms.groupBy(
            F.col("other").alias("slot"), F.col("other_place").alias("place")
        )
        products = products.agg(F.sum(F.col("value") * F.col("eased")).alias("product"))
        joined = materialize(
            tail.join(products, "slot", "full").fillna(0, ["product"]), "tail"
        )
        rho, curvature, head_entries = joined.agg(
            F.zeroifnull(F.sum(F.col("residual") * preconditioned)),
            F.sum((F.col("residual") + F.col("product")) * preconditioned),
            F.collect_list(
                F.when(F.col("place").isNotNull(), F.struct("place", "product"))
            ),
        ).first()
        threshold = TOLERANCE**2 * rho if threshold is None else threshold
        if rho <= threshold:
            return tail.select("slot", "weight"), correction

        head_rhs = np.zeros(len(head_inverse))
        for idx, product in head_entries:
            head_rhs[idx] = product
        head_solution = head_inverse @ head_rhs
        beta = rho / prev_rho
        step_size = rho / (
            curvature - head_rhs @ head_solution - beta * rho / step_size
        )
        head_direction = beta * head_direction - head_solution
        prev_rho = rho
        correction = correction + step_size * head_direction

        direction = preconditioned + beta * F.col("direction")
        direction_product = (
            F.col("residual")
            + F.col("product")
            - _dot_with_head(head_solution)
            + beta * F.col("image")
        )
        tail = joined.where("place IS NULL").withColumns(
            {"direction": direction, "image": direction_product}
        )
        tail = tail.drop("place", "product").withColumns(
            {
                "weight": F.col("weight") + float(step_size) * F.col("direction"),
                "residual": F.col("residual") - float(step_size) * F.col("image"),
            }
        )
    raise ArithmeticError(f"Ridge regression did not converge in {MAX_STEPS} steps")
