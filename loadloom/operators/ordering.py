"""Row positions and running sums for groups that are too large for a single task.

Rows are range-partitioned into slices of roughly equal size. Windows run within each slice, and
groups that span multiple slices are offset by the subtotals of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadloom.operators.joins import join_null_safe
from loadloom.storage import estimate_input_bytes

SLICE_COL = "_slice"
ROWS_PER_SLICE = 1_000_000
SLICES_PER_CORE = 8
MAX_SLICES = 1 << 14
SAMPLES_PER_SLICE = 32

_TYPICAL_ROW_BYTES = 12
_PROBE_SAFETY_FACTOR = 6


@dataclass(frozen=True)
class RangeSlices:
    """Range boundaries for a sort ``key``, stored as JSON records in ``cuts``.

    The boundaries affect only load balancing, not the result. They are literals in the query plan,
    so slice assignment is deterministic across task retries.
    """

    key: Column
    cuts: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> RangeSlices:
        """Compute balanced slice boundaries from a bounded sample, like a range partitioner.

        One pass is enough if the input file size gives a reasonable row count estimate. Rows are
        counted only if there is no estimate or the sample is far too small or too large.
        """
        # The order of groups is irrelevant, and a hash is the cheapest key to compare.
        key = F.struct(F.xxhash64(F.lit(0), *keys).alias("_group"), *order_by)
        estimated_rows = estimate_input_bytes(df) / _TYPICAL_ROW_BYTES
        boundaries, sample_ratio = (
            _probe(df, key, estimated_rows, rows_per_slice)
            if estimated_rows
            else ((), 0)
        )
        if not 1 / _PROBE_SAFETY_FACTOR <= sample_ratio < _PROBE_SAFETY_FACTOR:
            boundaries, _ = _probe(df, key, df.count(), rows_per_slice)
        return cls(key, boundaries)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, using a binary search that runs entirely in generated code."""
        boundaries_type = ArrayType(df.select(self.key).schema[0].dataType.toNullable())
        # Cast once up front; otherwise every comparison would copy the key into the boundary type.
        df = df.withColumns(
            {"_key": self.key.cast(boundaries_type.elementType), SLICE_COL: F.lit(0)}
        )
        stride = len(self.cuts) + 1
        while stride > 1:
            midpoints = F.lit(f"[{','.join(self.cuts[stride // 2 - 1 :: stride])}]")
            is_upper_half = F.col("_key") >= F.get(
                F.from_json(midpoints, boundaries_type), SLICE_COL
            )
            df = df.withColumn(
                SLICE_COL, 2 * F.col(SLICE_COL) + is_upper_half.cast("int")
            )
            stride //= 2
        return df.drop("_key")


def _probe(
    df: DataFrame, key: Column, n_rows: float, rows_per_slice: int
) -> tuple[tuple[str, ...], float]:
    """Return boundaries for about ``n_rows`` rows and the actual-to-expected sample size ratio."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_slices = min(
        max(SLICES_PER_CORE * n_cores, n_rows / rows_per_slice), MAX_SLICES
    )
    n_slices = 1 << math.ceil(math.log2(target_slices))
    n_expected = max(min(n_slices * SAMPLES_PER_SLICE, n_rows), 1)
    sample_df = df.select(key.alias("key")).sample(n_expected / max(n_rows, 1), seed=0)
    sample_df = sample_df.limit(math.ceil(_PROBE_SAFETY_FACTOR * n_expected))
    sorted_keys_df = sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    boundaries_expr = F.transform(
        F.sequence(F.lit(1), F.lit(n_slices - 1)),
        lambda i: F.to_json(F.get("keys", (i / n_slices * F.size("keys")).cast("int"))),
    )
    boundaries, n_sampled = sorted_keys_df.select(
        F.array_compact(boundaries_expr), F.size("keys")
    ).first()
    return tuple(boundaries), n_sampled / n_expected


def join_slice_context(
    sliced_df: DataFrame, context_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``context_df`` (one row per group and slice) to multi-slice groups; others get nulls.

    Only the first and last groups in a slice can cross its boundaries, so the broadcast is bounded
    by ``2 * MAX_SLICES`` rows regardless of the number of groups.
    """
    n_slices = F.count("*").over(Window.partitionBy(*keys))
    multi_slice_df = (
        context_df.withColumn("_n_slices", n_slices)
        .where("_n_slices > 1")
        .drop("_n_slices")
    )
    return join_null_safe(
        sliced_df, F.broadcast(multi_slice_df), [*keys, SLICE_COL], "left"
    )


def compute_slice_subtotals(
    sliced_df: DataFrame, keys: Sequence[str], terms: Mapping[str, Column]
) -> DataFrame:
    """Compute each term's subtotals per group and slice.

    ``{name}_inside`` sums the current slice, ``{name}_before`` the preceding slices, and
    ``{name}_overall`` the entire group.
    """
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = sliced_df.groupBy(*keys, SLICE_COL).agg(
        *[F.sum(term).alias(f"{name}_inside") for name, term in terms.items()]
    )
    return subtotals_df.select(
        "*",
        *[
            F.sum(f"{name}_inside").over(preceding_window).alias(f"{name}_before")
            for name in terms
        ],
        *[
            F.sum(f"{name}_inside").over(group_window).alias(f"{name}_overall")
            for name in terms
        ],
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    terms: Mapping[str, Column],
    slices: RangeSlices | None = None,
) -> DataFrame:
    """Add each term's cumulative sum ``running_{name}`` and group total ``total_{name}``.

    ``order_by`` must be unique within each group, and terms must not be null. If ``df`` is
    expensive to compute, pass ``slices`` derived from a cheaper DataFrame of the same shape.
    """
    sliced_df = (slices or RangeSlices.of(df, keys, order_by)).assign(df)
    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums, group_sums = [], []
    for name, term in terms.items():
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        slice_sums += [
            F.sum(term).over(running_window).alias(running_col),
            F.sum(term).over(total_window).alias(total_col),
        ]
        group_sums += [
            (F.col(running_col) + F.coalesce(f"{name}_before", F.lit(0))).alias(
                running_col
            ),
            F.coalesce(f"{name}_overall", total_col).alias(total_col),
        ]
    subtotals_df = compute_slice_subtotals(sliced_df, keys, terms)
    joined_df = join_slice_context(
        sliced_df.select("*", *slice_sums), subtotals_df, keys
    )
    return joined_df.select(*df.columns, *group_sums)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position_col: str = "row_idx",
    slices: RangeSlices | None = None,
) -> DataFrame:
    """Add each row's 0-based position in its group."""
    numbered_df = with_running_sums(df, keys, order_by, {"rows": F.lit(1)}, slices)
    return numbered_df.select(
        *df.columns, (F.col("running_rows") - 1).alias(position_col)
    )


def slice_by_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return the rows of each group whose 0-based ``row_idx`` is in ``[start, stop)``."""
    return with_position(df, keys, order_by).where(
        F.col("row_idx").between(start, stop - 1)
    )
