"""Operators for time series of unbounded length, such as a feed at its native resolution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.time import floor_divide
from loadloom.operators.gaps import interpolate_linear, with_known_neighbours
from loadloom.operators.ordering import SLICE_COL, RangeSlices, join_slice_context
from loadloom.operators.rows import SeriesSpec

BLOCK_ROWS = 1 << 14


def apply_in_blocks(
    df: DataFrame,
    series: SeriesSpec,
    operator: Callable[[DataFrame, SeriesSpec], DataFrame],
    lookback: int,
    lookahead: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply a window operator in overlapping blocks, with the same result as on the full series.

    ``series.time`` must be an integer column, such as the position added by ``with_position``. Each
    block is extended by ``lookback`` preceding and ``lookahead`` following positions, and the
    overlap is dropped after the operator runs.
    """
    position = F.col(series.time)
    block_ids = F.sequence(
        floor_divide(position - lookahead, block_rows),
        floor_divide(position + lookback, block_rows),
    )
    blocks_df = df.withColumn("_block", F.explode(block_ids))
    result_df = operator(blocks_df, SeriesSpec((*series.keys, "_block"), series.time))
    return result_df.where(F.col("_block") == floor_divide(position, block_rows)).drop(
        "_block"
    )


def interpolate(
    df: DataFrame, series: SeriesSpec, value: str, slices: RangeSlices | None = None
) -> DataFrame:
    """Linearly interpolate nulls by row position and flag them. Leading and trailing nulls remain.

    A gap can be longer than any fixed overlap, so each slice instead gets the nearest non-null
    points outside its bounds from a summary with one row per slice.
    """
    sliced_df = (slices or RangeSlices.of(df, series.keys, [series.time])).assign(df)
    slice_window = Window.partitionBy(*series.keys, SLICE_COL).orderBy(series.time)
    numbered_df = sliced_df.withColumn(
        "_position", F.row_number().over(slice_window).cast("long")
    )
    neighbours_df = with_known_neighbours(
        numbered_df, slice_window, value, F.col("_position")
    )
    neighbours_df = join_slice_context(
        neighbours_df, _find_slice_boundary_points(neighbours_df, series), series.keys
    )
    prev_point = F.coalesce("_before", "_far_before")
    next_point = F.coalesce("_after", "_far_after")
    fill_exprs = interpolate_linear(value, F.col("_position"), prev_point, next_point)
    return neighbours_df.withColumns(fill_exprs).select(*df.columns, "is_filled")


def _find_slice_boundary_points(
    neighbours_df: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Find the nearest non-null points outside each slice, with positions relative to its start."""
    series_window = Window.partitionBy(*series.keys).orderBy(SLICE_COL)
    summary_df = neighbours_df.groupBy(*series.keys, SLICE_COL).agg(
        F.count("*").alias("_size"),
        F.min("_point").alias("_first"),
        F.max("_point").alias("_last"),
    )
    slice_start = F.col("_start")
    summary_df = summary_df.withColumn(
        "_start", F.sum("_size").over(series_window) - F.col("_size")
    )
    summary_df = summary_df.withColumns(
        {name: _shift_point(F.col(name), slice_start) for name in ("_first", "_last")}
    )
    return summary_df.select(
        *series.keys,
        SLICE_COL,
        _shift_point(
            F.expr("lag(_last) IGNORE NULLS").over(series_window), -slice_start
        ).alias("_far_before"),
        _shift_point(
            F.expr("lead(_first) IGNORE NULLS").over(series_window), -slice_start
        ).alias("_far_after"),
    )


def _shift_point(point: Column, offset: Column) -> Column:
    return point.withField("position", point["position"] + offset)
