"""Gap detection and interpolation for time series on a ``TimeGrid``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.time import step_number
from loadloom.operators.columns import alias_columns
from loadloom.operators.grids import densify
from loadloom.operators.rows import SeriesSpec


def with_known_neighbours(
    df: DataFrame, window: WindowSpec, value: str, position: Column
) -> DataFrame:
    """Add the last non-null point at or before each row as ``_before``, and the next as ``_after``.

    A point is a ``(position, value)`` struct. ``lead`` with ``IGNORE NULLS`` finds the next one in
    linear time, whereas an unbounded following frame would take quadratic time.
    """
    point = F.struct(position.alias("position"), F.col(value).alias("value"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_point", F.when(F.col(value).isNotNull(), point)).withColumns(
        {
            "_before": F.last("_point", ignorenulls=True).over(running_window),
            "_after": F.expr("lead(_point) IGNORE NULLS").over(window),
        }
    )


def interpolate_linear(
    value: str, position: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Return ``value`` with nulls linearly interpolated between two points, and ``is_filled``."""
    scaled_delta = (after["value"] - before["value"]) * (position - before["position"])
    interpolated = before["value"] + scaled_delta / (
        after["position"] - before["position"]
    )
    return {
        value: F.coalesce(value, interpolated),
        "is_filled": F.col(value).isNull() & interpolated.isNotNull(),
    }


def fill_gaps(
    df: DataFrame, series: SeriesSpec, value: str, step: timedelta
) -> DataFrame:
    """Insert each series' missing time steps and linearly interpolate between non-null values.

    ``is_present`` flags the original rows and ``raw_{value}`` keeps their value. Interpolated
    values depend on the next observation, so they leak future data; ``is_filled`` flags them.
    Neighbours are found before the rows are inserted, so only one window is needed.
    """
    position = step_number(F.col(series.time), step)
    with_neighbours = with_known_neighbours(df, series.in_order, value, position)
    dense = densify(
        with_neighbours, series, step, "is_present", repeat=["_before", "_after"]
    )
    filled = interpolate_linear(value, position, F.col("_before"), F.col("_after"))
    raw = F.col(value).alias(f"raw_{value}")
    return dense.select(*series.columns, "is_present", raw, *alias_columns(filled))


def find_null_runs(
    df: DataFrame, series: SeriesSpec, value: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per run of consecutive nulls, with its start, end, length and adjacent values.

    ``extra_aggs`` are additional aggregate expressions evaluated over each run.
    """
    window = series.in_order
    with_run_ids = df.withColumns(
        {
            "_known_so_far": F.count(value).over(window),
            "_previous": F.lag(value).over(window),
            "_next": F.lead(value).over(window),
        }
    )
    runs = with_run_ids.where(F.col(value).isNull()).groupBy(
        *series.keys, "_known_so_far"
    )
    return runs.agg(
        F.min(series.time).alias("first_time"),
        F.max(series.time).alias("last_time"),
        F.count("*").alias("n_rows"),
        *extra_aggs,
        F.max("_previous").alias("value_before"),
        F.max("_next").alias("value_after"),
    ).drop("_known_so_far")
