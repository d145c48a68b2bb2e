"""Regular time grids and operations on grid-aligned time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.time import (
    HOUR,
    is_step_aligned,
    shift_timestamp,
    floor_to_step,
    steps_between,
)
from loadloom.operators.rows import SeriesSpec


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps from ``start`` to ``end``, inclusive.

    A series with one row per grid timestamp has at most ``size`` rows, regardless of the raw data
    volume. This bound makes it safe to use a window partitioned only by series.
    """

    start: datetime
    end: datetime
    step: timedelta = HOUR

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("The bounds of a grid need a time zone")
        if self.step <= timedelta(0) or self.end < self.start:
            raise ValueError(
                f"No grid runs from {self.start} to {self.end} by {self.step}"
            )

    @property
    def size(self) -> int:
        """The number of timestamps in the grid."""
        return (self.end - self.start) // self.step + 1

    def at(self, position: int) -> datetime:
        """Return the timestamp at a 0-based position."""
        return self.start + position * self.step

    def origins(self, warmup: timedelta, horizon: timedelta) -> TimeGrid:
        """Return the forecast origins with a full ``warmup`` before and ``horizon`` after them."""
        return TimeGrid(self.start + warmup, self.end - horizon, self.step)

    def contains(self, timestamp: Column) -> Column:
        """Check whether a timestamp is on the grid. The range predicate is pushed down."""
        return timestamp.between(self.start, self.end) & is_step_aligned(
            timestamp, self.step, self.start
        )

    def to_frame(self, spark: SparkSession, time_col: str) -> DataFrame:
        """Return a DataFrame with one row per grid timestamp."""
        timestamp = shift_timestamp(F.lit(self.start), self.step, F.col("id"))
        return spark.range(self.size).select(timestamp.alias(time_col))


def densify(
    df: DataFrame,
    series: SeriesSpec,
    step: timedelta,
    present_col: str | None = None,
    repeat: Sequence[str] = (),
) -> DataFrame:
    """Insert a null row for each missing time step within a grid-aligned series.

    In the result, row offsets correspond to time offsets. ``present_col`` flags the original rows,
    and the ``repeat`` columns are forward-filled from the preceding original row.
    """
    timestamp = F.col(series.time)
    steps_to_next = F.coalesce(
        steps_between(timestamp, F.lead(timestamp).over(series.in_order), step),
        F.lit(1),
    )
    exploded_df = df.withColumn("_to_next", steps_to_next).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_to_next") - 1, F.lit(1)))
    )
    is_original = F.col("_offset") == 0
    value_cols = [name for name in df.columns if name not in (*series.columns, *repeat)]
    return exploded_df.select(
        *series.keys,
        shift_timestamp(timestamp, step, F.col("_offset")).alias(series.time),
        *([is_original.alias(present_col)] if present_col else []),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols],
        *repeat,
    )


def origin_spans(
    df: DataFrame, series: SeriesSpec, warmup: timedelta, horizon: timedelta
) -> DataFrame:
    """Compute ``first_origin`` and ``last_origin`` per series, dropping any that are too short."""
    spans_df = df.groupBy(*series.keys).agg(
        shift_timestamp(F.min(series.time), warmup).alias("first_origin"),
        shift_timestamp(F.max(series.time), -horizon).alias("last_origin"),
    )
    return spans_df.where(F.col("first_origin") <= F.col("last_origin"))


def expand_spans(spans_df: DataFrame, step: timedelta, time_col: str) -> DataFrame:
    """Explode the spans from ``origin_spans`` into one row per forecast origin.

    The input is small but expands to many rows. It is repartitioned with an explicit partition
    count because AQE would otherwise coalesce it into a single task based on its size in bytes.
    """
    spark = spans_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    first_origin = F.col("first_origin")
    last_origin = F.col("last_origin")
    offsets = F.explode(
        F.sequence(F.lit(0), steps_between(first_origin, last_origin, step))
    )
    origins_df = spans_df.repartition(n_partitions, *spans_df.columns).withColumn(
        "_offset", offsets
    )
    origins_df = origins_df.withColumn(
        time_col, shift_timestamp(first_origin, step, F.col("_offset"))
    )
    return origins_df.drop("first_origin", "last_origin", "_offset")


def resample(
    df: DataFrame, series: SeriesSpec, value: str, step: timedelta, start_col: str
) -> DataFrame:
    """Compute counts, mean, min and max of ``value`` per series and non-empty time bucket."""
    return df.groupBy(
        *series.keys, floor_to_step(F.col(series.time), step).alias(start_col)
    ).agg(
        F.count("*").alias("n_readings"),
        F.count(value).alias("n_known"),
        F.avg(value).alias(f"mean_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    )
