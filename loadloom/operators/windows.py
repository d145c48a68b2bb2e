"""Lags and rolling order statistics. Offsets and window sizes are in rows, not elapsed time.

Each series is processed by a single task, which suits series on a ``TimeGrid``. For series of
unbounded length, run these operators through ``long_series.apply_in_blocks``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from loadloom.operators.rows import SeriesSpec

_CELLS_PER_SORT = 1 << 17


def with_lags(
    rows: DataFrame, series: SeriesSpec, value: str, lags: Mapping[str, int]
) -> DataFrame:
    """Add a lagged ``value`` column for each entry in ``lags``. A negative lag acts as a lead."""
    window = series.in_order
    return rows.withColumns(
        {name: F.lag(value, lag).over(window) for name, lag in lags.items()}
    )


@dataclass(frozen=True)
class RollingStatistic:
    """A weighted sum of order statistics over the current and ``size - 1`` preceding rows."""

    value: str
    size: int
    weights: tuple[tuple[int, float], ...]

    @classmethod
    def median(cls, value: str, size: int) -> RollingStatistic:
        """Create a rolling median, averaging the two middle values for even window sizes."""
        return cls(value, size, (((size - 1) // 2, 0.5), (size // 2, 0.5)))

    @classmethod
    def quantile(cls, value: str, size: int, level: float) -> RollingStatistic:
        """Create a rolling quantile that takes the nearest observed value."""
        return cls(value, size, ((_nearest_rank_index(size, level), 1.0),))

    @classmethod
    def iqr(cls, value: str, size: int) -> RollingStatistic:
        """Create a rolling interquartile range (Q3 - Q1)."""
        return cls(
            value,
            size,
            (
                (_nearest_rank_index(size, 0.75), 1.0),
                (_nearest_rank_index(size, 0.25), -1.0),
            ),
        )


def _nearest_rank_index(size: int, level: float) -> int:
    return math.floor((size - 1) * level + 0.5)


def with_rolling(
    rows: DataFrame, series: SeriesSpec, statistics: Mapping[str, RollingStatistic]
) -> DataFrame:
    """Add a column per rolling statistic, null where the window is incomplete or contains nulls.

    Spark has no native sliding order statistic and would rebuild and sort a boxed array per row.
    Instead, each window frame is sorted once in NumPy and reused by all statistics that share it.
    """
    statistic_fields = [StructField(name, DoubleType()) for name in statistics]
    schema = StructType([*rows.schema.fields, *statistic_fields])
    arrow_schema = to_arrow_schema(schema)
    stats_by_frame: dict[tuple[str, int], dict[str, RollingStatistic]] = {}
    for name, statistic in statistics.items():
        stats_by_frame.setdefault((statistic.value, statistic.size), {})[
            name
        ] = statistic
    time_col = series.time

    def add_statistics(table: pa.Table) -> pa.Table:
        table = table.sort_by(time_col)
        results = {}
        for (value, size), frame_stats in stats_by_frame.items():
            results |= _compute_rolling_statistics(
                table[value].cast(pa.float64()).to_numpy(), size, frame_stats
            )
        columns = [pa.array(results[name], from_pandas=True) for name in statistics]
        return pa.table([*table.columns, *columns], schema=arrow_schema)

    return rows.groupBy(*series.keys).applyInArrow(add_statistics, schema)


def _compute_rolling_statistics(
    values: np.ndarray, size: int, statistics: Mapping[str, RollingStatistic]
) -> dict[str, np.ndarray]:
    results = {name: np.full(len(values), np.nan) for name in statistics}
    chunk_size = max(1, _CELLS_PER_SORT // size)
    for start in range(size - 1, len(values), chunk_size):
        frames = np.sort(
            sliding_window_view(values[start - size + 1 : start + chunk_size], size)
        )
        is_complete = ~np.isnan(frames[:, -1])
        for name, statistic in statistics.items():
            result = sum(weight * frames[:, rank] for rank, weight in statistic.weights)
            results[name][start : start + chunk_size] = np.where(
                is_complete, result, np.nan
            )
    return results
