from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from loadloom.functions.time import DAY, HOUR, WEEK, utc
from loadloom.operators import long_series
from loadloom.operators.gaps import fill_gaps, find_null_runs
from loadloom.operators.grids import TimeGrid
from loadloom.operators.ordering import with_position
from loadloom.operators.rows import SeriesSpec
from loadloom.operators.windows import RollingStatistic, with_lags, with_rolling
from tests.helpers import make_df, hour, collect_sorted_rows

SCHEMA = "zone int, time timestamp, value double"
ZONE_SERIES = SeriesSpec(("zone",), "time")
UNKEYED_SERIES = SeriesSpec((), "time")


def create_hourly_df(spark, values):
    return make_df(
        spark,
        "time timestamp, value double",
        [(hour(n), v) for n, v in enumerate(values)],
    )


def collect_values(df, column_name):
    return [value for _, value in collect_sorted_rows(df, "time", column_name)]


@pytest.fixture(scope="module")
def long_rows():
    """Return one long series with a null run spanning several slices, plus a few short series."""
    rng = random.Random(2)

    def is_missing(n):
        return n < 3 or 300 < n < 1300 or n > 1995 or rng.random() < 0.02

    rows = [
        (1, hour(n / 7), None if is_missing(n) else rng.random()) for n in range(2000)
    ]
    return [
        *rows,
        (0, hour(0), 5.0),
        (0, hour(1), None),
        (2, hour(0), None),
        (3, hour(0), 1.0),
    ]


def test_time_grid_bounds_are_inclusive(spark):
    grid = TimeGrid(utc(2021, 3, 23), utc(2025, 5, 31, 23))
    assert (grid.size, grid.origins(WEEK, DAY).size) == (36744, 36552)
    quarter_hours_df = TimeGrid(hour(0), hour(0.6), HOUR / 4).to_frame(spark, "time")
    assert collect_sorted_rows(quarter_hours_df) == [
        (hour(0),),
        (hour(0.25),),
        (hour(0.5),),
    ]
    with pytest.raises(ValueError):
        TimeGrid(hour(1), hour(0))


def test_gaps_are_filled_only_between_known_values(spark):
    df = create_hourly_df(spark, [None, 10.0, None, -1.0, 40.0, None]).where(
        "value IS DISTINCT FROM -1"
    )
    filled_df = fill_gaps(df, UNKEYED_SERIES, "value", HOUR)
    assert collect_values(filled_df, "value") == [None, 10, 20, 30, 40, None]
    assert collect_values(filled_df, "is_filled") == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert collect_values(filled_df, "is_present") == [
        True,
        True,
        True,
        False,
        True,
        True,
    ]


def test_null_runs_include_adjacent_values(spark):
    runs_df = find_null_runs(
        create_hourly_df(spark, [None, 10.0, None, None, 40.0]), UNKEYED_SERIES, "value"
    )
    assert collect_sorted_rows(runs_df) == [
        (hour(0), hour(0), 1, None, 10),
        (hour(2), hour(3), 2, 10, 40),
    ]


def test_rolling_statistics_require_full_window(spark):
    statistics = {
        "median": RollingStatistic.median("value", 4),
        "iqr": RollingStatistic.iqr("value", 24),
    }
    rolling_df = with_rolling(
        create_hourly_df(spark, map(float, range(24))), UNKEYED_SERIES, statistics
    )
    assert collect_values(rolling_df, "median")[:6] == [None, None, None, 1.5, 2.5, 3.5]
    assert collect_values(rolling_df, "iqr")[-2:] == [None, 17 - 6]


@pytest.mark.parametrize("block_rows", [7, 500])
def test_blockwise_window_functions_match_pandas(spark, long_rows, block_rows):
    def add_window_features(df, series):
        lagged_df = with_lags(df, series, "value", {"before": 10, "after": -3})
        return with_rolling(
            lagged_df, series, {"median": RollingStatistic.median("value", 5)}
        )

    indexed_df = with_position(make_df(spark, SCHEMA, long_rows), ["zone"], ["time"])
    actual = long_series.apply_in_blocks(
        indexed_df,
        SeriesSpec(("zone",), "row_idx"),
        add_window_features,
        10,
        3,
        block_rows,
    )
    actual = actual.toArrow().sort_by([("zone", "ascending"), ("time", "ascending")])
    values_by_zone = pd.DataFrame(long_rows).sort_values([0, 1]).groupby(0)[2]
    np.testing.assert_array_equal(actual["before"], values_by_zone.shift(10))
    np.testing.assert_array_equal(actual["after"], values_by_zone.shift(-3))
    np.testing.assert_array_equal(actual["median"], values_by_zone.rolling(5).median())


def test_interpolation_crosses_slices_but_not_series(spark, long_rows):
    actual = collect_sorted_rows(
        long_series.interpolate(make_df(spark, SCHEMA, long_rows), ZONE_SERIES, "value")
    )
    values_by_zone = pd.DataFrame(long_rows).sort_values([0, 1]).groupby(0)[2]
    expected = values_by_zone.transform(
        lambda values: values.interpolate(limit_area="inside")
    )
    np.testing.assert_allclose(np.array([row[2] for row in actual], float), expected)
