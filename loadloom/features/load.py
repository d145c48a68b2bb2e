"""Hourly load series per zone, with their lags, rolling statistics and targets."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.features.settings import HOURS_PER_WEEK, target_name
from loadloom.functions.missing import finite_or_null, is_finite
from loadloom.functions.time import (
    HOUR,
    SECOND,
    floor_divide,
    shift_timestamp,
    steps_between,
)
from loadloom.operators.gaps import fill_gaps
from loadloom.operators.grids import TimeGrid, densify
from loadloom.operators.quantiles import group_quantiles
from loadloom.operators.rows import spread
from loadloom.operators.windows import RollingStatistic, with_lags, with_rolling
from loadloom.sources.tables import ZONE_SERIES, current_readings
from loadloom.storage import materialize

LOAD_LAGS = {
    "load_mw_lag_1h": 1,
    "load_mw_lag_2h": 2,
    "load_mw_lag_3h": 3,
    "load_mw_lag_1d": 24,
    "load_mw_lag_1w": HOURS_PER_WEEK,
}
LOAD_ROLLING = {
    "load_mw_rolling_median_24h": RollingStatistic.median("load_mw", 24),
    "load_mw_rolling_median_7d": RollingStatistic.median("load_mw", HOURS_PER_WEEK),
    "load_mw_iqr_24h": RollingStatistic.iqr("load_mw", 24),
    "load_mw_iqr_7d": RollingStatistic.iqr("load_mw", HOURS_PER_WEEK),
}
LOAD_FEATURES = ("load_mw", *LOAD_LAGS, *LOAD_ROLLING)
LOOKBACK_HOURS = HOURS_PER_WEEK


def get_latest_hourly_load(readings: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the latest load for each zone and grid hour that has a reading."""
    on_grid = readings.where(grid.contains(F.col("time_utc")))
    return current_readings(on_grid).select(*ZONE_SERIES.columns, "load_mw")


def interpolate_hourly_load(hourly_load: DataFrame) -> DataFrame:
    """Return a row for every hour in each zone's time range, interpolating interior gaps."""
    cleaned = spread(hourly_load, "zone_id").withColumn(
        "load_mw", finite_or_null(F.col("load_mw"))
    )
    return fill_gaps(cleaned, ZONE_SERIES, "load_mw", HOUR).select(
        *ZONE_SERIES.columns, "load_mw"
    )


def with_load_lags(series: DataFrame) -> DataFrame:
    """Add load lags of one, two and three hours, one day and one week."""
    return with_lags(series, ZONE_SERIES, "load_mw", LOAD_LAGS)


def with_load_features(series: DataFrame) -> DataFrame:
    """Add load lags and the rolling median and IQR over the last day and week."""
    return with_rolling(with_load_lags(series), ZONE_SERIES, LOAD_ROLLING)


def with_targets(series: DataFrame, horizons: Iterable[int]) -> DataFrame:
    """Add a target column with the future load for each horizon."""
    leads = {target_name(hours): -hours for hours in horizons}
    return with_lags(series, ZONE_SERIES, "load_mw", leads)


def mark_origins(
    series: DataFrame, horizon: int, warmup: int = HOURS_PER_WEEK
) -> DataFrame:
    """Add ``is_origin`` to a gapless series, flagging rows with a full warm-up and horizon."""
    window = ZONE_SERIES.in_order
    has_warmup = F.lag("time_utc", warmup).over(window).isNotNull()
    has_horizon = F.lead("time_utc", horizon).over(window).isNotNull()
    return series.withColumn("is_origin", has_warmup & has_horizon)


def filter_origins(flagged: DataFrame) -> DataFrame:
    """Return flagged origins keyed by ``prediction_time``. Apply all window functions first."""
    origins = flagged.where("is_origin").drop("is_origin")
    return origins.withColumnRenamed("time_utc", "prediction_time")


def compute_point_in_time_lags(
    readings: DataFrame, grid: TimeGrid, horizon: int
) -> DataFrame:
    """Compute lags using only the readings available as of each forecast origin.

    Each lag reads an hour's value at a fixed delay, so one aggregation computes the value as of
    each delay, and window lags align those values with the origins. This avoids an as-of join.
    """
    on_grid = readings.where(grid.contains(F.col("time_utc")))
    as_of_load = on_grid.groupBy(*ZONE_SERIES.columns).agg(
        *[
            _load_as_of_delay(hours * HOUR).alias(name)
            for name, hours in LOAD_LAGS.items()
        ]
    )
    window = ZONE_SERIES.in_order
    lagged = densify(as_of_load, ZONE_SERIES, HOUR).withColumns(
        {name: F.lag(name, hours).over(window) for name, hours in LOAD_LAGS.items()}
    )
    return filter_origins(mark_origins(lagged, horizon))


def _load_as_of_delay(delay: timedelta) -> Column:
    has_arrived = F.col("received_at") <= shift_timestamp(F.col("time_utc"), delay)
    reading = F.struct("received_at", "reading_id", "load_mw")
    return finite_or_null(F.max(F.when(has_arrived, reading))["load_mw"])


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute per-zone quantiles of the delay, in seconds, of each timestamp's first valid reading.

    ``min_safe_lag_hours`` is the shortest lag that is available for 95% of the origins.
    """
    valid_readings = readings.where(is_finite(F.col("load_mw")))
    delay = steps_between(F.col("time_utc"), F.min("received_at"), SECOND)
    delays = valid_readings.groupBy(*ZONE_SERIES.columns).agg(delay.alias("delay"))
    delays = materialize(delays.drop("time_utc"), "delays")
    levels = {"delay_q50": 0.5, "delay_q95": 0.95, "delay_q99": 0.99, "delay_max": 1}
    quantiles = group_quantiles(
        delays, ["zone_id"], "delay", levels, count_col="n_times"
    )
    q95_hours_ceil = -floor_divide(-F.col("delay_q95"), HOUR // SECOND)
    return quantiles.withColumn(
        "min_safe_lag_hours", F.greatest(q95_hours_ceil, F.lit(1))
    )
