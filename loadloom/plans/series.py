"""Jobs on the live load feed: gap filling, resampling, lags, rolling statistics and delays."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.features import load
from loadloom.features.settings import STUDY
from loadloom.functions.time import HOUR
from loadloom.operators.gaps import fill_gaps, find_null_runs
from loadloom.operators.grids import densify, resample
from loadloom.operators.long_series import apply_in_blocks, interpolate
from loadloom.operators.ordering import RangeSlices, with_position
from loadloom.operators.rows import SeriesSpec
from loadloom.operators.windows import RollingStatistic, with_lags, with_rolling
from loadloom.profiling.summary import sketch_series
from loadloom.sources.tables import ZONE_SERIES, current_readings, read_table

ROW_LAGS = {
    "lag_1": 1,
    "lag_2": 2,
    "lag_3": 3,
    "lag_24": 24,
    "lag_168": 168,
    "lead_24": -24,
}
ROW_FRAMES = (24, 168)


def hourly_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load for each zone and timestamp on the study's hourly grid."""
    return load.get_latest_hourly_load(
        read_table(spark, data_dir, "load_readings"), STUDY.grid
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each zone to the hourly grid, linearly interpolate gaps and flag the filled rows."""
    hourly_df = fill_gaps(
        hourly_feed_table(spark, data_dir), ZONE_SERIES, "load_mw", HOUR
    )
    return hourly_df.withColumnRenamed("is_present", "has_reading")


def missing_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with missing load, with the load before and after each."""
    hourly_df = densify(
        hourly_feed_table(spark, data_dir), ZONE_SERIES, HOUR, "has_reading"
    )
    n_absent = F.count_if(~F.col("has_reading")).alias("n_absent")
    return find_null_runs(
        hourly_df, ZONE_SERIES, "load_mw", n_absent
    ).withColumnsRenamed(
        {
            "first_time": "first_hour",
            "last_time": "last_hour",
            "n_rows": "n_hours",
            "value_before": "load_before",
            "value_after": "load_after",
        }
    )


def hourly_load_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings of any resolution to hourly, including those not aligned to the hour."""
    readings = current_readings(read_table(spark, data_dir, "load_readings"))
    return resample(readings, ZONE_SERIES, "load_mw", HOUR, "hour_start")


def reading_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row-based lag and lead columns at each zone's native resolution."""
    add_lags = partial(with_lags, value="load_mw", lags=ROW_LAGS)
    return _apply_by_row_index(
        spark, data_dir, add_lags, max(ROW_LAGS.values()), -min(ROW_LAGS.values())
    )


def reading_rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling median, quartiles and IQR over each zone's last 24 and 168 readings."""
    statistics = {}
    for size in ROW_FRAMES:
        statistics[f"median_{size}"] = RollingStatistic.median("load_mw", size)
        statistics[f"q25_{size}"] = RollingStatistic.quantile("load_mw", size, 0.25)
        statistics[f"q75_{size}"] = RollingStatistic.quantile("load_mw", size, 0.75)
        statistics[f"iqr_{size}"] = RollingStatistic.iqr("load_mw", size)
    add_rolling_stats = partial(with_rolling, statistics=statistics)
    return _apply_by_row_index(
        spark, data_dir, add_rolling_stats, max(ROW_FRAMES) - 1, 0
    ).drop("row_idx", "load_mw")


def reading_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate null readings by row position, across gaps of any length."""
    series, slices = _read_readings_with_slices(spark, data_dir)
    return interpolate(series, ZONE_SERIES, "load_mw", slices)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each zone's arrival delays and derive its minimum safe lag."""
    return load.compute_arrival_delays(read_table(spark, data_dir, "load_readings"))


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed per zone in one pass, with sketches for distinct times and quartiles."""
    return sketch_series(
        read_table(spark, data_dir, "load_readings"), ZONE_SERIES, "load_mw"
    )


def _read_readings_with_slices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RangeSlices]:
    """Return the deduplicated readings and range slices computed by scanning only the raw keys."""
    readings = read_table(spark, data_dir, "load_readings")
    series = current_readings(readings).select(*ZONE_SERIES.columns, "load_mw")
    return series, RangeSlices.of(readings, ZONE_SERIES.keys, [ZONE_SERIES.time])


def _apply_by_row_index(
    spark: SparkSession,
    data_dir: str,
    operator: Callable[[DataFrame, SeriesSpec], DataFrame],
    lookback: int,
    lookahead: int,
) -> DataFrame:
    series, slices = _read_readings_with_slices(spark, data_dir)
    indexed_df = with_position(
        series, ZONE_SERIES.keys, [ZONE_SERIES.time], slices=slices
    )
    indexed_df = indexed_df.select(*ZONE_SERIES.columns, "row_idx", "load_mw")
    return apply_in_blocks(
        indexed_df,
        SeriesSpec(ZONE_SERIES.keys, "row_idx"),
        operator,
        lookback,
        lookahead,
    )
