"""Streaming jobs for the load feed: current values, feed health, features and forecast errors."""

from __future__ import annotations

import math
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.diagnostics.horizons import errors_by_day, matched_pairs
from loadloom.features.load import LOAD_LAGS, LOOKBACK_HOURS
from loadloom.functions.missing import finite_or_null
from loadloom.functions.time import (
    DAY,
    HOUR,
    is_step_aligned,
    shift_timestamp,
    step_number,
    utc_date,
)
from loadloom.operators.long_series import apply_in_blocks
from loadloom.operators.rows import SeriesSpec
from loadloom.session import run_in_parallel
from loadloom.sources.tables import current_forecasts, current_readings
from loadloom.streaming.inbox import MicroBatch, UpsertTableSpec, StreamJob
from loadloom.streaming.zone_days import ZoneDays

LATE_THRESHOLD = DAY
MEDIAN_HOURS = 24
LOOKBACK_DAYS = math.ceil(LOOKBACK_HOURS * HOUR / DAY)

LOAD = UpsertTableSpec("load", "time_utc", current_readings)
FORECASTS = UpsertTableSpec("forecasts", "prediction_time", current_forecasts)
SEEN_READINGS = UpsertTableSpec(
    "seen_readings", "time_utc", lambda df: df.dropDuplicates(["reading_id"])
)
HEALTH = UpsertTableSpec.derived("health", "day_utc")
FEATURES = UpsertTableSpec.derived("features", "time_utc")
ERRORS = UpsertTableSpec.derived("errors", "day_utc")


def _upsert_load(batch: MicroBatch) -> None:
    batch.output.open(LOAD).upsert(batch.rows("load_readings"))


def _update_health(batch: MicroBatch) -> None:
    """Recompute feed health metrics for the zone-days affected by this batch.

    Duplicates of a reading share its zone and timestamp, so deduplicating per day is sufficient.
    """
    seen_table = batch.output.open(SEEN_READINGS)
    readings_df = batch.rows("load_readings")
    seen_table.upsert(readings_df)
    affected_days = ZoneDays.of(readings_df, "time_utc", seen_table.periods)
    by_zone_day = affected_days.read(seen_table).groupBy(
        "zone_id", utc_date(F.col("time_utc")).alias("day_utc")
    )
    health_df = by_zone_day.agg(
        F.count("*").alias("n_readings"),
        F.count_if(finite_or_null(F.col("load_mw")).isNull()).alias("n_missing"),
        F.count_if(
            F.col("received_at") > shift_timestamp(F.col("time_utc"), LATE_THRESHOLD)
        ).alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    )
    batch.revise(HEALTH, health_df)


def _update_features(batch: MicroBatch) -> None:
    """Recompute load features for the zone-days affected by this batch.

    A reading affects the following week's features, which in turn need one week of lookback.
    """
    hourly_df = batch.rows("load_readings").where(
        is_step_aligned(F.col("time_utc"), HOUR)
    )
    load_table = batch.output.open(LOAD)
    load_table.upsert(hourly_df)
    affected_days = ZoneDays.of(hourly_df, "time_utc", load_table.periods).extended(
        LOOKBACK_DAYS
    )
    load_df = (
        affected_days.extended(-LOOKBACK_DAYS)
        .read(load_table)
        .drop("reading_id", "received_at")
    )
    load_df = load_df.withColumn("_hour", step_number(F.col("time_utc"), HOUR))
    features_df = apply_in_blocks(
        load_df,
        SeriesSpec(("zone_id",), "_hour"),
        _compute_features_by_time,
        LOOKBACK_HOURS,
    )
    batch.revise(FEATURES, affected_days.keep(features_df.drop("_hour"), "time_utc"))


def _compute_features_by_time(hours: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add lag and rolling median features.

    Range frames are measured in hours rather than rows, so no gap filling is needed.
    """
    window = series.in_order
    lag_cols = {
        name: F.max("load_mw").over(window.rangeBetween(-lag, -lag))
        for name, lag in LOAD_LAGS.items()
    }
    sorted_loads = F.sort_array(
        F.collect_list("load_mw").over(window.rangeBetween(1 - MEDIAN_HOURS, 0))
    )
    middle_sum = F.get("_day", MEDIAN_HOURS // 2 - 1) + F.get("_day", MEDIAN_HOURS // 2)
    median = F.when(F.size("_day") == MEDIAN_HOURS, middle_sum / 2)
    features_df = hours.withColumns({**lag_cols, "_day": sorted_loads})
    return features_df.withColumn(
        f"load_mw_rolling_median_{MEDIAN_HOURS}h", median
    ).drop("_day")


def _update_errors(batch: MicroBatch) -> None:
    """Recompute forecast errors for affected days, as a stream-stream join cannot retract matches.

    An affected day with no matched pairs gets a tombstone row with null metrics, which supersedes
    any earlier metrics for that day.
    """
    load_table = batch.output.open(LOAD)
    forecast_table = batch.output.open(FORECASTS)
    readings_df = batch.rows("load_readings")
    forecasts_df = batch.rows("horizon_forecasts")
    upserts = [
        partial(load_table.upsert, readings_df),
        partial(forecast_table.upsert, forecasts_df),
    ]
    run_in_parallel(batch.output.spark, call, upserts)

    horizon_bounds = F.explode(
        F.array("prediction_time", shift_timestamp(F.col("prediction_time"), DAY))
    )
    times_df = readings_df.select("zone_id", "time_utc").union(
        forecasts_df.select("zone_id", horizon_bounds)
    )
    affected_days = ZoneDays.of(times_df, "time_utc", load_table.periods)
    errors_df = errors_by_day(
        matched_pairs(
            affected_days.extended(-1).read(forecast_table),
            affected_days.read(load_table),
        )
    )
    days_df = affected_days.days.select(
        "zone_id", F.expr("date_from_unix_date(int(_day)) AS day_utc")
    )
    batch.revise(ERRORS, days_df.join(errors_df, days_df.columns, "left"))


CURRENT_LOAD = StreamJob(
    ("load_readings",), _upsert_load, lambda output: output.read(LOAD)
)
FEED_HEALTH = StreamJob(
    ("load_readings",), _update_health, lambda output: output.read(HEALTH)
)
LAG_FEATURES = StreamJob(
    ("load_readings",), _update_features, lambda output: output.read(FEATURES)
)
FORECAST_ERRORS = StreamJob(
    ("load_readings", "horizon_forecasts"),
    _update_errors,
    lambda output: output.read(ERRORS).where("n_pairs IS NOT NULL"),
)
