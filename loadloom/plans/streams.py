"""Jobs that backfill streams from full tables, restarting the query after each input batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.tables import ZONE_SERIES
from loadloom.storage import generate_folder_path
from loadloom.streaming import load_feed, weather_feed
from loadloom.streaming.inbox import StreamJob

N_DELIVERIES = 3


def stream_load_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest load per zone and timestamp, handling redeliveries and corrections."""
    latest_df = _replay(load_feed.CURRENT_LOAD, spark, data_dir, output)
    return latest_df.select(
        *ZONE_SERIES.columns, "reading_id", "load_mw", "received_at"
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total, missing-value and late (over 24 hours) readings per zone and day."""
    return _replay(load_feed.FEED_HEALTH, spark, data_dir, output)


def stream_lag_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update lags and the 24-hour rolling median, recomputing rows affected by late readings."""
    return _replay(load_feed.LAG_FEATURES, spark, data_dir, output)


def stream_weather_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode weather responses as they arrive and archive each response's rows exactly once."""
    return _replay(weather_feed.WEATHER_ARCHIVE, spark, data_dir, output)


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track forecast accuracy per zone and day as forecasts and measurements arrive."""
    return _replay(load_feed.FORECAST_ERRORS, spark, data_dir, output)


def _replay(
    job: StreamJob, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = output or generate_folder_path(spark, "stream")
    return job.replay(spark, data_dir, f"{output}/inbox", output, N_DELIVERIES)
