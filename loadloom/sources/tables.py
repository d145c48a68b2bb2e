"""Input table names, schemas and deduplication rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.missing import finite_or_null
from loadloom.operators.rows import SeriesSpec, latest

# The hourly variables requested from the weather service.
WEATHER_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "cloud_cover",
    "soil_moisture_1_to_3cm",
    "relative_humidity_2m",
)
HORIZON_COLUMNS = {
    hours: f"predicted_load_mw_horizon_{hours}h" for hours in range(1, 25)
}

ZONE_SERIES = SeriesSpec(("zone_id",), "time_utc")
CITY_SERIES = SeriesSpec(("city",), "time_utc")
ZONE_ORIGINS = SeriesSpec(("zone_id",), "prediction_time")

SCHEMAS = {
    "load_export_lines": (
        "file_id bigint, zone_id bigint, file_name string, exported_at timestamp, line_no int, "
        "line_text string"
    ),
    "load_readings": (
        "reading_id bigint, zone_id bigint, time_utc timestamp, load_mw double, "
        "received_at timestamp"
    ),
    "city_weather": (
        "city string, time_utc timestamp, "
        + ", ".join(f"{name} float" for name in WEATHER_VARIABLES)
    ),
    "public_holidays": "holiday_date date, holiday_name string",
    "cities": "city_name string, latitude double, longitude double",
    "weather_responses": (
        "response_id bigint, city_name string, fetched_at timestamp, start_epoch bigint, "
        "end_epoch bigint, interval_seconds int, "
        + ", ".join(f"{name} array<float>" for name in WEATHER_VARIABLES)
    ),
    "backtest_forecasts": (
        "forecast_id bigint, model_name string, fold_idx int, zone_id bigint, "
        "prediction_time timestamp, load_mw double, predicted_load_mw double, "
        "predicted_low_mw double, predicted_high_mw double"
    ),
    "horizon_forecasts": (
        "issue_id bigint, zone_id bigint, prediction_time timestamp, issued_at timestamp, "
        + ", ".join(f"{name} double" for name in HORIZON_COLUMNS.values())
    ),
    "baskets": "basket_id bigint, fraud_flag int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, which may be a file or a folder.

    The schema is inferred for tables without a fixed set of columns, such as ``employees``.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each zone and timestamp, with non-finite loads set to null.

    A correction with a null load retracts the value, so it still supersedes earlier readings.
    """
    cleaned_df = readings.withColumn("load_mw", finite_or_null(F.col("load_mw")))
    return latest(cleaned_df, ZONE_SERIES.columns, ["received_at", "reading_id"])


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued multi-horizon forecast for each zone and forecast origin."""
    return latest(forecasts, ZONE_ORIGINS.columns, ["issued_at", "issue_id"])
