"""Jobs that ingest raw exports, feeds and weather responses into stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.features.settings import STUDY
from loadloom.functions.time import utc
from loadloom.sources import load_exports, weather
from loadloom.sources.city_files import land_city_files, read_city_files
from loadloom.sources.tables import read_table
from loadloom.storage import generate_folder_path, create_scratch_folder

FIRST_RUN_CUTOFF = utc(2025, 6, 8)


def weather_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode responses for the listed cities, write them by city, and return the stored table."""
    responses = read_table(spark, data_dir, "weather_responses")
    cities = read_table(spark, data_dir, "cities")
    table = weather.ingest_weather(
        responses, cities, output or generate_folder_path(spark, "weather")
    )
    return weather.read_weather(table)


def weather_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Ingest responses fetched before ``cutoff``, resume, and report which run wrote each city."""
    output = output or generate_folder_path(spark, "weather")
    responses = read_table(spark, data_dir, "weather_responses")
    cities = read_table(spark, data_dir, "cities")
    weather.ingest_weather(
        responses.where(F.col("fetched_at") < cutoff), cities, output
    )
    return weather.summarize_runs(weather.ingest_weather(responses, cities, output))


def city_weather_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one weather file per city with nanosecond timestamps, then read and deduplicate."""
    landing_dir = create_scratch_folder(spark, "city-files")
    land_city_files(read_table(spark, data_dir, "city_weather"), landing_dir)
    return read_city_files(spark, landing_dir).distinct()


def load_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export lines as CSV files and ingest them into the hourly load table."""
    landing_dir = generate_folder_path(spark, "exports")
    load_exports.land_lines(
        read_table(spark, data_dir, "load_export_lines"), landing_dir
    )
    lines = load_exports.read_landed(spark, landing_dir)
    return load_exports.ingest_exports(
        lines, STUDY.grid, output or generate_folder_path(spark, "load")
    )


def load_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's lines by status, such as kept, superseded, malformed or ignored."""
    return load_exports.audit_lines(
        read_table(spark, data_dir, "load_export_lines"), STUDY.grid
    )


def load_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the live feed into the history table, initializing it from the exports if missing."""
    history = load_exports.open_history(
        spark, output or generate_folder_path(spark, "history")
    )
    if not history.stored.exists():
        lines = read_table(spark, data_dir, "load_export_lines")
        history.upsert(load_exports.build_history_from_exports(lines, STUDY.grid))
    readings = read_table(spark, data_dir, "load_readings")
    return load_exports.merge_feed(history, readings, STUDY.grid).drop("reading_id")
