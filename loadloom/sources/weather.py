"""Validate and decode raw weather service responses, and store them partitioned by city."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.missing import finite_or_null
from loadloom.functions.names import folder_name
from loadloom.functions.time import utc_date
from loadloom.operators.joins import join_lookup
from loadloom.operators.rows import latest, rebalance, union_all
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import CITY_SERIES, WEATHER_VARIABLES

WEATHER_COLUMNS = (*CITY_SERIES.columns, *WEATHER_VARIABLES)
_EPOCH_LIMIT = 2**32
_CITY_PARTITION_COLUMN = "city_folder"
_TASKS_PER_CORE = 3


def get_decode_error() -> Column:
    """Return the reason a response cannot be decoded, or null if it passes all checks."""
    start = F.col("start_epoch")
    end = F.col("end_epoch")
    interval = F.col("interval_seconds")
    n_steps = F.call_function("div", end - start + interval - 1, interval)
    checks = {
        "bad_bounds": (start >= 0) & (start < end) & (end < _EPOCH_LIMIT),
        "bad_interval": interval > 0,
        "bad_arrays": reduce(
            and_, [F.size(name) == n_steps for name in WEATHER_VARIABLES]
        ),
    }
    return F.coalesce(
        *[F.when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    )


def decode(valid_responses_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode responses into one row per step with ``keep_cols``, ``time_utc`` and finite values."""
    exploded_df = valid_responses_df.select(
        *keep_cols,
        "start_epoch",
        "interval_seconds",
        F.posexplode(F.arrays_zip(*WEATHER_VARIABLES)).alias("_step", "_values"),
    )
    epoch_seconds = F.col("start_epoch") + F.col("_step").cast("long") * F.col(
        "interval_seconds"
    )
    return exploded_df.select(
        *keep_cols,
        F.timestamp_seconds(epoch_seconds).alias("time_utc"),
        *[
            finite_or_null(F.col("_values")[name]).alias(name)
            for name in WEATHER_VARIABLES
        ],
    )


def validate_responses(responses_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add the lowercase ``city`` and a rejection ``reason``, which is null for valid responses."""
    lookup_df = cities_df.select(
        F.lower("city_name").alias("city"), F.lit(True).alias("_is_listed")
    )
    normalized_df = responses_df.withColumn("city", F.lower("city_name"))
    reason = F.coalesce(
        get_decode_error(), F.when(F.col("_is_listed").isNull(), "unlisted_city")
    )
    validated_df = join_lookup(
        normalized_df, lookup_df.distinct(), ["city"], "left"
    ).withColumn("reason", reason)
    return validated_df.drop("_is_listed")


def get_latest_weather(validated_df: DataFrame, *city_cols: str) -> DataFrame:
    """Return all values from the latest valid response for each city and timestamp.

    ``city_cols`` are extra columns to keep and must be functionally dependent on the city.
    """
    version_cols = ["fetched_at", "response_id"]
    decoded_df = decode(
        validated_df.where(F.col("reason").isNull()), "city", *city_cols, *version_cols
    )
    # Put the timestamp first so the sort mostly compares numbers rather than city names.
    return latest(decoded_df, ["time_utc", "city", *city_cols], version_cols).select(
        *WEATHER_COLUMNS, *city_cols
    )


def ingest_weather(
    responses_df: DataFrame, cities_df: DataFrame, output_dir: str
) -> StoredTable:
    """Ingest weather for the listed cities that are not yet in ``{output_dir}/weather``.

    Each run atomically commits one part, partitioned by city, so files from an interrupted run
    never mark a city as ingested. Rejected responses overwrite the table
    ``{output_dir}/quarantine``.
    """
    spark = responses_df.sparkSession
    weather_table = StoredTable(spark, f"{output_dir}/weather")
    validated_df = validate_responses(responses_df, cities_df)
    rejected_df = validated_df.where(F.col("reason").isNotNull()).drop("city")
    StoredTable(spark, f"{output_dir}/quarantine").write(
        rejected_df.dropDuplicates(["response_id"])
    )

    validated_df = validated_df.withColumn(
        _CITY_PARTITION_COLUMN, folder_name(F.col("city"))
    )
    if weather_table.exists():
        ingested_df = weather_table.subfolders(_CITY_PARTITION_COLUMN).withColumn(
            "_is_finished", F.lit(True)
        )
        validated_df = join_lookup(
            validated_df, ingested_df, [_CITY_PARTITION_COLUMN], "left"
        ).where(F.col("_is_finished").isNull())
    latest_df = get_latest_weather(validated_df, _CITY_PARTITION_COLUMN).withColumn(
        "_year", F.year(utc_date(F.col("time_utc")))
    )
    rebalanced_df = rebalance(latest_df, _CITY_PARTITION_COLUMN, "_year").drop("_year")
    weather_table.put_part(
        len(weather_table.parts()) + 1, rebalanced_df, _CITY_PARTITION_COLUMN
    )
    return weather_table


def read_weather(
    weather_table: StoredTable, run_ids: Iterable[str] | None = None
) -> DataFrame:
    """Read the stored weather, coalescing so small per-city files do not create too many tasks."""
    n_tasks = _TASKS_PER_CORE * weather_table.spark.sparkContext.defaultParallelism
    return weather_table.read(run_ids).select(*WEATHER_COLUMNS).coalesce(n_tasks)


def summarize_runs(weather_table: StoredTable) -> DataFrame:
    """Return the ingestion run, row count and time range for each stored city."""
    run_dfs = [
        read_weather(weather_table, [run_id]).withColumn(
            "written_in_run", F.lit(int(run_id))
        )
        for run_id in weather_table.parts()
    ]
    return (
        union_all(run_dfs)
        .groupBy("city", "written_in_run")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("time_utc").alias("first_time"),
            F.max("time_utc").alias("last_time"),
        )
    )
