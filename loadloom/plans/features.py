"""Jobs that build and inspect features, targets and folds for load forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.encoders.selection import regression_scores, report_scores, variance_of
from loadloom.features import load
from loadloom.features.settings import STUDY
from loadloom.features.table import (
    FeatureTable,
    build_calendar_features,
    build_weather_features,
)
from loadloom.functions.calendar import encode_cyclical_parts, date_parts
from loadloom.functions.time import HOUR, SECOND, WEEK, step_number, to_local_time
from loadloom.models.forecaster import FORECAST_INPUTS, build_feature_table
from loadloom.operators.columns import alias_columns
from loadloom.operators.folds import (
    Fold,
    assign_folds,
    summarize_folds,
    make_yearly_folds,
)
from loadloom.operators.grids import densify, expand_spans, origin_spans
from loadloom.operators.joins import future_column_name, join_future
from loadloom.operators.rows import head, records_to_df, tail
from loadloom.plans.series import hourly_feed_table
from loadloom.sources import weather
from loadloom.sources.holidays import with_holiday_flag
from loadloom.sources.tables import (
    CITY_SERIES,
    WEATHER_VARIABLES,
    ZONE_ORIGINS,
    ZONE_SERIES,
    read_table,
)
from loadloom.storage import materialize, generate_folder_path

PREVIEW_ORIGINS = 1000
RECENT_HOURS = 100
TEST_YEARS = range(2022, 2026)
N_SELECTED_FEATURES = 20


def read_forecast_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw inputs of the feature table, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in FORECAST_INPUTS}


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's hourly grid with date parts and a holiday flag."""
    return build_calendar_features(
        read_table(spark, data_dir, "public_holidays"), STUDY
    )


def local_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DST-aware local date parts and a holiday flag for each reading timestamp."""
    local_time = F.col("local_time")
    times_df = _read_distinct_reading_times(spark, data_dir)
    times_df = times_df.withColumn(
        "local_time", to_local_time(F.col("time_utc"), STUDY.holiday_zone)
    )
    calendar_df = times_df.withColumns(date_parts(local_time, "cal_"))
    holidays_df = read_table(spark, data_dir, "public_holidays")
    return with_holiday_flag(
        calendar_df, local_time.cast("date"), holidays_df, "cal_is_holiday"
    )


def circular_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each reading timestamp's month, day, hour and weekday as cyclical sin/cos features."""
    times_df = _read_distinct_reading_times(spark, data_dir).withColumn(
        "clock", to_local_time(F.col("time_utc"))
    )
    return times_df.select(
        *ZONE_SERIES.columns,
        F.year("clock").alias("cal_year"),
        step_number(F.col("time_utc"), SECOND).alias("total_seconds"),
        *alias_columns(encode_cyclical_parts(F.col("clock"))),
    )


def wide_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot weather by city, keeping only hours with data for all model cities."""
    weather_df = read_table(spark, data_dir, "city_weather")
    return build_weather_features(weather_df, STUDY, complete_only=True)


def future_weather_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather exactly 1 and 24 hours ahead for each ingested city and timestamp."""
    responses_df = read_table(spark, data_dir, "weather_responses")
    weather_df = weather.get_latest_weather(
        weather.validate_responses(responses_df, read_table(spark, data_dir, "cities"))
    )
    horizons = STUDY.covariate_horizons
    future_df = join_future(
        weather_df.select(*CITY_SERIES.columns), weather_df, CITY_SERIES, horizons
    )
    future_cols = [
        future_column_name(name, hours)
        for name in WEATHER_VARIABLES
        for hours in horizons
    ]
    return future_df.select(*CITY_SERIES.columns, *future_cols)


def multi_horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load at each forecast origin with targets for horizons of 1 to 24 hours."""
    hourly_df = load.interpolate_hourly_load(hourly_feed_table(spark, data_dir))
    hourly_df = load.with_targets(hourly_df, range(1, STUDY.horizon + 1))
    return load.filter_origins(load.mark_origins(hourly_df, STUDY.horizon))


def point_in_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features as of each origin to prevent leakage from late-arriving readings."""
    readings_df = read_table(spark, data_dir, "load_readings")
    return load.compute_point_in_time_lags(readings_df, STUDY.grid, STUDY.horizon)


def origin_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's first 1,000 origins with raw load and target as a reproducible preview."""
    hourly_df = densify(hourly_feed_table(spark, data_dir), ZONE_SERIES, HOUR)
    hourly_df = load.mark_origins(
        load.with_targets(hourly_df, [STUDY.horizon]), STUDY.horizon
    )
    preview_df = head(
        load.filter_origins(hourly_df), ZONE_ORIGINS, PREVIEW_ORIGINS, "origin_no"
    )
    return preview_df.select(
        *ZONE_ORIGINS.columns, "origin_no", "load_mw", STUDY.target
    )


def hourly_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics over each zone's interpolated hourly load."""
    return load.with_load_features(
        load.interpolate_hourly_load(hourly_feed_table(spark, data_dir))
    )


def recent_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the load features of each zone's last 100 hours for plotting."""
    hourly_df = load.interpolate_hourly_load(hourly_feed_table(spark, data_dir))
    with_lookback_df = tail(hourly_df, ZONE_SERIES, RECENT_HOURS + load.LOOKBACK_HOURS)
    recent_df = tail(
        load.with_load_features(with_lookback_df), ZONE_SERIES, RECENT_HOURS
    )
    return recent_df.unpivot(
        ZONE_SERIES.columns, load.LOAD_FEATURES, "feature_name", "feature_value"
    )


def store_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> FeatureTable:
    """Build the feature table from the raw tables and write it to storage."""
    table = build_feature_table(read_forecast_inputs(spark, data_dir), STUDY)
    return table.write(output or generate_folder_path(spark, "features"))


def feature_table_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the training table: 144 features and the target per zone and origin."""
    return store_features(spark, data_dir, output).wide()


def feature_group_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features remaining after each feature group is dropped, with non-null counts."""
    table = build_feature_table(read_forecast_inputs(spark, data_dir), STUDY)
    table = replace(table, origins=materialize(table.origins, "origins"))
    non_null_df = table.weighted_cells().where(F.col("col").isNotNull())
    counts_df = non_null_df.groupBy("pos").agg(F.sum("weight").alias("n_known"))
    retained_features = [
        {"dropped_cols": group, "feature_name": name, "pos": position}
        for group, retained_names in table.kept_features().items()
        for position, name in enumerate(table.features)
        if name in retained_names
    ]
    return (
        records_to_df(spark, retained_features)
        .join(counts_df, "pos", "left")
        .fillna({"n_known": 0})
        .drop("pos")
    )


def select_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature by variance and an F-test against the target, and flag the top 20."""
    table = store_features(spark, data_dir).where(F.col(STUDY.target) > 0)
    scores = regression_scores(
        table.weighted_cells(), variance_of(table.origins, STUDY.target)
    )
    return report_scores(scores, table.features, N_SELECTED_FEATURES)


def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly origins that have a week of history and a day of future data."""
    return expand_spans(_read_origin_spans(spark, data_dir), HOUR, "prediction_time")


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range of origins per zone, backtest fold and train/test role."""
    return summarize_folds(
        _read_origin_spans(spark, data_dir), HOUR, STUDY.backtest_folds()
    )


def yearly_fold_assignment(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] | None = None
) -> DataFrame:
    """Assign origins to ``folds``, defaulting to one expanding-window fold per test year."""
    origins_df = prediction_grid(spark, data_dir)
    assigned_df = assign_folds(
        origins_df, "prediction_time", folds or make_yearly_folds(TEST_YEARS, WEEK)
    )
    return assigned_df.select(
        F.col("fold_idx").alias("test_year"), *ZONE_ORIGINS.columns, "fold_role"
    )


def _read_distinct_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "load_readings")
        .select(*ZONE_SERIES.columns)
        .distinct()
    )


def _read_origin_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = read_table(spark, data_dir, "load_readings")
    on_grid_df = readings_df.where(STUDY.grid.contains(F.col("time_utc")))
    return origin_spans(on_grid_df, ZONE_SERIES, WEEK, STUDY.horizon * HOUR)
