"""Jobs that forecast the live load feed with naive and linear autoregressive models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.diagnostics.residuals import summarize_residuals
from loadloom.features import load
from loadloom.features.settings import STUDY
from loadloom.functions.time import utc_hour
from loadloom.models import autoregression
from loadloom.operators.folds import assign_folds
from loadloom.operators.quantiles import value_counts
from loadloom.plans.series import hourly_feed_table
from loadloom.sources.store import StoredTable
from loadloom.storage import generate_folder_path

TESTED_ORIGINS_PER_ZONE = 24
MIN_LAG_CHOICES = (0, 3, 6)
WINDOW_CHOICES = (24, 168)


def naive_backtest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals of the day-ahead persistence forecast by fold and hour of day."""
    series = load.with_targets(_read_filled_series(spark, data_dir), [STUDY.horizon])
    origins = load.filter_origins(load.mark_origins(series, STUDY.horizon)).dropna()
    test_df = assign_folds(
        origins, "prediction_time", STUDY.backtest_folds(), roles=["test"]
    )
    residuals = test_df.select(
        "fold_idx",
        utc_hour(F.col("prediction_time")).alias("hour_of_day"),
        (F.col("load_mw") - F.col(STUDY.target)).alias("residual"),
    )
    group_cols = ["fold_idx", "hour_of_day"]
    return summarize_residuals(
        value_counts(residuals, group_cols, "residual"), group_cols
    )


def ridge_backtest_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest a ridge model on lag features over five folds and save weights to ``output``."""
    weights_table = StoredTable(
        spark, output or generate_folder_path(spark, "fold-weights")
    )
    series = _read_filled_series(spark, data_dir)
    folds = STUDY.backtest_folds()
    return autoregression.backtest_pooled(
        series, STUDY.horizon, folds, weights_table
    ).drop("mse")


def zone_ridge_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast from the latest origins with one model per zone and save weights to ``output``."""
    weights_table = StoredTable(
        spark, output or generate_folder_path(spark, "zone-weights")
    )
    series = _read_filled_series(spark, data_dir)
    return autoregression.forecast_per_zone(
        series, STUDY.horizon, TESTED_ORIGINS_PER_ZONE, weights_table
    )


def direct_multi_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 24 hours from every holdout origin, with one model per horizon."""
    return autoregression.forecast_directly(
        _read_filled_series(spark, data_dir), STUDY.horizon, STUDY.holdout()
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the 24 hours after each zone's latest load, one hour at a time."""
    return autoregression.forecast_recursively(
        _read_filled_series(spark, data_dir), STUDY.horizon
    )


def lag_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test scores across minimum lags (to allow for late data) and rolling window sizes."""
    return autoregression.compare_lag_window_settings(
        _read_filled_series(spark, data_dir),
        STUDY.horizon,
        STUDY.holdout(),
        MIN_LAG_CHOICES,
        WINDOW_CHOICES,
    )


def _read_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.interpolate_hourly_load(hourly_feed_table(spark, data_dir))
