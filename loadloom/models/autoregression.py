"""Linear autoregressive load forecasts, pooled across zones or fitted per zone.

Every function takes the gap-filled hourly series from ``features.load.interpolate_hourly_load``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.diagnostics.metrics import error_metrics, r2
from loadloom.features.load import (
    LOAD_LAGS,
    LOOKBACK_HOURS,
    with_load_lags,
    with_targets,
)
from loadloom.features.settings import target_name
from loadloom.functions.arrays import assemble_vector
from loadloom.functions.time import HOUR, shift_timestamp
from loadloom.models.ridge import dot, fit_ridge_per_group, linear_forecast
from loadloom.operators.columns import stack
from loadloom.operators.folds import Fold, assign_folds
from loadloom.operators.joins import join_tables
from loadloom.operators.rows import records_to_df, tail
from loadloom.operators.windows import RollingStatistic, with_lags, with_rolling
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import ZONE_ORIGINS, ZONE_SERIES
from loadloom.storage import materialize

INPUT_COLUMNS = ("load_mw", *LOAD_LAGS)
ALPHA = 0.01
MIN_ZONE_ROWS = 48


def _materialize_complete_origins(
    series: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Materialize origins with no null features or targets, for reuse in training and scoring."""
    origins = with_targets(with_load_lags(series), horizons).dropna()
    return materialize(
        origins.withColumnRenamed("time_utc", "prediction_time"), "origins"
    )


def _with_forecast(joined: DataFrame, target_col: str) -> DataFrame:
    forecast = joined.withColumn("predicted_load_mw", linear_forecast(INPUT_COLUMNS))
    return forecast.withColumn("load_mw", F.col(target_col))


def backtest_pooled(
    series: DataFrame, horizon: int, folds: Sequence[Fold], weights_table: StoredTable
) -> DataFrame:
    """Fit and save one pooled model per fold, and return its training and test error metrics."""
    target_col = target_name(horizon)
    origins = _materialize_complete_origins(series, [horizon]).where(
        F.col(target_col) > 0
    )
    with_folds = assign_folds(origins, "prediction_time", folds)
    train = with_folds.where(F.col("fold_role") == "train")
    models = weights_table.write(
        fit_ridge_per_group(train, ["fold_idx"], INPUT_COLUMNS, [target_col], ALPHA)
    )
    # Broadcast the models: there is only one row per fold.
    forecasts = _with_forecast(
        with_folds.join(F.broadcast(models), "fold_idx"), target_col
    )
    return error_metrics(forecasts, ["fold_idx", "fold_role"])


def forecast_per_zone(
    series: DataFrame, horizon: int, test_size: int, weights_table: StoredTable
) -> DataFrame:
    """Fit and save a model per zone, holding out and forecasting its last ``test_size`` origins."""
    target_col = target_name(horizon)
    origin = F.col("prediction_time")
    last_observed = F.max(F.when(F.col("load_mw").isNotNull(), F.col("time_utc")))
    last_origin = shift_timestamp(
        last_observed.over(Window.partitionBy("zone_id")), HOUR, -horizon
    )
    test_start = shift_timestamp(last_origin, HOUR, 1 - test_size)
    origins = _materialize_complete_origins(
        series.withColumn("_first_tested", test_start), [horizon]
    )
    train = origins.where(
        origin < shift_timestamp(F.col("_first_tested"), HOUR, -horizon)
    )
    models = fit_ridge_per_group(train, ["zone_id"], INPUT_COLUMNS, [target_col], ALPHA)
    models = weights_table.write(models.where(F.col("n_train") >= MIN_ZONE_ROWS))
    test = origins.where(origin >= F.col("_first_tested")).join(models, "zone_id")
    return _with_forecast(test, target_col).select(
        *ZONE_ORIGINS.columns, "load_mw", "predicted_load_mw"
    )


def forecast_directly(series: DataFrame, n_horizons: int, fold: Fold) -> DataFrame:
    """Fit one pooled model per horizon from shared aggregates, and forecast the test origins."""
    horizons = range(1, n_horizons + 1)
    target_cols = [target_name(horizon) for horizon in horizons]
    origins = _materialize_complete_origins(series, horizons)
    train, test = (
        origins.where(period.condition("prediction_time"))
        for period in fold.roles.values()
    )
    models = fit_ridge_per_group(train, [], INPUT_COLUMNS, target_cols, ALPHA)
    exploded_targets = F.posexplode(assemble_vector(target_cols)).alias(
        "label_idx", "_target"
    )
    test_long = test.select(*ZONE_ORIGINS.columns, *INPUT_COLUMNS, exploded_targets)
    # Broadcast the models: there is only one row per horizon.
    forecasts = _with_forecast(
        test_long.join(F.broadcast(models), "label_idx"), "_target"
    )
    horizon_hours = (F.col("label_idx") + 1).alias("horizon_hours")
    return forecasts.select(
        *ZONE_ORIGINS.columns, horizon_hours, "load_mw", "predicted_load_mw"
    )


def forecast_recursively(series: DataFrame, n_horizons: int) -> DataFrame:
    """Fit a one-hour-ahead model per zone and forecast recursively from the last observation."""
    lagged = materialize(
        with_load_lags(series).where(F.col("load_mw").isNotNull()), "lagged"
    )
    models = fit_ridge_per_group(
        lagged.dropna(), ["zone_id"], list(LOAD_LAGS), ["load_mw"], ALPHA
    )
    ordered_loads = F.sort_array(F.collect_list(F.struct("time_utc", "load_mw")))[
        "load_mw"
    ]
    last_week = tail(lagged, ZONE_SERIES, LOOKBACK_HOURS).groupBy("zone_id")
    last_week = last_week.agg(
        F.max("time_utc").alias("prediction_time"), ordered_loads.alias("_loads")
    )

    def append_forecast(loads: Column, _: Column) -> Column:
        features = F.array(*[F.element_at(loads, -lag) for lag in LOAD_LAGS.values()])
        return F.array_append(
            loads, F.col("intercept") + dot(F.col("weights"), features)
        )

    extended = F.aggregate(
        F.sequence(F.lit(1), F.lit(n_horizons)), F.col("_loads"), append_forecast
    )
    zones = last_week.join(models.where(F.col("n_train") >= MIN_ZONE_ROWS), "zone_id")
    forecasts = zones.select(
        *ZONE_ORIGINS.columns, F.posexplode(F.slice(extended, -n_horizons, n_horizons))
    )
    return forecasts.selectExpr(
        "zone_id",
        "pos + 1 AS horizon_hours",
        "prediction_time",
        "col AS predicted_load_mw",
    )


def compare_lag_window_settings(
    series: DataFrame,
    horizon: int,
    fold: Fold,
    min_lags: Sequence[int],
    window_sizes: Sequence[int],
) -> DataFrame:
    """Return a pooled model's test R² for each combination of minimum lag and window size.

    The features are the load at the minimum lag, the rolling median ending at that lag, and the
    load a week before the origin. Only origins that are complete for every candidate are used.
    """
    param_cols = ["min_lag_hours", "window_hours"]
    feature_cols = ["recent", "week_before", "level"]
    param_grid = list(product(min_lags, window_sizes))
    lags = {f"_lag_{lag}": lag for lag in min_lags}
    lags |= {"week_before": LOOKBACK_HOURS, "target": -horizon}
    medians = {
        f"_median_{lag}_{size}": RollingStatistic.median(f"_lag_{lag}", size)
        for lag, size in param_grid
    }
    features = with_rolling(
        with_lags(series, ZONE_SERIES, "load_mw", lags), ZONE_SERIES, medians
    )
    origins = materialize(
        assign_folds(features.dropna(), "time_utc", [fold]), "origins"
    )

    variants = {
        idx: {"recent": F.col(f"_lag_{lag}"), "level": F.col(f"_median_{lag}_{size}")}
        for idx, (lag, size) in enumerate(param_grid)
    }
    stacked = stack(
        origins, ["fold_role", "week_before", "target"], "candidate", variants
    )
    train = stacked.where("fold_role = 'train'")
    test = stacked.where("fold_role = 'test'")
    models = materialize(
        fit_ridge_per_group(train, ["candidate"], feature_cols, ["target"], ALPHA),
        "weights",
    )
    # Broadcast the models: there is only one row per candidate.
    forecasts = test.join(F.broadcast(models), "candidate", "left")
    scores = forecasts.withColumn("forecast", linear_forecast(feature_cols)).groupBy(
        "candidate"
    )
    scores = scores.agg(
        F.count("*").alias("n_test"), r2("target", "forecast").alias("test_r2")
    )
    records = [
        {"candidate": idx, **dict(zip(param_cols, params))}
        for idx, params in enumerate(param_grid)
    ]
    candidates = records_to_df(series.sparkSession, records)
    results = join_tables([candidates, models, scores], ["candidate"], "left")
    return results.select(*param_cols, "n_train", "n_test", "test_r2").fillna(
        0, ["n_train", "n_test"]
    )
