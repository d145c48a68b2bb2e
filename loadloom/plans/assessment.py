"""Jobs that evaluate forecasts produced by external models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.diagnostics import (
    horizons,
    intervals,
    lorenz,
    metrics,
    reliability,
    report,
    residuals,
)
from loadloom.diagnostics.columns import LOAD
from loadloom.functions.time import WEEK
from loadloom.operators.grids import expand_spans, origin_spans
from loadloom.sources.tables import (
    ZONE_ORIGINS,
    current_forecasts,
    current_readings,
    read_table,
)
from loadloom.storage import generate_folder_path

MODEL = ("model_name",)
MODEL_AND_FOLD = ("model_name", "fold_idx")
POOLED_CURVE_POINTS = 1000
FORECAST_BY_PERCENT = {5: LOAD.low, 50: LOAD.predicted, 95: LOAD.high}


def backtest_diagnostics_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all diagnostic tables and return summary metrics per model and fold."""
    return report.write_report(
        _read_forecasts(spark, data_dir),
        MODEL,
        output or generate_folder_path(spark, "report"),
    )


def backtest_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the last week of observed and predicted load per model and fold for plotting."""
    last_week_df = report.last_week(
        _read_scorable_forecasts(spark, data_dir), MODEL_AND_FOLD
    )
    id_cols = ["forecast_id", *MODEL_AND_FOLD, "zone_id", LOAD.time]
    return last_week_df.unpivot(
        id_cols, [LOAD.observed, LOAD.predicted], "line_kind", "line_mw"
    )


def zone_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and zone to show where forecasts perform poorly."""
    return metrics.error_metrics(
        _read_scorable_forecasts(spark, data_dir), [*MODEL, "zone_id"]
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean R-squared across folds."""
    return metrics.leaderboard(_read_scorable_forecasts(spark, data_dir), "model_name")


def deviance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Poisson and gamma deviance and the fraction explained per model and fold."""
    return metrics.deviances(_read_scorable_forecasts(spark, data_dir), MODEL_AND_FOLD)


def cumulative_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's forecasts and compute the cumulative share of rows and observed load."""
    shares_df = lorenz.cumulative_shares(
        _read_scorable_forecasts(spark, data_dir), MODEL, LOAD.predicted
    )
    return shares_df.select(
        "forecast_id", *MODEL, "rank_no", "cum_population", "cum_observed"
    )


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact Gini index and its Lorenz curve at 1,000 evenly spaced points."""
    forecasts_df = _read_scorable_forecasts(spark, data_dir)
    return lorenz.lorenz_curves(
        forecasts_df, MODEL, LOAD.predicted, POOLED_CURVE_POINTS
    )


def lorenz_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model and oracle (perfect ranking) Lorenz curves per model and fold."""
    return lorenz.model_and_oracle_curves(
        _read_scorable_forecasts(spark, data_dir), MODEL, report.CURVE_POINTS
    )


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gini index per model and fold to within 0.0015, without sorting forecasts."""
    forecasts_df = _read_scorable_forecasts(spark, data_dir).where(
        F.col(LOAD.observed) >= 0
    )
    return lorenz.estimate_gini(forecasts_df, MODEL_AND_FOLD)


def reliability_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean observed and mean predicted load per model, fold and forecast quantile bin."""
    return reliability.reliability_bins(
        _read_scorable_forecasts(spark, data_dir), MODEL_AND_FOLD, "mean"
    )


def reliability_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median observed and mean predicted load per model, fold and forecast quantile bin."""
    bins_df = reliability.reliability_bins(
        _read_scorable_forecasts(spark, data_dir), MODEL_AND_FOLD, "quantile"
    )
    return bins_df.drop("fold_label")


def approx_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine reliability bins per model, using approximate quantiles to avoid a sort."""
    bins_df = reliability.sketched_reliability_bins(
        _read_scorable_forecasts(spark, data_dir), MODEL
    )
    return bins_df.withColumnRenamed("n_group_rows", "n_model_rows")


def residuals_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with its residual, fold label and the model's prediction range."""
    residuals_df = residuals.residuals_in_context(
        _read_scorable_forecasts(spark, data_dir), MODEL
    )
    context_cols = ["fold_label", "min_predicted", "max_predicted"]
    return residuals_df.select(
        "forecast_id", *MODEL, LOAD.predicted, "residual", *context_cols
    )


def binned_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residuals per model and fold by hour of day and by month to show seasonal bias."""
    return residuals.residuals_by_period(
        _read_scorable_forecasts(spark, data_dir), MODEL_AND_FOLD
    )


def interval_coverage_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction interval coverage and mean width per model and fold."""
    grouped = _read_forecasts(spark, data_dir).groupBy(*MODEL_AND_FOLD)
    return grouped.agg(
        F.count("*").alias("n_rows"), intervals.coverage(), intervals.mean_width()
    )


def binned_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interval coverage and width per load bin, with bins shared across a model's folds."""
    return intervals.coverage_by_level(_read_forecasts(spark, data_dir), MODEL)


def pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pinball loss for the low (5%), central (50%) and high (95%) quantile forecasts."""
    forecasts_df = _read_forecasts(spark, data_dir)
    return intervals.pinball_losses(
        forecasts_df, MODEL_AND_FOLD, LOAD.observed, FORECAST_BY_PERCENT
    )


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's intervals on its previous fold, targeting 90% coverage."""
    return intervals.conformalize(_read_forecasts(spark, data_dir), MODEL).select(
        "forecast_id",
        *MODEL_AND_FOLD,
        "margin",
        F.col(LOAD.low).alias("low_mw"),
        F.col(LOAD.high).alias("high_mw"),
        "is_covered",
    )


def horizon_forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's latest 24-hour forecast with actuals for the prior week and horizon."""
    forecasts_df = read_table(spark, data_dir, "horizon_forecasts")
    return horizons.forecast_view(
        forecasts_df, read_table(spark, data_dir, "load_readings")
    )


def chosen_origin_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review weekly origins starting at each zone's first; flag missing or duplicate forecasts."""
    forecasts_df = read_table(spark, data_dir, "horizon_forecasts")
    spans_df = origin_spans(
        forecasts_df, ZONE_ORIGINS, warmup=timedelta(0), horizon=timedelta(0)
    )
    weekly_origins_df = expand_spans(spans_df, WEEK, ZONE_ORIGINS.time)
    return horizons.review_origins(
        forecasts_df, read_table(spark, data_dir, "load_readings"), weekly_origins_df
    )


def horizon_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per forecast horizon; horizon 0 aggregates all horizons."""
    forecasts_df = current_forecasts(read_table(spark, data_dir, "horizon_forecasts"))
    readings_df = current_readings(read_table(spark, data_dir, "load_readings"))
    return horizons.errors_by_horizon(horizons.matched_pairs(forecasts_df, readings_df))


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backtest_forecasts")


def _read_scorable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_forecasts(spark, data_dir).where(LOAD.is_scorable())
