"""A forecaster bundled with its feature pipeline so that it can score raw input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.features.load import LOAD_FEATURES
from loadloom.features.settings import StudySettings
from loadloom.features.table import FeatureTable
from loadloom.functions.time import HOUR
from loadloom.models.backtest import Candidate, RegressorModel, fit_regressor
from loadloom.models.data import SharedFeatures, TrainingData
from loadloom.models.inputs import require_inputs
from loadloom.operators.folds import Period
from loadloom.sources.load_exports import LINE_VERSION, hourly_load
from loadloom.sources.tables import ZONE_ORIGINS
from loadloom.sources.weather import WEATHER_COLUMNS

FORECAST_INPUTS = {
    "load_export_lines": ("zone_id", "file_name", "line_text", *LINE_VERSION),
    "city_weather": WEATHER_COLUMNS,
    "public_holidays": ("holiday_date",),
}


def build_feature_table(
    tables: Mapping[str, DataFrame], settings: StudySettings
) -> FeatureTable:
    """Build the feature table from the raw tables listed in ``FORECAST_INPUTS``."""
    require_inputs(tables, FORECAST_INPUTS)
    load = hourly_load(tables["load_export_lines"], settings.grid)
    return FeatureTable.build(
        load, tables["city_weather"], tables["public_holidays"], settings
    )


def build_training_data(table: FeatureTable) -> TrainingData:
    """Build training and evaluation data from the feature rows with a positive target."""
    target_col = table.settings.target
    horizons = table.settings.covariate_horizons
    valid = table.where(F.col(target_col) > 0)
    weather_cols = frozenset(
        name for name in table.features if name.startswith("weather_")
    )
    if shared := SharedFeatures.if_small(table.covariates, ZONE_ORIGINS.time, horizons):
        return TrainingData(
            valid.origins, ZONE_ORIGINS, LOAD_FEATURES, target_col, shared, weather_cols
        )
    return TrainingData(
        valid.wide(), ZONE_ORIGINS, valid.features, target_col, coarse=weather_cols
    )


@dataclass(frozen=True)
class Forecaster:
    """Feature settings and a fitted model. Save it with ``stages.save_fitted``."""

    settings: StudySettings
    candidate: Candidate
    model: RegressorModel

    @classmethod
    def fit(
        cls, table: FeatureTable, candidate: Candidate, period: Period
    ) -> Forecaster:
        """Fit on the origins in ``period``, and keep the settings that the table was built with."""
        model = fit_regressor(build_training_data(table), candidate, period)
        return cls(table.settings, candidate, model)

    @property
    def inputs(self) -> dict[str, tuple[str, ...]]:
        """The tables and columns required by ``predict``."""
        return dict(FORECAST_INPUTS)

    @property
    def parameters(self) -> dict[str, Any]:
        """The model type, hyperparameters and feature settings."""
        return {
            "model": type(self.candidate).__name__,
            **asdict(self.candidate),
            **asdict(self.settings),
        }

    def live_until(self, last_origin: datetime) -> Forecaster:
        """Return a copy that scores origins up to ``last_origin``, including unlabeled ones."""
        max_horizon = (
            max(self.settings.horizon, *self.settings.covariate_horizons) * HOUR
        )
        grid = replace(self.settings.grid, end=last_origin + max_horizon)
        return replace(
            self, settings=replace(self.settings, grid=grid, open_ended=True)
        )

    def predict(self, tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
        """Build the features from the raw tables and forecast every origin in ``period``."""
        return self.predict_features(build_feature_table(tables, self.settings), period)

    def predict_features(self, table: FeatureTable, period: Period) -> DataFrame:
        """Forecast the origins in ``period``; ``load_mw`` holds the actual value if available."""
        scored = self.model.transform(
            table.where(period.condition(ZONE_ORIGINS.time)).wide()
        )
        return scored.select(
            *ZONE_ORIGINS.columns,
            F.col(self.settings.target).alias("load_mw"),
            F.col("prediction").alias("predicted_load_mw"),
        )
