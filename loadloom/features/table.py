"""The feature table: one row per zone and origin, with load, weather and calendar features."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.features import load
from loadloom.features.settings import StudySettings, target_name
from loadloom.functions.arrays import assemble_vector
from loadloom.functions.calendar import date_parts
from loadloom.functions.missing import finite_or_null
from loadloom.functions.names import quoted
from loadloom.functions.time import to_local_time
from loadloom.operators.columns import Selector, alias_columns, glob, by_name
from loadloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    future_column_name,
    future_column_names,
    join_future,
    join_tables,
    pivot_wide,
)
from loadloom.operators.rows import SeriesSpec, rebalance, union_all
from loadloom.session import run_in_parallel
from loadloom.sources.holidays import with_holiday_flag
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import CITY_SERIES, WEATHER_VARIABLES, ZONE_ORIGINS
from loadloom.stages import load_fitted, save_fitted

_TIME = ZONE_ORIGINS.time
_BYTES_PER_FIELD = 8


def build_calendar_features(holidays: DataFrame, settings: StudySettings) -> DataFrame:
    """Return UTC date parts and a local holiday flag for each grid hour."""
    time = F.col("time_utc")
    hours = settings.grid.to_frame(holidays.sparkSession, "time_utc")
    calendar_df = hours.withColumns(date_parts(to_local_time(time), "cal_"))
    local_date = to_local_time(time, settings.holiday_zone).cast("date")
    return with_holiday_flag(calendar_df, local_date, holidays, "cal_is_holiday")


def build_weather_features(
    weather: DataFrame, settings: StudySettings, complete_only: bool = False
) -> DataFrame:
    """Pivot weather for the grid's hours into ``weather_{variable}_{city}`` columns."""
    on_grid = weather.where(settings.grid.contains(F.col("time_utc")))
    finite_cols = {name: finite_or_null(F.col(name)) for name in WEATHER_VARIABLES}
    panel = on_grid.select(*CITY_SERIES.columns, *alias_columns(finite_cols))
    return pivot_wide(
        panel, "city", settings.cities, "time_utc", "weather_", complete_only
    )


@dataclass(frozen=True)
class FeatureTable:
    """Features and targets for each zone and forecast origin, stored as two tables.

    Weather and calendar features (134 of the 144) are shared by all zones, so they are stored once
    per hour in ``covariates``. This makes ``origins``, which grows with the number of zones, ten
    times smaller to store and scan. ``wide`` joins the two tables.
    """

    origins: DataFrame
    covariates: DataFrame
    settings: StudySettings

    @classmethod
    def build(
        cls,
        hourly: DataFrame,
        weather: DataFrame,
        holidays: DataFrame,
        settings: StudySettings,
    ) -> FeatureTable:
        """Build the table from hourly load, treating weather and calendar as known in advance.

        A missing hour for a city produces nulls instead of dropping that origin for every zone.
        """
        series = load.with_targets(
            load.interpolate_hourly_load(hourly), settings.horizons
        )
        series = load.mark_origins(
            series, 0 if settings.open_ended else settings.horizon
        )
        origins = load.filter_origins(load.with_load_features(series))
        targets = map(target_name, settings.horizons)
        origins = origins.select(*ZONE_ORIGINS.columns, *load.LOAD_FEATURES, *targets)

        tables = [
            build_weather_features(weather, settings),
            build_calendar_features(holidays, settings),
        ]
        covariates = join_tables(tables, ["time_utc"], "full").withColumnRenamed(
            "time_utc", _TIME
        )
        return cls(origins, covariates, settings)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FeatureTable:
        """Read a feature table saved by ``write``."""
        settings = load_fitted(spark, f"{folder}/settings")
        tables = [
            StoredTable(spark, f"{folder}/{name}") for name in ("origins", "covariates")
        ]
        return cls(*[table.read() for table in tables], settings)

    def write(self, folder: str) -> FeatureTable:
        """Write the table and read it back.

        Origins are sorted by time, so reading a fold skips row groups from other periods and each
        batch covers few distinct hours.
        """
        spark = self.origins.sparkSession
        sorted_origins = rebalance(self.origins, _TIME).sortWithinPartitions(_TIME)
        tables = {
            f"{folder}/origins": sorted_origins,
            f"{folder}/covariates": self.covariates,
        }
        run_in_parallel(
            spark, lambda path: StoredTable(spark, path).write(tables[path]), tables
        )
        save_fitted(spark, f"{folder}/settings", self.settings)
        return self.read(spark, folder)

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the feature columns available to a model."""
        covariates = future_column_names(
            self._covariate_names, self.settings.covariate_horizons
        )
        return (*load.LOAD_FEATURES, *covariates)

    @property
    def _covariate_names(self) -> list[str]:
        return [name for name in self.covariates.columns if name != _TIME]

    def where(self, condition: Column | str) -> FeatureTable:
        """Filter origins by a condition on their keys, load features or target."""
        return replace(self, origins=self.origins.where(condition))

    def wide(self) -> DataFrame:
        """Return one row per zone and origin with all features followed by the target.

        The grid gives an upper bound on the size of the covariates. If it is within the broadcast
        threshold, they are broadcast to avoid shuffling the wide rows.
        """
        covariates = self.covariates
        horizons = self.settings.covariate_horizons
        n_cells = self.settings.grid.size * len(covariates.columns)
        if n_cells * _BYTES_PER_FIELD <= MAX_BROADCAST_BYTES:
            covariates = F.broadcast(covariates)
        joined = join_future(self.origins, covariates, SeriesSpec((), _TIME), horizons)
        output_cols = [*ZONE_ORIGINS.columns, *self.features, self.settings.target]
        return joined.selectExpr(*map(quoted, output_cols))

    def weighted_cells(self) -> DataFrame:
        """Explode all features into ``(pos, col)`` rows with a ``weight`` and mean ``label``.

        Each covariate appears once per hour, weighted by the number of origins that use it.
        """
        label = F.col(self.settings.target)
        load_cells = F.posexplode(assemble_vector(load.LOAD_FEATURES))
        parts = [
            self.origins.select(
                load_cells, F.lit(1).alias("weight"), label.alias("label")
            )
        ]

        hourly = self.origins.groupBy(_TIME)
        hourly = hourly.agg(F.count("*").alias("weight"), F.avg(label).alias("label"))
        vectors = self.covariates.select(
            _TIME, assemble_vector(self._covariate_names).alias("vector")
        )
        for horizon_idx, horizon in enumerate(self.settings.covariate_horizons):
            joined = join_future(hourly, vectors, SeriesSpec((), _TIME), [horizon])
            cells = joined.select(
                F.posexplode(future_column_name("vector", horizon)), "weight", "label"
            )
            offset = len(load.LOAD_FEATURES) + horizon_idx * len(self._covariate_names)
            parts.append(cells.withColumn("pos", F.col("pos") + offset))
        return union_all(parts)

    def kept_features(self) -> dict[str, tuple[str, ...]]:
        """Map each group from ``get_feature_groups`` to the features left after dropping it."""
        wide = self.wide()
        features = by_name(*self.features)
        groups = get_feature_groups(self.settings)
        return {
            name: tuple((features - group).names(wide))
            for name, group in groups.items()
        }


def get_feature_groups(settings: StudySettings) -> dict[str, Selector]:
    """Return the named feature groups that an ablation or hyperparameter search can drop."""
    return {
        "none": by_name(),
        "load": glob("load_*"),
        "rolling_load": glob("load_mw_rolling_*"),
        "weather": glob("weather_*"),
        "temperature": glob("weather_temperature_*"),
        "moisture": glob("weather_soil_moisture_*"),
        "cloud_cover": glob("weather_cloud_cover_*"),
        "calendar": glob("cal_*"),
        "holiday": glob("cal_is_holiday*"),
        "future_1h": glob("*_future_1h"),
        "future_24h": glob("*_future_24h"),
        "other_cities_weather": glob("weather_*")
        - glob(f"weather_*_{settings.cities[0]}_*"),
    }
