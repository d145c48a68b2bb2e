"""Column mapping and fold labels for forecast tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.missing import is_finite
from loadloom.functions.time import utc_date


@dataclass(frozen=True)
class ForecastColumns:
    """Column names of a forecast table. ``tie_break`` orders rows with equal values."""

    observed: str = "load_mw"
    predicted: str = "predicted_load_mw"
    low: str = "predicted_low_mw"
    high: str = "predicted_high_mw"
    time: str = "prediction_time"
    fold: str = "fold_idx"
    tie_break: tuple[str, ...] = ("zone_id", "prediction_time", "forecast_id")

    def is_scorable(self) -> Column:
        """Return whether the observed and predicted values are both finite."""
        return is_finite(F.col(self.observed)) & is_finite(F.col(self.predicted))

    def time_range(self) -> list[Column]:
        """Return the min and max time aggregates required by ``with_fold_label``."""
        return [
            F.min(self.time).alias("_first_time"),
            F.max(self.time).alias("_last_time"),
        ]


LOAD = ForecastColumns()


def merge_time_ranges() -> list[Column]:
    """Return aggregates that merge multiple ``time_range`` results into one."""
    return [
        F.min("_first_time").alias("_first_time"),
        F.max("_last_time").alias("_last_time"),
    ]


def with_fold_label(
    summary: DataFrame,
    keys: Sequence[str],
    fold_offset: int,
    columns: ForecastColumns = LOAD,
) -> DataFrame:
    """Label each fold from its summary rows' time ranges: ``#1 - 2023-02-11 to 2023-07-28``."""
    fold_window = Window.partitionBy(*keys)
    start_date = utc_date(F.min("_first_time").over(fold_window)).cast("string")
    end_date = utc_date(F.max("_last_time").over(fold_window)).cast("string")
    fold_number = F.col(columns.fold).cast("long") + fold_offset
    label = F.format_string("#%d - %s to %s", fold_number, start_date, end_date)
    return summary.withColumn("fold_label", label).drop("_first_time", "_last_time")
