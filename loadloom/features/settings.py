"""Forecasting study configuration: time range, cities, horizons and folds."""

from __future__ import annotations

from dataclasses import dataclass

from loadloom.functions.time import HOUR, WEEK, utc
from loadloom.operators.folds import Fold, Period, make_rolling_folds
from loadloom.operators.grids import TimeGrid

HOURS_PER_WEEK = 168
TEST_HOURS = 24 * HOURS_PER_WEEK
MAX_TRAIN_HOURS = 104 * HOURS_PER_WEEK

# Cities that provide the weather features for all zones. The largest is listed first.
MODEL_CITIES = (
    "aubrelle",
    "belcarne",
    "corvaine",
    "dorlieu",
    "esterac",
    "falmoret",
    "grevanne",
    "hourcelle",
    "isombre",
    "jarnevil",
)


def target_name(hours: int) -> str:
    """Return the target column name for a horizon in hours."""
    return f"load_mw_horizon_{hours}h"


@dataclass(frozen=True)
class StudySettings:
    """Feature pipeline settings, saved with a fitted forecaster.

    Set ``open_ended`` for live forecasts to include each zone's most recent hours as origins,
    even though their targets are not yet available.
    """

    grid: TimeGrid = TimeGrid(utc(2021, 3, 23), utc(2025, 5, 31, 23))
    cities: tuple[str, ...] = MODEL_CITIES
    holiday_zone: str = "Europe/Paris"
    horizon: int = 24
    covariate_horizons: tuple[int, ...] = (1, 24)
    open_ended: bool = False
    earlier_horizons: tuple[int, ...] = ()

    @property
    def horizons(self) -> tuple[int, ...]:
        """The forecast horizons, in hours, that have a target in the feature table."""
        return (*self.earlier_horizons, self.horizon)

    @property
    def target(self) -> str:
        """The target column name."""
        return target_name(self.horizon)

    @property
    def origins(self) -> TimeGrid:
        """The grid of forecast origins with a week of history and a full horizon."""
        return self.grid.origins(WEEK, self.horizon * HOUR)

    def backtest_folds(self) -> list[Fold]:
        """Return five folds with up to two years of training, a one-week gap and a 24-week test."""
        return make_rolling_folds(
            self.origins, 5, TEST_HOURS, HOURS_PER_WEEK, MAX_TRAIN_HOURS
        )

    def tuning_folds(self, period: Period | None = None) -> list[Fold]:
        """Return two folds at the end of a period, with the minimum gap to avoid target leakage."""
        origins = (
            self.origins
            if period is None
            else TimeGrid(period.start, period.end - HOUR)
        )
        return make_rolling_folds(origins, 2, TEST_HOURS, self.horizon, MAX_TRAIN_HOURS)

    def holdout(self) -> Fold:
        """Return the last backtest fold with an unbounded training start and test end."""
        last_fold = self.backtest_folds()[-1]
        return Fold(
            0, Period(end=last_fold.train.end), Period(start=last_fold.test.start)
        )


STUDY = StudySettings()
