"""Folds for backtesting: training periods that end before their test periods start."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.names import quoted
from loadloom.functions.time import (
    shift_timestamp,
    to_sql_timestamp,
    steps_between,
    utc,
)
from loadloom.operators.grids import TimeGrid

ROLES = ("train", "test")


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. An omitted side is effectively unbounded."""

    start: datetime = utc(1900, 1, 1)
    end: datetime = utc(9999, 1, 1)

    def condition(self, time_col: str) -> str:
        """Return a SQL predicate that checks whether ``time_col`` falls within the period."""
        start = to_sql_timestamp(self.start)
        end = to_sql_timestamp(self.end)
        return f"({quoted(time_col)} >= {start} AND {quoted(time_col)} < {end})"


@dataclass(frozen=True)
class Fold:
    """A time-based train/test split. A backtest accepts any list of folds."""

    index: int
    train: Period
    test: Period

    def __post_init__(self) -> None:
        if self.train.end > self.test.start:
            raise ValueError(
                f"Fold {self.index} would train on its own test period or later"
            )

    @property
    def roles(self) -> dict[str, Period]:
        """The fold's periods, keyed by role."""
        return {"train": self.train, "test": self.test}


def make_rolling_folds(
    origins: TimeGrid,
    n_folds: int,
    test_size: int,
    gap: int = 0,
    max_train_size: int | None = None,
) -> list[Fold]:
    """Create folds with consecutive test periods of ``test_size`` steps at the end of the grid.

    Training ends ``gap`` steps before the test period and covers at most ``max_train_size`` steps.
    """
    first_test_start = origins.size - n_folds * test_size
    if n_folds < 1 or test_size < 1 or gap < 0 or first_test_start <= gap:
        raise ValueError(f"{origins.size} origins cannot hold these {n_folds} folds")
    folds = []
    for index in range(n_folds):
        test_start = first_test_start + index * test_size
        train_end = test_start - gap
        train_start = max(0, train_end - max_train_size) if max_train_size else 0
        train = Period(origins.at(train_start), origins.at(train_end))
        test = Period(origins.at(test_start), origins.at(test_start + test_size))
        folds.append(Fold(index, train, test))
    return folds


def make_yearly_folds(years: Iterable[int], gap: timedelta) -> list[Fold]:
    """Create expanding-window folds indexed by UTC test year; training ends ``gap`` before it."""
    return [
        Fold(
            year,
            Period(end=utc(year, 1, 1) - gap),
            Period(utc(year, 1, 1), utc(year + 1, 1, 1)),
        )
        for year in years
    ]


def assign_folds(
    df: DataFrame, time_col: str, folds: Sequence[Fold], roles: Sequence[str] = ROLES
) -> DataFrame:
    """Emit each row once per period that contains it, adding ``fold_idx`` and ``fold_role``."""
    in_period = (F.col(time_col) >= F.col("_start")) & (F.col(time_col) < F.col("_end"))
    return _explode_periods(df, folds, roles).where(in_period).drop("_start", "_end")


def summarize_folds(
    spans: DataFrame, step: timedelta, folds: Sequence[Fold]
) -> DataFrame:
    """Clip each span from ``grids.origin_spans`` to each period and compute its ``n_origins``.

    Counts are derived arithmetically from one row per series, without enumerating the origins.
    """
    first = F.col("first_origin")
    last = F.col("last_origin")

    def count_origins_before(bound_col: str) -> Column:
        return -steps_between(F.col(bound_col), first, step)

    first_idx = F.greatest(F.lit(0), count_origins_before("_start"))
    last_idx = F.least(
        steps_between(first, last, step), count_origins_before("_end") - 1
    )
    key_cols = [
        name for name in spans.columns if name not in ("first_origin", "last_origin")
    ]
    overlaps = _explode_periods(spans, folds, ROLES).where(first_idx <= last_idx)
    return overlaps.select(
        "fold_idx",
        "fold_role",
        *key_cols,
        (last_idx - first_idx + 1).alias("n_origins"),
        shift_timestamp(first, step, first_idx).alias("first_origin"),
        shift_timestamp(first, step, last_idx).alias("last_origin"),
    )


def _explode_periods(
    df: DataFrame, folds: Sequence[Fold], roles: Sequence[str]
) -> DataFrame:
    periods = ", ".join(
        f"struct({fold.index}, '{role}', {to_sql_timestamp(period.start)}, {to_sql_timestamp(period.end)})"
        for fold in folds
        for role, period in fold.roles.items()
        if role in roles
    )
    return df.selectExpr(
        "*", f"inline(array({periods})) AS (fold_idx, fold_role, _start, _end)"
    )
