from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadloom.features.settings import STUDY
from loadloom.functions.time import HOUR, utc
from loadloom.operators.folds import (
    Fold,
    Period,
    assign_folds,
    make_rolling_folds,
    summarize_folds,
)
from loadloom.operators.grids import TimeGrid, expand_spans
from tests.helpers import make_df, hour, collect_sorted_rows


def positions(period):
    return tuple(
        (timestamp - STUDY.origins.start) // HOUR
        for timestamp in (period.start, period.end)
    )


def test_study_backtest_fold_boundaries():
    assert [
        (positions(fold.train), positions(fold.test)) for fold in STUDY.backtest_folds()
    ] == [
        ((0, 16224), (16392, 20424)),
        ((2784, 20256), (20424, 24456)),
        ((6816, 24288), (24456, 28488)),
        ((10848, 28320), (28488, 32520)),
        ((14880, 32352), (32520, 36552)),
    ]


def test_study_tuning_and_holdout_fold_boundaries():
    for fold, start in zip(
        STUDY.tuning_folds(), [utc(2024, 6, 29), utc(2024, 12, 14)], strict=True
    ):
        assert fold.train == Period(start - 17496 * HOUR, start - 24 * HOUR)
        assert fold.test == Period(start, start + 4032 * HOUR)
    assert STUDY.holdout() == Fold(
        0, Period(end=utc(2024, 12, 7)), Period(utc(2024, 12, 14))
    )


def test_inner_folds_stay_inside_the_training_period():
    for outer in STUDY.backtest_folds():
        first, second = STUDY.tuning_folds(outer.train)
        assert first.train.start == second.train.start == outer.train.start
        assert first.test.start == outer.test.start - 8232 * HOUR
        assert second.test.end == outer.train.end


@given(
    st.integers(1, 5),
    st.integers(1, 30),
    st.integers(0, 20),
    st.none() | st.integers(1, 99),
)
def test_rolling_folds_have_contiguous_test_periods_and_respect_gap(
    n_folds, test_size, gap, max_train_size
):
    folds = make_rolling_folds(
        TimeGrid(hour(0), hour(199)), n_folds, test_size, gap, max_train_size
    )
    assert [fold.test.end for fold in folds] == [
        *(fold.test.start for fold in folds[1:]),
        hour(200),
    ]
    for fold in folds:
        assert fold.test.start - fold.train.end == gap * HOUR
        assert (
            HOUR <= fold.train.end - fold.train.start <= (max_train_size or 200) * HOUR
        )


def test_invalid_folds_raise_value_error():
    with pytest.raises(ValueError):
        make_rolling_folds(TimeGrid(hour(0), hour(9)), n_folds=2, test_size=5)
    with pytest.raises(ValueError):
        Fold(0, Period(end=hour(2)), Period(hour(1)))


def test_fold_summary_matches_assignments_for_unaligned_boundaries(spark):
    folds = [Fold(7, Period(end=hour(2.5)), Period(hour(3.5), hour(6)))]
    spans_df = make_df(
        spark,
        "zone int, first_origin timestamp, last_origin timestamp",
        [(1, hour(1), hour(9))],
    )
    assigned_df = assign_folds(expand_spans(spans_df, HOUR, "time"), "time", folds)
    assert collect_sorted_rows(assigned_df, "time", "fold_role") == [
        (hour(n), role)
        for n, role in [(1, "train"), (2, "train"), (4, "test"), (5, "test")]
    ]
    assert collect_sorted_rows(summarize_folds(spans_df, HOUR, folds)) == [
        (7, "test", 1, 2, hour(4), hour(5)),
        (7, "train", 1, 2, hour(1), hour(2)),
    ]
