"""Check that the linear models match an in-memory least-squares fit on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loadloom.features.settings import STUDY
from loadloom.functions.time import HOUR
from loadloom.models.sparse_ridge import SparseRidge
from loadloom.plans import linear_forecasts
from loadloom.plans.series_sql import HOURLY_GAP_FILL
from tests.helpers import make_df, collect_sorted_rows, run_sql
from tests.test_scale import capture_spark_events

LAGS = [0, 1, 2, 3, 24, 168]
HOLDOUT = STUDY.holdout()


def fit_ridge(x, y, alpha=0.01):
    x, y = np.asarray(x, float), np.asarray(y, float)
    u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    weights = (vt.T * (s / (s * s + alpha))) @ u.T @ (y - y.mean(axis=0))
    return lambda x_new: (np.asarray(x_new, float) - x.mean(axis=0)) @ weights + y.mean(
        axis=0
    )


def r2_score(y_true, y_pred):
    return 1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true)


def filter_to_period(pdf, period):
    return pdf[(pdf.time_utc >= period.start) & (pdf.time_utc < period.end)]


@pytest.fixture(scope="module")
def hours(small_dir):
    """Return the gap-filled series, with the load lagged by ``k`` hours in column ``k``."""
    pdf = (
        run_sql(small_dir, HOURLY_GAP_FILL)
        .to_pandas()
        .sort_values(["zone_id", "time_utc"])
    )
    lagged_loads = {k: pdf.groupby("zone_id").load_mw.shift(k) for k in range(-24, 174)}
    return pd.concat([pdf[["zone_id", "time_utc"]], pd.DataFrame(lagged_loads)], axis=1)


def test_pooled_backtest(spark, small_dir, hours):
    valid_pdf = hours[hours[-24] > 0].dropna(subset=LAGS)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            linear_forecasts.ridge_backtest_scores(spark, small_dir)
        )
    }
    assert len(actual) == 10
    for fold in STUDY.backtest_folds():
        model = fit_ridge(
            filter_to_period(valid_pdf, fold.train)[LAGS],
            filter_to_period(valid_pdf, fold.train)[-24],
        )
        for role, period in fold.roles.items():
            y_true = filter_to_period(valid_pdf, period)[-24]
            y_pred = model(filter_to_period(valid_pdf, period)[LAGS])
            assert actual[fold.index, role] == pytest.approx(
                (
                    len(y_true),
                    np.mean(abs(y_true - y_pred) / y_true),
                    r2_score(y_true, y_pred),
                )
            )


def test_forecast_per_zone(spark, small_dir, hours):
    expected = []
    for zone, origins in hours.dropna(subset=[*LAGS, -24]).groupby("zone_id"):
        test = origins.tail(24)
        train = origins[origins.time_utc < test.time_utc.min() - 24 * HOUR]
        if len(train) >= 48:
            predicted = map(
                pytest.approx, fit_ridge(train[LAGS], train[-24])(test[LAGS])
            )
            expected += [
                (zone, *row) for row in zip(test.time_utc, test[-24], predicted)
            ]
    assert expected
    assert (
        collect_sorted_rows(linear_forecasts.zone_ridge_forecast(spark, small_dir))
        == expected
    )


def test_direct_forecast(spark, small_dir, hours):
    targets = list(range(-1, -25, -1))
    train, test = (
        filter_to_period(hours.dropna(subset=LAGS + targets), period)
        for period in HOLDOUT.roles.values()
    )
    actual = collect_sorted_rows(
        linear_forecasts.direct_multi_horizon_forecast(spark, small_dir)
    )
    expected = np.stack(
        [test[targets], fit_ridge(train[LAGS], train[targets])(test[LAGS])], axis=-1
    )
    assert [row[2] for row in actual] == list(range(1, 25)) * len(test)
    np.testing.assert_allclose([row[3:] for row in actual], expected.reshape(-1, 2))


def test_recursive_forecast(spark, small_dir, hours):
    expected = []
    for zone, history in hours.dropna(subset=[0]).groupby("zone_id"):
        train, loads = history.dropna(subset=LAGS), history[0].tolist()
        if len(train) >= 48:
            model = fit_ridge(train[LAGS[1:]], train[0])
            for horizon in range(1, 25):
                loads.append(model([loads[-lag] for lag in LAGS[1:]]))
                expected.append(
                    (zone, horizon, history.time_utc.max(), pytest.approx(loads[-1]))
                )
    assert expected
    assert (
        collect_sorted_rows(linear_forecasts.recursive_forecast(spark, small_dir))
        == expected
    )


def test_search_over_lags_and_windows(spark, small_dir, hours):
    train, test = (
        filter_to_period(hours.dropna(), period) for period in HOLDOUT.roles.values()
    )
    actual = collect_sorted_rows(linear_forecasts.lag_window_search(spark, small_dir))
    assert [row[:2] for row in actual] == [
        (lag, window_size) for lag in (0, 3, 6) for window_size in (24, 168)
    ]
    for lag, window_size, *scores in actual:
        x_train, x_test = (
            np.c_[
                pdf[lag],
                pdf[168],
                pdf[list(range(lag, lag + window_size))].median(axis=1),
            ]
            for pdf in (train, test)
        )
        test_r2 = r2_score(test[-24], fit_ridge(x_train, train[-24])(x_test))
        assert scores == pytest.approx([len(train), len(test), test_r2])


def test_sparse_ridge_matches_reference_with_long_tail_and_joined_weights(
    spark, monkeypatch
):
    monkeypatch.setattr("loadloom.models.sparse_ridge.MAX_BROADCAST_BYTES", 0)
    rows = [(n, [n / 9, None], n % 3 or None, n % 4, float(n % 7)) for n in range(30)]
    df = make_df(
        spark, "n int, features array<double>, kind int, team int, y double", rows
    )
    model = SparseRidge("y", 2, {"kind": 3, "team": 4}, head_weights=2).fit(df)
    n = np.arange(30)
    x = np.c_[n / 9, np.eye(3)[n % 3, 1:], np.eye(4)[n % 4]]
    actual = [
        prediction
        for _, prediction in collect_sorted_rows(model.transform(df), "n", "prediction")
    ]
    np.testing.assert_allclose(actual, fit_ridge(x, n % 7, alpha=1)(x), rtol=1e-8)


@pytest.mark.parametrize(
    ("head", "widths"), [(2, {}), (2, {"a": 3, "b": 9}), (7, {"a": 3, "b": 9})]
)
def test_broadcastable_sparse_ridge_matches_reference_without_shuffle(
    spark, head, widths
):
    rows = [(n, [n / 90, None], n % 3 or None, n % 8, float(n % 7)) for n in range(60)]
    df = make_df(spark, "n int, features array<double>, a int, b int, y double", rows)
    models = []
    estimator = SparseRidge("y", 2, widths, head_weights=head)
    events = capture_spark_events(spark, lambda: models.append(estimator.fit(df)))
    assert not any(event.get("Task Type") == "ShuffleMapTask" for event in events)
    n = np.arange(60)
    x = (
        np.c_[n / 90, np.eye(3)[n % 3, 1:], np.eye(8)[n % 8]]
        if widths
        else np.c_[n / 90]
    )
    actual = [
        prediction
        for _, prediction in collect_sorted_rows(
            models[0].transform(df), "n", "prediction"
        )
    ]
    np.testing.assert_allclose(actual, fit_ridge(x, n % 7, alpha=1)(x), rtol=1e-8)
