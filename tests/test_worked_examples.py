"""Test jobs on small tables against hand-calculated results."""

from __future__ import annotations

from math import log, sqrt

import pytest

from loadloom.plans.catalog import JOBS
from tests.helpers import NAN, hour, collect_sorted_rows, write_table

EMPLOYEE_SCHEMA = "employee_id bigint, a double, b int, team string, site string"
EMPLOYEES = [
    (1, 1.0, 2, "x", "north"),
    (2, 2.0, 1, "x", "north"),
    (3, 3.0, 3, "x", "south"),
    (4, 4.0, None, "Y", "south"),
    (5, 21.0, None, " N/A", "south"),
    (6, NAN, 2, None, "-"),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks all or selected columns."""

    def assert_job_output(job, expected, columns=(), where="true", **tables):
        for name, rows in tables.items():
            schema, rows = rows if isinstance(rows, tuple) else (name, rows)
            write_table(tmp_path, name, rows, schema)
        actual = collect_sorted_rows(
            JOBS[job](spark, str(tmp_path)).where(where), *columns
        )
        assert actual == [pytest.approx(row) for row in expected]

    return assert_job_output


def forecasts(observed, predicted, model="m", fold=0, bounds=(None, None), hours=(0,)):
    return [
        (
            100 * fold + n,
            model,
            fold,
            1,
            hour(hours[n % len(hours)]),
            y_true,
            y_pred,
            *bounds,
        )
        for n, (y_true, y_pred) in enumerate(zip(observed, predicted, strict=True))
    ]


@pytest.mark.parametrize(
    ("job", "where", "expected"),
    [
        (
            "table_profile_report",
            "column_name IN ('a', 'team')",
            [
                ("a", "number", 6, 1, 5, 6.2, sqrt(278.8 / 4), 1, 2, 3, 4, 21),
                ("team", "text", 6, 2, 2, *[None] * 7),
            ],
        ),
        (
            "column_histograms",
            "column_name = 'a' AND bin_idx IN (0, 1, 2, 9)",
            [
                ("a", 0, 1, 3, 2),
                ("a", 1, 3, 5, 2),
                ("a", 2, 5, 7, 0),
                ("a", 9, 19, 21, 1),
            ],
        ),
        (
            "column_top_values",
            "column_name = 'team'",
            [("team", 1, "x", 3, 0.75), ("team", 2, "Y", 1, 0.25)],
        ),
        (
            "column_outliers",
            "true",
            [(2, "b", 1, 2, 2), (3, "b", 3, 2, 2), (5, "a", 21, -1, 7)],
        ),
        ("column_correlations", "true", [("a", "b", 3, 0.5)]),
        ("column_associations", "true", [("site", "team", 4, 2, 2, sqrt(1 / 3))]),
    ],
)
def test_profiling_jobs(check, job, where, expected):
    check(job, expected, where=where, employees=(EMPLOYEE_SCHEMA, EMPLOYEES))


def test_point_in_time_lags_exclude_late_arrivals(check):
    boundary_rows = [(1, 1, hour(0), 5.0, hour(0)), (2, 1, hour(193), 0.0, hour(193))]
    corrected_rows = [
        (3, 1, hour(167), 7.0, hour(168)),
        (4, 1, hour(167), 8.0, hour(168.5)),
    ]
    late_rows = [(5, 1, hour(145), 9.0, hour(170))]
    lag_columns = [
        "load_mw_lag_1h",
        "load_mw_lag_2h",
        "load_mw_lag_1d",
        "load_mw_lag_1w",
    ]
    expected = [(None, 8, None, None), (7, None, None, 5)]
    check(
        "point_in_time_lags",
        expected,
        lag_columns,
        load_readings=boundary_rows + corrected_rows + late_rows,
    )


def test_arrival_delay_uses_first_valid_reading(check):
    readings = [
        (n, 1, hour(n), 1.0, hour(n + delay)) for n, delay in enumerate([-0.5, 1, 2.5])
    ]
    readings += [(3, 1, hour(2), NAN, hour(2)), (4, 1, hour(1), 2.0, hour(90))]
    check(
        "arrival_delay_profile",
        [(1, 3, 3600, 9000, 9000, 9000, 3)],
        load_readings=readings,
    )


def test_hourly_resample_averages_deduplicated_readings(check):
    loads = [(0, 99.0), (0, 1.0), (0.25, 4.0), (0.75, NAN), (1, None)]
    readings = [
        (n, 1, hour(offset), load, hour(5)) for n, (offset, load) in enumerate(loads)
    ]
    columns = ["n_readings", "n_known", "mean_load_mw", "min_load_mw", "max_load_mw"]
    expected = [(1, 0, None, None, None), (3, 2, 2.5, 1, 4)]
    check("hourly_load_resample", expected, columns, load_readings=readings)


@pytest.mark.parametrize(
    ("job", "observed", "of_ties"),
    [
        ("reliability_mean", "mean_load_mw", 40),
        ("reliability_quantile", "quantile_of_load_mw", 30),
    ],
)
def test_tied_forecasts_share_a_reliability_bin(check, job, observed, of_ties):
    rows = forecasts([5, 10, 30, 80, 7, NAN], [1, 2, 2, 2, 3, 3])
    columns = ["bin_idx", "n_rows", observed, "mean_predicted_load_mw"]
    check(
        job,
        [(0, 1, 5, 1), (1, 3, of_ties, 2), (2, 1, 7, 3)],
        columns,
        backtest_forecasts=rows,
    )


def test_residuals_are_binned_by_hour_and_month(check):
    label = "#1 - 2024-01-01 to 2024-01-02"
    rows = forecasts([10] * 4, [9, 12, 8.5, 17], hours=(0, 5, 24, 5))
    expected = [
        ("m", 0, "hour", 0, 2, -1.3, -1.5, -1, label),
        ("m", 0, "hour", 5, 2, 4.5, 2, 7, label),
        ("m", 0, "month", 1, 4, 1.6, -1, 2, label),
    ]
    check("binned_residuals", expected, backtest_forecasts=rows)


def test_coverage_bins_are_shared_across_folds(check):
    rows = forecasts([1, 3, 5, 7, 9, 11], [0] * 6, bounds=(1, 4))
    rows += forecasts([2, 4, 6, 8, 10], [0] * 5, fold=1, bounds=(9, 4))
    expected = [
        ("m", 0, 1, 2, 1.5, 1, 3, 1),
        ("m", 0, 3, 3, 3, 1, 3, 1),
        ("m", 1, 1, 2, 1.5, 0, 5, 1),
    ]
    check("binned_coverage", expected, where="bin_right < 4", backtest_forecasts=rows)


def test_conformal_margin_is_calibrated_on_previous_fold(check):
    rows = forecasts(range(1, 20), [0] * 19, bounds=(0, 10))
    rows += forecasts([38, 39], [0, 0], fold=1, bounds=(20, 30))
    expected = [(100, "m", 1, 8, 12, 38, True), (101, "m", 1, 8, 12, 38, False)]
    check("conformal_intervals", expected, backtest_forecasts=rows)


def test_pinball_loss_weights_over_and_underprediction_by_quantile(check):
    expected = [
        ("m", 0, 5, 2, 1.15, 0.5),
        ("m", 0, 50, 2, 2.5, 0.5),
        ("m", 0, 95, 2, 0.25, 1),
    ]
    rows = forecasts([10, 20], [14, 14], bounds=(12, 20))
    check("pinball_loss", expected, backtest_forecasts=rows)


def test_deviance_is_scored_against_mean_baseline(check):
    poisson, gamma = 1 - log(2), log(2) - 0.5
    expected = [
        ("m", 0, "gamma", 2, gamma, 1 - gamma / log(4 / 3)),
        ("m", 0, "poisson", 2, poisson, 1 - poisson / log(27 / 16)),
    ]
    check(
        "deviance_scores", expected, backtest_forecasts=forecasts([1, 3, 0], [2, 3, 1])
    )


def test_leaderboard_ranks_by_mean_score_excluding_zero_variance_folds(check):
    rows = forecasts([0, 2], [0, 2], "a") + forecasts([0, 2], [2, 2], "a", fold=1)
    rows += forecasts([0, 2], [1, 2], "b") + forecasts([5, 5], [0, 0], "b", fold=1)
    expected = [("a", 2, 0, -1, 1, 2), ("b", 1, 0.5, 0.5, 0.5, 1)]
    check("model_leaderboard", expected, backtest_forecasts=rows)


def test_horizon_metrics_use_latest_forecast_version(check):
    forecast_rows = [
        (1, 1, hour(0), hour(0), *[0.0] * 24),
        (2, 1, hour(0), hour(1), 11.0, *[18.0] * 23),
    ]
    readings = [
        (n, 1, hour(n), load, hour(9)) for n, load in [(1, 10.0), (2, 20.0), (3, 0.0)]
    ]
    expected = [(0, 2, 0.1, 0.9), (1, 1, 0.1, None), (2, 1, 0.1, None)]
    check(
        "horizon_error_metrics",
        expected,
        horizon_forecasts=forecast_rows,
        load_readings=readings,
    )
