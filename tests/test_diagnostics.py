from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from loadloom.diagnostics.columns import ForecastColumns
from loadloom.plans import assessment
from loadloom.plans.series import approx_load_profile
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import read_table
from tests.helpers import INF, NAN, make_df, hour, collect_sorted_rows, write_table

COLUMNS = ForecastColumns("y", "p", "low", "high", tie_break=("id",))


def make_forecast_pairs(spark, observed, predicted):
    return make_df(
        spark, "id int, y double, p double", list(zip(range(99), observed, predicted))
    )


@pytest.fixture(scope="module")
def large_groups():
    """Generate four forecast groups: continuous, heavily tied, constant and single-row."""
    rng = np.random.default_rng(3)
    y = rng.lognormal(size=30_000)
    p = y * rng.lognormal(size=len(y))
    variants = {
        "smooth": p,
        "tied": np.where(p < 2, 1.0, p),
        "constant": 0 * p[:50],
        "one": p[:1],
    }
    groups = [
        pd.DataFrame({"model": name, "y": y[: len(v)], "p": v})
        for name, v in variants.items()
    ]
    return pd.concat(groups, ignore_index=True)


@pytest.fixture(scope="module")
def large_dir(spark, large_groups, tmp_path_factory):
    rows = [
        (n, model, 0, 1, hour(0), y, p, None, None)
        for n, model, y, p in large_groups.itertuples()
    ]
    invalid_rows = [
        (-1, "one", 0, 1, hour(0), NAN, 1.0, None, None),
        (-2, "none", 0, 1, hour(0), 1.0, None, None, None),
    ]
    data_dir = tmp_path_factory.mktemp("large")
    write_table(data_dir, "backtest_forecasts", rows + invalid_rows)
    return str(data_dir)


def test_approx_gini_is_within_error_bound(spark, large_groups, large_dir):
    result_df = assessment.approx_gini(spark, large_dir)
    for row, (model, group) in zip(
        collect_sorted_rows(result_df), large_groups.groupby("model"), strict=True
    ):
        exact = (
            2 * (group.y * (group.p.rank() - 0.5)).sum() / len(group) / group.y.sum()
            - 1
        )
        assert row == (model, 0, len(group), pytest.approx(exact, abs=1.5 / 1024))


def test_approx_reliability_stats_are_exact_given_bin_edges(
    spark, large_groups, large_dir
):
    result_pdf = assessment.approx_reliability(spark, large_dir).toPandas()
    for model, group in large_groups.groupby("model"):
        bins = result_pdf[result_pdf.model_name == model].sort_values("bin_no")
        n = len(group)
        assert bins.bin_no.tolist() == list(range(1, 10))
        assert bins.upper_edge.iloc[-1] == group.p.max()
        bin_numbers = np.searchsorted(bins.upper_edge, group.p) + 1
        for row in bins.itertuples():
            assert (group.p < row.upper_edge).sum() <= (row.bin_no / 9 + 0.001) * n + 1
            assert (group.p <= row.upper_edge).sum() >= (row.bin_no / 9 - 0.001) * n - 1
            assert row.n_rows == (bin_numbers == row.bin_no).sum()
            assert row.mean_load_mw == pytest.approx(
                group.y[bin_numbers == row.bin_no].mean(), nan_ok=True
            )


def test_approx_load_profile_is_within_tolerance(spark, tmp_path):
    rows = [(1, hour(n % 20_000), float(n)) for n in range(30_000)]
    rows += [(2, hour(0), load) for load in (None, NAN, INF)]
    write_table(
        tmp_path, "load_readings", [(n, *row, hour(0)) for n, row in enumerate(rows)]
    )
    large_profile, invalid_profile = collect_sorted_rows(
        approx_load_profile(spark, str(tmp_path))
    )
    assert large_profile[:5] == (1, 30_000, 0, 0.0, 29_999.0)
    assert large_profile[5] == pytest.approx(20_000, rel=0.05)
    assert large_profile[6:] == pytest.approx((7_500, 15_000, 22_500), abs=300)
    assert invalid_profile == (2, 3, 3, None, None, 1, None, None, None)


def test_report_writes_all_charts_and_counts_excluded_rows(
    spark, awkward_dir, tmp_path
):
    assessment.backtest_diagnostics_report(spark, awkward_dir, str(tmp_path))
    for chart in (
        "lorenz_curves",
        "reliability_bins",
        "residuals_by_period",
        "last_week",
    ):
        assert not StoredTable(spark, f"{tmp_path}/{chart}").read().isEmpty()
    excluded_counts_df = (
        StoredTable(spark, f"{tmp_path}/row_counts").read().where("n_left_out > 0")
    )
    assert collect_sorted_rows(excluded_counts_df) == [
        ("unusable", 0, 0, 1),
        ("varied", 0, 50, 1),
        ("varied", 1, 50, 1),
    ]
