from __future__ import annotations

import pytest

from loadloom.operators import columns
from loadloom.operators.columns import glob
from loadloom.operators.rows import (
    SeriesSpec,
    head,
    latest,
    get_row_at_time,
    tail,
    filter_time_range,
    union_all,
)
from tests.helpers import make_df, hour, collect_sorted_rows

SERIES = SeriesSpec(("zone",), "time")


@pytest.fixture
def hours(spark):
    return make_df(
        spark,
        "zone int, time timestamp, n int",
        [(n % 2, hour(n), n) for n in range(6)],
    )


def test_rename_columns_skips_excluded_columns(hours):
    assert columns.rename_columns(hours, str.upper, spare=["time"]).columns == [
        "ZONE",
        "time",
        "N",
    ]


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [1, 2, 3]), ("left", [1, 2]), ("right", [2, 3]), ("none", [2])],
)
def test_filter_time_range_respects_closed_bounds(hours, closed, kept):
    assert collect_sorted_rows(
        filter_time_range(hours, "time", hour(1), hour(3), closed), "n"
    ) == [(n,) for n in kept]


def test_get_row_at_time_requires_exactly_one_row_per_series(hours):
    assert collect_sorted_rows(get_row_at_time(hours, SERIES, hour(3)), "n") == [(3,)]
    for df, timestamp in [(hours, hour(9)), (union_all([hours, hours]), hour(3))]:
        with pytest.raises(ValueError):
            get_row_at_time(df, SERIES, timestamp)


def test_head_and_tail_apply_per_series(hours):
    assert collect_sorted_rows(head(hours, SERIES, 2), "n", "row_no") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert collect_sorted_rows(tail(hours, SERIES, 1), "n") == [(4,), (5,)]


def test_latest_returns_most_recent_row_even_if_value_is_null(spark):
    rows = [("a", 9.0, 1, 5), ("a", None, 2, 2), ("a", 8.0, 2, 1), (None, 7.0, 1, 1)]
    df = make_df(spark, "key string, value double, at int, id int", rows)
    assert collect_sorted_rows(latest(df, ["key"], ["at", "id"])) == [rows[3], rows[1]]
