from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from loadloom.operators.ordering import (
    SLICE_COL,
    RangeSlices,
    with_running_sums,
    slice_by_position,
)
from tests.helpers import make_df, collect_sorted_rows

SCHEMA = "key string, value double, id int"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows with one hot key, a null key, and about half the values tied."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [40, 4, *[1] * 8], k=3000)
    values = [rng.choice([7.0, rng.randrange(-400, 400) / 4]) for _ in keys]
    return [*zip(keys, values, range(3000)), ("lone", 1.0, 3000)]


def group_rows_by_key(rows):
    return {
        key: sorted(row[1:] for row in rows if row[0] == key)
        for key in {row[0] for row in rows}
    }


def test_range_slices_split_hot_key_and_tied_values(spark, skewed):
    df = make_df(spark, SCHEMA, skewed)
    slice_sizes = collect_sorted_rows(
        RangeSlices.of(df, ["key"], ["value", "id"])
        .assign(df)
        .groupBy(SLICE_COL)
        .count(),
        "count",
    )
    assert max(slice_sizes)[0] < 2 * len(skewed) / len(slice_sizes)
    assert len(slice_sizes) >= 8


@pytest.mark.parametrize(
    "alter", [tuple, lambda boundaries: boundaries[::-1], lambda boundaries: ()]
)
def test_running_sums_are_independent_of_slice_boundaries(spark, skewed, alter):
    df = make_df(spark, SCHEMA, skewed)
    slices = RangeSlices.of(df, ["key"], ["value", "id"])
    slices = replace(slices, cuts=alter(slices.cuts))
    result_df = with_running_sums(
        df, ["key"], ["value", "id"], {"v": F.col("value")}, slices
    )
    expected = []
    for group_rows in group_rows_by_key(skewed).values():
        sums = np.cumsum([value for value, _ in group_rows])
        expected += [
            (row_id, running_sum, sums[-1])
            for (_, row_id), running_sum in zip(group_rows, sums)
        ]
    assert collect_sorted_rows(result_df, "id", "running_v", "total_v") == sorted(
        expected
    )


def test_slice_by_position_without_keys(spark, skewed):
    result_df = slice_by_position(
        make_df(spark, SCHEMA, skewed), [], ["value", "id"], 1500, 1503
    )
    sorted_rows = sorted(row[1:] for row in skewed)
    assert collect_sorted_rows(result_df, "row_idx", "value", "id") == [
        (n, *sorted_rows[n]) for n in (1500, 1501, 1502)
    ]
