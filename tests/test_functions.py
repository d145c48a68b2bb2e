from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.functions import time
from loadloom.functions.arrays import array_literal, apply_mask
from loadloom.functions.calendar import encode_cyclical_parts, date_parts
from loadloom.functions.missing import finite_or_null, text_or_null
from loadloom.functions.names import folder_name
from loadloom.functions.parsing import parse_date, parse_span_start
from loadloom.functions.time import DAY, HOUR, utc
from tests.helpers import INF, NAN, make_df


def apply(spark, data_type, values, column_fn):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def test_non_finite_numbers_and_placeholder_strings_become_null(spark):
    assert apply(spark, "double", [0.0, NAN, INF, -INF, None], finite_or_null) == [
        0.0,
        *[None] * 4,
    ]
    texts = [" a ", "n/a", "\t", " N/A ", "-", "  ", None]
    assert apply(spark, "string", texts, text_or_null) == [
        " a ",
        "n/a",
        "\t",
        *[None] * 4,
    ]


def test_to_local_time_repeats_hour_when_dst_ends(spark):
    timestamps = [utc(2021, 10, 31, 0), utc(2021, 10, 31, 1)]
    local_times = apply(
        spark, "timestamp", timestamps, lambda x: time.to_local_time(x, "Europe/Paris")
    )
    assert local_times == [datetime(2021, 10, 31, 2)] * 2


def test_shift_timestamp_ignores_session_timezone_dst(spark):
    shifted = apply(
        spark, "timestamp", [utc(2024, 3, 10)], lambda x: time.shift_timestamp(x, DAY)
    )
    assert shifted == [utc(2024, 3, 11)]


def test_pre_epoch_timestamps_round_down(spark):
    timestamps = [utc(1969, 12, 31, 23, 30)]
    floored = apply(
        spark, "timestamp", timestamps, lambda x: time.floor_to_step(x, HOUR)
    )
    assert floored == [utc(1969, 12, 31, 23)]
    assert apply(spark, "timestamp", timestamps, time.utc_date) == [date(1969, 12, 31)]
    assert apply(spark, "timestamp", timestamps, time.utc_hour) == [23]


def test_day_of_week_and_day_of_year_are_one_based(spark):
    monday = [datetime(2024, 1, 1, 6)]
    [parts] = apply(
        spark, "timestamp_ntz", monday, lambda x: F.array(*date_parts(x).values())
    )
    assert parts == [2024, 1, 1, 6, 1, 1]
    [cyclical_parts] = apply(
        spark,
        "timestamp_ntz",
        monday,
        lambda x: F.array(*encode_cyclical_parts(x).values()),
    )
    assert cyclical_parts[4:6] == [1.0, 0.0]
    np.testing.assert_allclose(
        np.square(cyclical_parts).reshape(4, 2).sum(axis=1), 1, atol=1e-8
    )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    texts = [
        "29/02/2024",
        "29/02/2023",
        "1/02/2024",
        " 01/02/2024",
        "01/02/2024\n",
        "01/02/0000",
    ]
    parsed = apply(spark, "string", texts, lambda x: parse_date(x, "dd/MM/yyyy"))
    assert parsed == [date(2024, 2, 29), *[None] * 5]
    with pytest.raises(ValueError):
        parse_date(F.lit(""), "dd/MM")


def test_parse_span_start_returns_utc_timestamp(spark):
    spans = ["10.03.2024 02:30 - 10.03.2024 03:30", "10.03.2024 02:60", "10.03.2024"]
    assert apply(spark, "string", spans, parse_span_start) == [
        utc(2024, 3, 10, 2, 30),
        None,
        None,
    ]


def test_folder_names_are_short_portable_and_distinct(spark):
    names = apply(spark, "string", ["é", "è", "", "a/b", "x" * 999], folder_name)
    assert len(set(names)) == 5
    assert all(
        name.replace("-", "").isalnum() and name.isascii() and len(name) < 99
        for name in names
    )


def test_array_literals_preserve_precision_and_support_masking(spark):
    values = array_literal(np.array([0.1 + 0.2, NAN, 1e-300]))
    result = (
        spark.range(1).select(values, apply_mask(values, [True, False, True])).first()
    )
    assert list(result) == [[0.1 + 0.2, None, 1e-300], [0.1 + 0.2, 1e-300]]
