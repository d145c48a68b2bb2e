"""Test the per-pass cost of iterating over cached blocks."""

from __future__ import annotations

import numpy as np
import pytest

from loadloom.operators.matrices import MAX_COLLECTED_BYTES, sum_arrays
from tests.test_scale import capture_spark_events


@pytest.mark.parametrize(
    ("n_bytes", "n_stages"), [(4 << 20, 1), (MAX_COLLECTED_BYTES, 2)]
)
def test_sum_arrays_shuffles_only_when_too_large_to_collect(spark, n_bytes, n_stages):
    rdd = spark.sparkContext.parallelize(range(5), 3)
    totals = {}

    def compute_partials(partition):
        return ((("sum", n % 2), n * np.arange(300_000.0)) for n in partition)

    events = capture_spark_events(
        spark, lambda: totals.update(sum_arrays(rdd, compute_partials, n_bytes))
    )
    assert (
        sum(event["Event"] == "SparkListenerStageCompleted" for event in events)
        == n_stages
    )
    assert totals.keys() == {("sum", 0), ("sum", 1)}
    np.testing.assert_array_equal(totals["sum", 0], 6 * np.arange(300_000))
    np.testing.assert_array_equal(totals["sum", 1], 4 * np.arange(300_000))
