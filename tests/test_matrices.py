from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.operators import matrices
from tests.helpers import collect_sorted_rows


@pytest.fixture(params=[1, 1000], ids=["two levels", "one level"], autouse=True)
def merge_levels(request, monkeypatch):
    monkeypatch.setattr(matrices, "CORES_PER_SALT", request.param)


def test_reduce_arrays_sums_and_reassembles_chunks(spark):
    def compute_partials(batch):
        for row_id in batch["id"].to_pylist():
            yield ("parity", row_id % 2), np.arange(600_000.0).reshape(2, -1) * row_id

    totals = matrices.reduce_arrays(spark.range(6, numPartitions=9), compute_partials)
    assert totals.keys() == {("parity", 0), ("parity", 1)}
    np.testing.assert_array_equal(
        totals["parity", 1], np.arange(600_000).reshape(2, -1) * 9
    )


def test_moments_are_numerically_stable_with_large_mean(spark):
    df = spark.range(1000, numPartitions=9)
    moments = matrices.compute_moments(df, F.expr("array(1e9 + id % 2, 0.1D)"))
    assert moments.n == 1000
    np.testing.assert_allclose(moments.scatter, [[250, 0], [0, 0]], rtol=1e-6)
    assert matrices.compute_moments(df.where("id < 0"), F.expr("array(1D)")) is None


def test_map_group_moments_handles_more_groups_than_per_task_limit(spark):
    df = spark.range(30_000, numPartitions=2).withColumn("key", F.col("id") % 5000)
    result_df = matrices.map_group_moments(
        df,
        ["key"],
        F.expr("array(double(id))"),
        lambda moments: [{"n": moments.n, "mean": moments.mean[0]}],
        "n long, mean double",
    )
    np.testing.assert_allclose(
        collect_sorted_rows(result_df), [(key, 6, key + 12_500) for key in range(5000)]
    )
