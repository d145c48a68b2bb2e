"""Test job input scan counts (from the Spark event log) and output partitioning."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadloom.plans.catalog import JOBS

OUTPUT_ROWS_METRIC = "number of output rows"


def capture_spark_events(spark, action):
    def flush_and_get_log_path():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
        return log_path

    start_offset = flush_and_get_log_path().stat().st_size
    action()
    with flush_and_get_log_path().open("rb") as log:
        log.seek(start_offset)
        return [
            json.loads(line)
            for line in log
            if line.startswith(b'{"Event"') and b"}\n" in line
        ]


def get_scan_row_accumulators(node, table_name):
    """Yield the IDs of the output row count accumulators for all scans of a table."""
    if f"{table_name}.parquet" in node["metadata"].get("Location", ""):
        yield from (
            m["accumulatorId"]
            for m in node["metrics"]
            if m["name"] == OUTPUT_ROWS_METRIC
        )
    for child in node["children"]:
        yield from get_scan_row_accumulators(child, table_name)


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        ("reliability_mean", "backtest_forecasts", 1),
        ("reliability_quantile", "backtest_forecasts", 2),
        ("binned_residuals", "backtest_forecasts", 1),
        ("binned_coverage", "backtest_forecasts", 2),
        ("lorenz_by_fold", "backtest_forecasts", 3),
        ("backtest_diagnostics_report", "backtest_forecasts", 6),
        ("reading_lags", "load_readings", 3),
        ("table_profile_report", "employees", 2),
    ],
)
def test_job_does_not_exceed_max_table_scans(spark, medium_dir, job, table, most):
    accumulator_ids, row_counts = set(), Counter()
    for event in capture_spark_events(
        spark, lambda: JOBS[job](spark, medium_dir).toArrow()
    ):
        if "sparkPlanInfo" in event:
            accumulator_ids.update(
                get_scan_row_accumulators(event["sparkPlanInfo"], table)
            )
        for update in event.get("Task Info", {}).get("Accumulables", []):
            if update["Name"] == OUTPUT_ROWS_METRIC:
                row_counts[update["ID"]] += int(update["Update"])
    n_rows = pq.read_metadata(f"{medium_dir}/{table}.parquet").num_rows
    assert (
        0
        < sum(row_counts[accumulator_id] for accumulator_id in accumulator_ids)
        <= most * n_rows
    )


@pytest.mark.parametrize("job", ["prediction_grid", "yearly_fold_assignment"])
def test_forecast_origins_span_multiple_partitions(spark, medium_dir, job):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert (
        JOBS[job](spark, medium_dir).select(F.spark_partition_id()).distinct().count()
        > 1
    )
