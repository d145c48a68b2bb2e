"""Test that streams match batch results despite out-of-order rows, duplicates and restarts."""

from __future__ import annotations

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadloom.cli import STREAMS, main
from loadloom.functions.time import DAY, EPOCH, HOUR
from loadloom.plans import streams_sql
from loadloom.sources.store import StoredTable
from loadloom.sources.upserts import DayPartitioning
from loadloom.streaming import zone_days
from loadloom.streaming.inbox import MicroBatch, UpsertTableSpec, OutputStore
from tests import awkward_tables
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    hour,
    collect_sorted_rows,
    run_sql,
)

ROWS = {
    "load_readings": awkward_tables.readings,
    "horizon_forecasts": awkward_tables.horizon_forecasts,
    "weather_responses": awkward_tables.responses,
}
STREAM_RESULT_QUERIES = {
    "load": streams_sql.STREAM_LOAD_UPSERT,
    "health": streams_sql.STREAM_FEED_HEALTH,
    "features": streams_sql.STREAM_LAG_FEATURES,
    "errors": streams_sql.STREAM_FORECAST_ERRORS,
    "weather": streams_sql.STREAM_WEATHER_DECODE,
}
PERIOD_START = EPOCH + 700 * 28 * DAY


def write_input_batch(input_dir, table, rows):
    table_dir = input_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_stream(spark, stream, base_dir, *options):
    main(
        [
            "stream",
            stream,
            "--inbox",
            str(base_dir),
            "--output",
            f"{base_dir}/out",
            *options,
        ]
    )
    return STREAMS[stream].read_result(spark, f"{base_dir}/out")


@pytest.mark.parametrize("stream", STREAM_RESULT_QUERIES)
def test_matches_batch_after_reordering_duplicates_and_crash(
    spark, awkward_dir, tmp_path, stream
):
    job = STREAMS[stream]

    def crash_after_writing(batch):
        job.apply(batch)
        raise RuntimeError("stopped before the batch was committed")

    rows_by_table = {table: ROWS[table]() for table in job.inputs}
    for table, rows in rows_by_table.items():
        random.Random(8).shuffle(rows)
        write_input_batch(tmp_path, table, rows[: 2 * len(rows) // 3])
    failing_job = replace(job, apply=crash_after_writing)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing_job.start(spark, str(tmp_path), f"{tmp_path}/out").awaitTermination()
    for table, rows in rows_by_table.items():
        write_input_batch(tmp_path, table, rows[len(rows) // 3 :])

    expected = run_sql(awkward_dir, STREAM_RESULT_QUERIES[stream])
    assert_same_rows(
        run_stream(spark, stream, tmp_path).select(expected.column_names).toArrow(),
        expected,
    )
    if stream == "weather":
        quarantine_df = StoredTable(spark, f"{tmp_path}/out/quarantine").read()
        assert collect_sorted_rows(quarantine_df, "response_id") == [
            (response_id,) for response_id in range(8, 15)
        ]


def test_late_reading_updates_only_the_following_week(spark, tmp_path):
    unaffected_time = PERIOD_START + 30 * DAY
    write_input_batch(
        tmp_path,
        "load_readings",
        [(1, 1, PERIOD_START, 5.0, hour(0)), (2, 1, unaffected_time, 6.0, hour(0))],
    )
    files_before = set(
        run_stream(spark, "features", tmp_path, "--period-days=1").inputFiles()
    )
    write_input_batch(
        tmp_path, "load_readings", [(3, 1, PERIOD_START - 168 * HOUR, 4.0, hour(1))]
    )
    features_df = run_stream(spark, "features", tmp_path, "--period-days=1")
    assert collect_sorted_rows(features_df, "load_mw", "load_mw_lag_1w") == [
        (4.0, None),
        (5.0, 4.0),
        (6.0, None),
    ]
    assert (
        spark.read.parquet(*set(features_df.inputFiles()) - files_before).count() == 2
    )
    with pytest.raises(ValueError, match="period_days"):
        run_stream(spark, "features", tmp_path, "--period-days=2")


@pytest.mark.parametrize(
    ("stream", "n_written"), [("load", 1), ("health", 2), ("features", 19)]
)
def test_single_reading_writes_no_rows_for_other_zones(
    spark, tmp_path, stream, n_written
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/*.parquet")
        )

    rows = [
        (n, n // 24, hour(n % 24), 1.0, hour(30)) for n in range(50 * 24) if n % 24 >= 6
    ]
    write_input_batch(tmp_path, "load_readings", rows)
    run_stream(spark, stream, tmp_path)
    n_rows_before = count_stored_rows()
    write_input_batch(tmp_path, "load_readings", [(9999, 7, hour(10), 2.0, hour(31))])
    run_stream(spark, stream, tmp_path)
    assert count_stored_rows() - n_rows_before == n_written


def test_extended_partitions_cover_the_time_offset():
    assert DayPartitioning(3).extended({10}, 7 * DAY) == {10, 11, 12, 13}
    assert DayPartitioning(28).extended({10, 20}, -DAY) == {9, 10, 19, 20}


def test_null_load_correction_retracts_forecast_score(spark, tmp_path):
    write_input_batch(
        tmp_path,
        "horizon_forecasts",
        [(1, 1, PERIOD_START - HOUR, hour(0), *[110.0] * 24)],
    )
    write_input_batch(tmp_path, "load_readings", [(1, 1, PERIOD_START, 100.0, hour(0))])
    assert collect_sorted_rows(run_stream(spark, "errors", tmp_path)) == [
        (1, PERIOD_START.date(), 1, 0.1, 10.0)
    ]
    write_input_batch(tmp_path, "load_readings", [(2, 1, PERIOD_START, None, hour(1))])
    assert collect_sorted_rows(run_stream(spark, "errors", tmp_path)) == []


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_masks_select_exactly_the_affected_zone_days(
    spark, monkeypatch, broadcast_bytes
):
    def make_zone_days_df(pairs):
        rows = [(zone, EPOCH + day * DAY) for zone, day in pairs]
        return make_df(spark, "zone_id long, time_utc timestamp", rows)

    monkeypatch.setattr(zone_days, "MAX_BROADCAST_BYTES", broadcast_bytes)
    affected_days = zone_days.ZoneDays.of(
        make_zone_days_df([(1, -1), (2, 63)]), "time_utc", DayPartitioning(28)
    ).extended(1)
    all_days_df = make_zone_days_df(
        (zone, day) for zone in (1, 2) for day in range(-130, 130)
    )
    expected_df = make_zone_days_df([(1, -1), (1, 0), (2, 63), (2, 64)])
    assert collect_sorted_rows(
        affected_days.keep(all_days_df, "time_utc")
    ) == collect_sorted_rows(expected_df)


def test_revise_stores_derived_rows_without_deduplicating(spark, tmp_path):
    table_spec = UpsertTableSpec(
        "derived", "time_utc", lambda _: pytest.fail("The rows were resolved")
    )
    df = make_df(spark, "zone_id long, time_utc timestamp", [(1, hour(0))])
    store = OutputStore(spark, str(tmp_path), DayPartitioning(28))
    MicroBatch(0, df, store).revise(table_spec, df)
    assert collect_sorted_rows(store.open(table_spec).versions()) == [(1, hour(0), 0)]
