from __future__ import annotations

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loadloom.cli import main
from loadloom.features.load import interpolate_hourly_load
from loadloom.features.settings import STUDY
from loadloom.functions.time import utc, to_local_time
from loadloom.plans import ingest
from loadloom.sources import load_exports, weather
from loadloom.sources.city_files import land_city_files, read_city_files
from loadloom.sources.holidays import french_holidays, with_holiday_flag
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import WEATHER_VARIABLES, read_table
from tests.awkward_tables import make_export_line, make_weather_response
from tests.helpers import make_df, hour, collect_sorted_rows, write_table
from tests.test_scale import capture_spark_events


def test_ingested_downloads_produce_interpolated_series(spark, tmp_path):
    source_dir = tmp_path / "downloads" / "zone_id=7"
    source_dir.mkdir(parents=True)
    lines = [
        "header",
        *[
            make_export_line(n, load)
            for n, load in enumerate([57000, "N/A", "-", 54000, 1])
        ],
    ]
    (source_dir / "Total Load - Day Ahead 2024 (1)+.csv").write_text(
        "\r\n".join([*lines, "cut", ""])
    )
    (source_dir / "notes.csv").write_text(f"header\n{make_export_line(1, 1)}\n")
    output_dir = str(tmp_path / "out")
    main(
        [
            "ingest-load",
            "--source",
            str(source_dir.parent),
            "--output",
            output_dir,
            "--end",
            "2024-01-01T03",
        ]
    )

    series_df = interpolate_hourly_load(
        StoredTable(spark, f"{output_dir}/hourly_load").read()
    )
    assert collect_sorted_rows(series_df) == [
        (7, hour(n), 57000 - 1000 * n) for n in range(4)
    ]
    quarantine_df = StoredTable(spark, f"{output_dir}/quarantine").read()
    assert collect_sorted_rows(
        quarantine_df, "file_name", "line_no", "line_text", "reason"
    ) == [("Total Load - Day Ahead 2024 (1)+.csv", 7, "cut", "bad_shape")]


def test_read_downloads_preserves_line_numbers_across_partitions(spark, tmp_path):
    for year in (2023, 2024):
        text = "".join(f"{line_no}\n" for line_no in range(1, 2001))
        (tmp_path / f"Total Load - Day Ahead {year}.csv").write_text(text)
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = load_exports.read_downloads(small_partition_session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        (n // 2, str(n // 2)) for n in range(2, 4002)
    ]


def test_landing_preserves_raw_export_lines(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "load_export_lines")
    load_exports.land_lines(lines_df, str(tmp_path / "landing"))
    landed_df = load_exports.read_landed(spark, str(tmp_path / "landing"))
    assert collect_sorted_rows(landed_df) == collect_sorted_rows(
        lines_df.where("file_id <= 4")
    )


def test_landing_splits_large_partition_into_multiple_files(spark, tmp_path):
    lines_df = spark.range(200_000, numPartitions=1).selectExpr(
        "1L AS file_id",
        "7L AS zone_id",
        "'Total Load - Day Ahead.csv' AS file_name",
        "timestamp_seconds(0) AS exported_at",
        "int(id) AS line_no",
        "md5(string(id)) AS line_text",
    )
    load_exports.land_lines(lines_df, str(tmp_path / "landing"))
    landed_df = load_exports.read_landed(spark, str(tmp_path / "landing"))
    assert len(landed_df.inputFiles()) > 1 and landed_df.count() == 200_000


def test_load_csv_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        ingest.load_csv_ingest(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(ingest.load_csv_ingest(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )
    reason_counts_df = (
        StoredTable(spark, f"{tmp_path}/quarantine").read().groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("bad_number", 6),
        ("bad_shape", 9),
        ("bad_time", 4),
    ]


def test_merge_feed_is_order_independent(spark, awkward_dir, tmp_path):
    expected = collect_sorted_rows(ingest.load_history_upsert(spark, awkward_dir))
    history = load_exports.open_history(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_dir, "load_export_lines")
    history.upsert(load_exports.build_history_from_exports(lines_df, STUDY.grid))
    readings_df = read_table(spark, awkward_dir, "load_readings")
    for remainder in (1, 0, 1):
        load_exports.merge_feed(
            history, readings_df.where(f"reading_id % 2 = {remainder}"), STUDY.grid
        )
    assert collect_sorted_rows(history.read().drop("reading_id")) == expected


def test_weather_ingest_resumes_after_partial_write(spark, tmp_path):
    cities_df = make_df(spark, "cities", [("Évry", None, None), ("Brest", None, None)])
    initial_responses = [make_weather_response(1, "évry", 1, 0, [1.0])]
    all_responses = [
        *initial_responses,
        make_weather_response(2, "évry", 2, 0, [9.0]),
        make_weather_response(3, "BREST", 2, 0, [2.0, 3.0]),
    ]
    output_dir = tmp_path / "out"

    def run_ingest(responses, target_dir):
        return weather.ingest_weather(
            make_df(spark, "weather_responses", responses), cities_df, str(target_dir)
        )

    run_ingest(initial_responses, output_dir)
    committed_files = {
        file: file.read_bytes() for file in (output_dir / "weather").rglob("*.parquet")
    }
    # Simulate the uncommitted files left by an interrupted run.
    run_ingest([make_weather_response(3, "BREST", 2, 0, [2.0])], tmp_path / "stopped")
    shutil.copytree(
        tmp_path / "stopped/weather/table_write=1", output_dir / "weather/table_write=2"
    )

    expected = [("brest", 2.0), ("brest", 3.0), ("évry", 1.0)]
    assert (
        collect_sorted_rows(
            run_ingest(all_responses, output_dir).read(), "city", "cloud_cover"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            run_ingest(all_responses, output_dir).read(), "city", "cloud_cover"
        )
        == expected
    )
    assert committed_files and all(
        file.read_bytes() == content for file, content in committed_files.items()
    )


def test_invalid_responses_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    input_args = [
        f"--responses={awkward_dir}/weather_responses.parquet",
        f"--cities={awkward_dir}/cities.parquet",
    ]
    main(["ingest-weather", *input_args, f"--output={tmp_path}"])
    reasons = dict(
        collect_sorted_rows(
            StoredTable(spark, f"{tmp_path}/quarantine").read(), "response_id", "reason"
        )
    )
    assert reasons == {
        **dict.fromkeys([6, 7], "unlisted_city"),
        **dict.fromkeys([8, 9, 13, 14], "bad_bounds"),
        10: "bad_interval",
        **dict.fromkeys([11, 12], "bad_arrays"),
    }


def test_read_city_files_supports_nanosecond_timestamps(spark, tmp_path):
    for city in ("brest", "le mans", "lyon"):
        columns = {name: pa.array([1.5], pa.float32()) for name in WEATHER_VARIABLES}
        table = pa.table(
            {"time": pa.array([hour(3)], pa.timestamp("ns", "UTC")), **columns}
        )
        pq.write_table(table, tmp_path / f"weather_{city}.parquet")
    selected_df = read_city_files(spark, str(tmp_path), ["brest", "le mans"])
    assert collect_sorted_rows(selected_df) == [
        (city, hour(3), *[1.5] * 6) for city in ("brest", "le mans")
    ]
    assert read_city_files(spark, str(tmp_path)).count() == 3


def test_city_file_names_round_trip_special_characters(spark, tmp_path):
    cities = [
        "",
        " Évry ",
        "évry",
        "a/b:c",
        "50% +{x}*",
        "%41",
        "weather_x.parquet",
        "藍\n",
    ]
    times = [utc(1678, 1, 1), hour(0.001), utc(2261, 12, 31, 23)]
    valid_rows = [(city, time, 1.5, *[None] * 5) for city in cities for time in times]
    out_of_range_rows = [
        ("évry", time, *[1.5] * 6) for time in (utc(1677, 12, 31), utc(2262, 1, 1))
    ]
    land_city_files(
        make_df(spark, "city_weather", valid_rows * 2 + out_of_range_rows),
        f"{tmp_path}/in",
    )
    files = list((tmp_path / "in").iterdir())
    assert [pq.read_schema(file).field("time").type.unit for file in files] == [
        "ns"
    ] * len(cities)
    (tmp_path / "in" / "notes.parquet").write_text("no weather")
    assert collect_sorted_rows(read_city_files(spark, f"{tmp_path}/in")) == sorted(
        valid_rows
    )

    path_args = ["--source", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    main(["ingest-city-files", *path_args, "--cities", "%41"])
    assert (
        collect_sorted_rows(StoredTable(spark, f"{tmp_path}/out").read(), "city")
        == [("%41",)] * 3
    )


def test_holiday_flag_uses_local_date_without_duplicating_rows(spark):
    holidays_df = french_holidays(spark, 1997, 2021)
    assert holidays_df.where(F.col("holiday_date") == date(1997, 5, 8)).count() == 2
    timestamps = [
        utc(1997, 5, 8, 12),
        utc(2021, 4, 5),
        utc(2021, 7, 13, 21),
        utc(2021, 7, 13, 22),
    ]
    times_df = make_df(
        spark, "time timestamp", [(timestamp,) for timestamp in timestamps]
    )
    local_date = to_local_time(F.col("time"), "Europe/Paris").cast("date")
    flags = collect_sorted_rows(
        with_holiday_flag(times_df, local_date, holidays_df, "is_holiday")
    )
    assert flags == list(zip(timestamps, [True, True, False, True]))


def test_weather_ingest_partitions_by_city_with_bounded_task_count(spark, tmp_path):
    city_names = [f"city {i}/é" for i in range(150)]
    actual = []
    responses = [
        make_weather_response(i, name, 1, 0, [1.0, 2.0])
        for i, name in enumerate(city_names)
    ]
    write_table(tmp_path, "cities", [(name, None, None) for name in city_names])
    write_table(tmp_path, "weather_responses", responses)

    def run_ingest():
        stored_df = ingest.weather_ingest(
            spark, str(tmp_path), f"file:{tmp_path}/out put"
        )
        actual.extend(collect_sorted_rows(stored_df, "city", "cloud_cover"))

    assert (
        sum(
            event["Event"] == "SparkListenerTaskEnd"
            for event in capture_spark_events(spark, run_ingest)
        )
        < 75
    )
    assert actual == sorted(
        (name, value) for name in city_names for value in (1.0, 2.0)
    )
    assert len(list(tmp_path.glob("out put/weather/*/city_folder=*"))) == len(
        city_names
    )
