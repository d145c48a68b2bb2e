"""Test that weather ingestion resumes without rereading data for completed cities."""

from __future__ import annotations

from loadloom.sources.weather import ingest_weather
from tests.awkward_tables import make_weather_response
from tests.helpers import make_df, collect_sorted_rows


def test_resume_does_not_read_completed_city_files(spark, tmp_path):
    cities_df = make_df(spark, "cities", [("Évry", None, None), ("Brest", None, None)])
    responses = [
        make_weather_response(1, "évry", 1, 0, [1.0]),
        make_weather_response(2, "brest", 2, 0, [2.0]),
    ]

    def run_ingest(n_responses):
        responses_df = make_df(spark, "weather_responses", responses).where(
            f"response_id <= {n_responses}"
        )
        return ingest_weather(responses_df, cities_df, str(tmp_path))

    assert collect_sorted_rows(run_ingest(0).read()) == []
    run_ingest(1)
    [parquet_file] = (tmp_path / "weather").rglob("*.parquet")
    # Deliberately corrupt the file so that any attempt to read it fails.
    parquet_file.write_bytes(b"not a table")
    assert collect_sorted_rows(run_ingest(2).read([3]), "city", "cloud_cover") == [
        ("brest", 2.0)
    ]
