"""Read and write one weather Parquet file per city, the layout used by single-machine scripts.

Files are named ``weather_{city}.parquet``, with the city name percent-encoded. They have no city
column, and ``time`` is stored in nanoseconds, as written by pandas.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.missing import finite_or_null
from loadloom.functions.names import url_decode_path
from loadloom.functions.time import from_epoch_nanos, utc
from loadloom.operators.rows import filter_time_range
from loadloom.sources.tables import CITY_SERIES, WEATHER_VARIABLES
from loadloom.sources.task_files import published

# The range of full years representable by a 64-bit nanosecond timestamp.
NANOSECOND_YEARS = (utc(1678, 1, 1), utc(2262, 1, 1))


def read_city_files(
    spark: SparkSession,
    folder: str,
    cities: Sequence[str] | None = None,
    nanosecond_times: bool = True,
) -> DataFrame:
    """Read the weather files in ``folder`` into a DataFrame with the ``city_weather`` schema.

    If ``cities`` is given, only their files are opened. Spark has no nanosecond timestamp type,
    so a nanosecond ``time`` column is read as an integer and converted.
    """
    time_type = "bigint" if nanosecond_times else "timestamp"
    schema = ", ".join(
        [f"time {time_type}", *[f"{name} float" for name in WEATHER_VARIABLES]]
    )
    raw_df = (
        spark.read.schema(schema)
        .option("pathGlobFilter", "weather_*.parquet")
        .parquet(folder)
    )
    encoded_city = F.regexp_extract(
        url_decode_path(F.col("_metadata.file_name")), r"(?s)_(.*)\.parquet", 1
    )
    timestamp = from_epoch_nanos(F.col("time")) if nanosecond_times else F.col("time")
    weather_df = raw_df.select(
        F.coalesce(url_decode_path(encoded_city), encoded_city).alias("city"),
        timestamp.alias("time_utc"),
        *[finite_or_null(F.col(name)).alias(name) for name in WEATHER_VARIABLES],
    )
    return (
        weather_df if cities is None else weather_df.where(F.col("city").isin(*cities))
    )


def land_city_files(weather_df: DataFrame, folder: str) -> None:
    """Deduplicate rows within ``NANOSECOND_YEARS`` and stream them from tasks to per-city files."""
    deduped_df = filter_time_range(
        weather_df, "time_utc", *NANOSECOND_YEARS, closed="left"
    ).distinct()
    sorted_df = deduped_df.repartition("city").sortWithinPartitions(
        *CITY_SERIES.columns
    )
    epoch_nanos = (F.unix_micros("time_utc") * 1000).alias("time")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variable_types = dict.fromkeys(WEATHER_VARIABLES, pa.float32())
        schema = pa.schema({"time": pa.timestamp("ns", "UTC"), **variable_types})
        for city, city_batches in groupby(
            _split_batches_by_city(batches), lambda batch: batch["city"][0].as_py()
        ):
            file_name = f"weather_{quote(city, safe='')}.parquet"
            with published(folder, file_name) as stream, pq.ParquetWriter(
                stream, schema
            ) as writer:
                for batch in city_batches:
                    writer.write_batch(batch.drop_columns("city").cast(schema))
            yield pa.record_batch({"file": [file_name]})

    files_df = sorted_df.select("city", epoch_nanos, *WEATHER_VARIABLES).mapInArrow(
        write_partition, "file string"
    )
    files_df.write.format("noop").mode("append").save()


def _split_batches_by_city(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["city"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))
