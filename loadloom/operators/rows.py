"""Row selection: deduplication by version, time range filters, and per-series head and tail."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.storage import get_file_size

SMALL_BYTES_PER_CORE = 4 << 20


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify each series and the time column that orders its rows."""

    keys: tuple[str, ...]
    time: str

    @property
    def columns(self) -> list[str]:
        """The columns that identify a row."""
        return [*self.keys, self.time]

    @property
    def in_order(self) -> WindowSpec:
        """A window partitioned by the series keys and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)


def latest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version`` values.

    This uses an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *version)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*rows.columns)


def filter_time_range(
    rows: DataFrame, time_col: str, start: datetime, end: datetime, closed: str = "both"
) -> DataFrame:
    """Filter to a time range. ``closed`` sets the inclusive bounds: both, left, right or none."""
    if closed not in ("both", "left", "right", "none"):
        raise ValueError(f"closed must be both, left, right or none, not {closed!r}")
    timestamp = F.col(time_col)
    start_condition = (
        timestamp >= start if closed in ("both", "left") else timestamp > start
    )
    end_condition = timestamp <= end if closed in ("both", "right") else timestamp < end
    return rows.where(start_condition & end_condition)


def get_row_at_time(
    rows: DataFrame, series: SeriesSpec, timestamp: datetime
) -> DataFrame:
    """Return each series' row at ``timestamp``. Raise if none match or a series has duplicates."""
    matched_df = rows.where(F.col(series.time) == timestamp)
    max_count = (
        matched_df.groupBy(*series.keys).count().agg(F.max("count")).first()[0] or 0
    )
    if max_count != 1:
        raise ValueError(
            f"Expected one row per series at {timestamp}, found up to {max_count}"
        )
    return matched_df


def lookup_rows_at_times(
    rows: DataFrame, series: SeriesSpec, lookup_keys_df: DataFrame
) -> DataFrame:
    """Look up each distinct series and timestamp listed in ``lookup_keys_df``.

    ``n_found`` holds the match count. Value columns are null unless exactly one row matches.
    """
    value_struct = F.struct(*rows.drop(*series.columns).columns)
    matches = rows.join(lookup_keys_df, series.columns, "left_semi").groupBy(
        *series.columns
    )
    matches = matches.agg(
        F.count("*").alias("n_found"), F.first(value_struct).alias("_row")
    )
    joined_df = (
        lookup_keys_df.select(*series.columns)
        .distinct()
        .join(matches, series.columns, "left")
    )
    result_df = joined_df.withColumn(
        "_row", F.when(F.col("n_found") == 1, F.col("_row"))
    )
    return result_df.select(
        *series.columns, F.zeroifnull("n_found").alias("n_found"), "_row.*"
    )


def head(
    rows: DataFrame, series: SeriesSpec, count: int, row_number_col: str = "row_no"
) -> DataFrame:
    """Return the first ``count`` rows of each series, numbered from 1.

    Spark applies the limit before the shuffle.
    """
    numbered_df = rows.withColumn(row_number_col, F.row_number().over(series.in_order))
    return numbered_df.where(F.col(row_number_col) <= count)


def tail(rows: DataFrame, series: SeriesSpec, count: int) -> DataFrame:
    """Return the last ``count`` rows of each series."""
    desc_window = Window.partitionBy(*series.keys).orderBy(F.desc(series.time))
    numbered_df = rows.withColumn("_from_end", F.row_number().over(desc_window))
    return numbered_df.where(F.col("_from_end") <= count).drop("_from_end")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def records_to_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    """Create a small DataFrame from records such as settings, casting ``bigint`` to ``int``."""
    df = spark.createDataFrame(pa.Table.from_pylist(records))
    bigint_cols = [name for name, data_type in df.dtypes if data_type == "bigint"]
    return df.withColumns({name: F.col(name).cast("int") for name in bigint_cols})


def create_empty_like(template_df: DataFrame, **extra_columns: str) -> DataFrame:
    """Create an empty DataFrame with the schema of ``template_df`` plus the given typed columns."""
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in extra_columns.items()
    }
    return template_df.withColumns(null_columns).where(F.lit(False))


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a small input by ``keys`` across all cores before expensive per-row work.

    Spark sizes partitions by bytes, so a few highly compressed megabytes would run on a single
    core. Larger inputs are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores, *keys) if _is_small(rows, n_cores) else rows


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before writing, letting AQE split skewed partitions."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if _is_small(rows, n_cores):
        return rows.repartition(n_cores, *keys)
    return rows.hint("rebalance", *keys)


def _is_small(rows: DataFrame, n_cores: int) -> bool:
    files = rows.inputFiles()
    if not 0 < len(files) <= n_cores:
        return False
    return (
        sum(get_file_size(rows.sparkSession, file) for file in files)
        < n_cores * SMALL_BYTES_PER_CORE
    )
