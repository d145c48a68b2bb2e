"""Stream Parquet files from inbox folders, and replay existing tables through those folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.operators.rows import latest, union_all
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import SCHEMAS, read_table
from loadloom.sources.upserts import DayPartitioning, UpsertTable
from loadloom.storage import read_latest_json, publish_json

# Arrival timestamp column of each input table.
ARRIVAL_COLUMNS = {
    "load_readings": "received_at",
    "weather_responses": "fetched_at",
    "horizon_forecasts": "issued_at",
}
MAX_BYTES_PER_BATCH = 64 << 30

_REVISED_BATCH_COLUMN = "revised_in_batch"


@dataclass(frozen=True)
class UpsertTableSpec:
    """The folder name, time column and conflict resolution function of an upsert table."""

    name: str
    time: str
    resolve: Callable[[DataFrame], DataFrame]

    @classmethod
    def derived(cls, name: str, time_col: str) -> UpsertTableSpec:
        """Define a derived table keyed by zone and time, for use with ``MicroBatch.revise``."""
        return cls(
            name,
            time_col,
            partial(
                latest, keys=["zone_id", time_col], version=[_REVISED_BATCH_COLUMN]
            ),
        )


@dataclass(frozen=True)
class OutputStore:
    """Access to the tables under a job's output folder."""

    spark: SparkSession
    folder: str
    periods: DayPartitioning

    def stored(self, name: str) -> StoredTable:
        """Open an append-only table."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def open(self, spec: UpsertTableSpec) -> UpsertTable:
        """Open an upsert table."""
        return UpsertTable(
            self.stored(spec.name), self.periods, spec.time, spec.resolve
        )

    def read(self, spec: UpsertTableSpec) -> DataFrame:
        """Read the current rows of an upsert table."""
        return self.open(spec).read().drop(_REVISED_BATCH_COLUMN)


@dataclass(frozen=True)
class MicroBatch:
    """The new rows from all inputs in one micro-batch, with access to the job's output tables."""

    number: int
    tagged_rows: DataFrame
    output: OutputStore

    def rows(self, table_name: str) -> DataFrame:
        """Return this batch's rows for one input table."""
        return self.tagged_rows.where(F.col("_table") == table_name).select(
            f"{table_name}.*"
        )

    def revise(self, spec: UpsertTableSpec, df: DataFrame) -> None:
        """Upsert ``df`` (one row per key) into a derived table, superseding earlier versions."""
        versioned_df = df.withColumn(
            _REVISED_BATCH_COLUMN, F.lit(self.number).cast("long")
        )
        self.output.open(spec).upsert_winners(versioned_df)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that merges each micro-batch into tables under an output folder.

    Spark retries interrupted batches, so an idempotent ``apply`` is enough for exactly-once
    results. State lives in the output tables rather than on the executors, so the job needs no
    watermark and never drops late data.
    """

    inputs: tuple[str, ...]
    apply: Callable[[MicroBatch], None]
    result: Callable[[OutputStore], DataFrame]
    periods: DayPartitioning = DayPartitioning(days=28)

    def start(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``{inbox_dir}/{table}``.

        Without a ``trigger_interval``, process the available files and stop.
        """
        self._fix_layout(spark, f"{output_dir}/_layout")
        streams = [
            spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            .parquet(f"{inbox_dir}/{name}")
            .select(F.lit(name).alias("_table"), F.struct("*").alias(name))
            for name in self.inputs
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(
                MicroBatch(
                    batch_id,
                    batch_df,
                    OutputStore(batch_df.sparkSession, output_dir, self.periods),
                )
            )

        writer = union_all(streams, fill_missing=True).writeStream.foreachBatch(
            process_batch
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/_checkpoint"
        )

    def read_result(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the job's current result from its output tables."""
        return self.result(OutputStore(spark, output_dir, self.periods))

    def replay(
        self,
        spark: SparkSession,
        data_dir: str,
        inbox_dir: str,
        output_dir: str,
        n_chunks: int,
    ) -> DataFrame:
        """Backfill from full tables in chunks ordered by arrival time, restarting per chunk."""
        tables = {name: read_table(spark, data_dir, name) for name in self.inputs}
        arrival_cols = {
            name: F.unix_micros(ARRIVAL_COLUMNS[name]).alias("at")
            for name in self.inputs
        }
        arrivals_df = union_all(
            tables[name].select(arrival_cols[name]) for name in self.inputs
        )
        probabilities = [i / n_chunks for i in range(1, n_chunks)]
        bounds = [
            float("-inf"),
            *arrivals_df.approxQuantile("at", probabilities, 0.01),
            float("inf"),
        ]
        for lower, upper in pairwise(bounds):
            for name, df in tables.items():
                in_chunk = (arrival_cols[name] > lower) & (arrival_cols[name] <= upper)
                df.where(in_chunk).write.mode("append").parquet(f"{inbox_dir}/{name}")
            self.start(spark, inbox_dir, output_dir).awaitTermination()
        return self.read_result(spark, output_dir)

    def _fix_layout(self, spark: SparkSession, folder: str) -> None:
        """Save the partition period length on the first run and validate it on later runs."""
        layout = {"period_days": self.periods.days}
        saved_layout = read_latest_json(spark, folder)
        if saved_layout is None:
            publish_json(spark, folder, layout)
        elif saved_layout != layout:
            raise ValueError(
                f"The tables were written with {saved_layout}, not with {layout}"
            )
