"""Streaming job that decodes and archives weather responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.sources.tables import WEATHER_VARIABLES
from loadloom.sources.weather import decode, get_decode_error
from loadloom.streaming.inbox import MicroBatch, UpsertTableSpec, StreamJob


def _archive_batch(batch: MicroBatch) -> None:
    """Archive previously unseen responses as one part per batch, quarantining invalid ones.

    A deduplication ledger records the first batch to contain each response. Duplicates share
    ``fetched_at``, so only that ledger partition is read. A retried batch matches its own ledger
    entries and therefore selects the same responses.
    """
    responses_df = batch.rows("weather_responses")
    batch_id = F.lit(batch.number).cast("long")
    quarantine, archive = map(batch.output.stored, ("quarantine", "archive"))
    ledger = batch.output.open(
        UpsertTableSpec("ledger", "fetched_at", _get_first_deliveries)
    )
    affected_periods = ledger.upsert(
        responses_df.select("response_id", "fetched_at", batch_id.alias("batch"))
    )
    new_ids_df = (
        ledger.read(affected_periods)
        .where(F.col("batch") == batch_id)
        .select("response_id")
    )
    new_df = responses_df.dropDuplicates(["response_id"]).join(
        new_ids_df, "response_id", "left_semi"
    )
    new_df = new_df.withColumns(
        {"city": F.lower("city_name"), "reason": get_decode_error()}
    )

    quarantine.put_part(
        batch.number, new_df.where(F.col("reason").isNotNull()).drop("city")
    )
    decoded_df = decode(new_df.where(F.col("reason").isNull()), "response_id", "city")
    archive.put_part(
        batch.number,
        decoded_df.select("response_id", "time_utc", "city", *WEATHER_VARIABLES),
    )


def _get_first_deliveries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("response_id", "fetched_at").agg(
        F.min("batch").alias("batch")
    )


WEATHER_ARCHIVE = StreamJob(
    ("weather_responses",),
    _archive_batch,
    lambda output: output.stored("archive").read(),
)
