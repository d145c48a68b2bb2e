"""Track the zones and days affected by a batch so derived tables can be updated incrementally."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.time import DAY
from loadloom.operators.joins import MAX_BROADCAST_BYTES
from loadloom.sources.upserts import DayPartitioning, UpsertTable, to_epoch_day

# For joins, each zone's days are encoded as bitmasks, one per 64-day bucket.
_DAYS_PER_MASK, _BYTES_PER_MASK = 64, 32
_STRETCH = "shiftright(_day, 6)"
_BIT = "shiftleft(1L, int(_day & 63))"


@dataclass(frozen=True)
class ZoneDays:
    """Distinct ``(zone_id, _day)`` pairs, with their periods and zone range for scan pruning.

    ``n_masks`` estimates the number of bitmasks needed to encode the days, erring on the high side.
    """

    days: DataFrame
    layout: DayPartitioning
    periods: set[int]
    in_zone_range: Column
    n_masks: int

    @classmethod
    def of(cls, rows: DataFrame, time: str, layout: DayPartitioning) -> ZoneDays:
        """Find the UTC days on which each zone has rows.

        The amount of data collected to the driver is bounded by the number of calendar periods.
        """
        days_df = rows.select("zone_id", to_epoch_day(rows, time).alias("_day"))
        pruning_aggs = (
            F.collect_set(layout.of(F.col("_day"))),
            F.min("zone_id"),
            F.max("zone_id"),
        )
        mask_count_agg = F.approx_count_distinct(
            F.xxhash64("zone_id", F.expr(_STRETCH))
        )
        periods, *zone_bounds, n_masks = days_df.agg(
            *pruning_aggs, mask_count_agg
        ).first()
        return cls(
            days_df.distinct(),
            layout,
            set(periods),
            F.col("zone_id").between(*zone_bounds),
            n_masks,
        )

    def extended(self, n_days: int) -> ZoneDays:
        """Return a copy that also covers ``n_days`` after each day, or before it if negative."""
        expanded_day = F.explode(F.sequence("_day", F.col("_day") + n_days)).alias(
            "_day"
        )
        days_df = self.days.select("zone_id", expanded_day).distinct()
        periods = self.layout.extended(self.periods, n_days * DAY)
        n_masks = self.n_masks * (1 + math.ceil(abs(n_days) / _DAYS_PER_MASK))
        return replace(self, days=days_df, periods=periods, n_masks=n_masks)

    def keep(self, rows: DataFrame, time: str) -> DataFrame:
        """Filter ``rows`` to these zone-days.

        The bitmasks are broadcast when small enough, which avoids shuffling ``rows``.
        """
        masks = self.days.groupBy("zone_id", F.expr(_STRETCH).alias("_stretch"))
        masks = masks.agg(F.bit_or(F.expr(_BIT)).alias("_mask"))
        if self.n_masks * _BYTES_PER_MASK <= MAX_BROADCAST_BYTES:
            masks = F.broadcast(masks)
        candidates_df = rows.where(self.in_zone_range).withColumn(
            "_day", to_epoch_day(rows, time)
        )
        joined_df = candidates_df.withColumn("_stretch", F.expr(_STRETCH)).join(
            masks, ["zone_id", "_stretch"]
        )
        return joined_df.where(f"(_mask & {_BIT}) != 0").select(rows.columns)

    def read(self, table: UpsertTable) -> DataFrame:
        """Read the current rows of ``table`` for these zone-days."""
        return table.read(self.periods, lambda rows: self.keep(rows, table.time))
