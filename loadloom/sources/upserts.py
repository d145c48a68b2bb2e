"""Merge-on-read tables whose upsert cost scales with batch size rather than table size.

Tables are partitioned by time, and an upsert appends a delta layer only to the affected partitions.
Readers merge the layers. Once a layer is no larger than all newer layers combined, they are
compacted into one, which keeps both the layers per partition and write amplification logarithmic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from loadloom.functions.time import DAY, HOUR, floor_divide, step_number
from loadloom.sources.store import StoredTable

MIN_LAYERS_TO_COMPACT = 4


def to_epoch_day(df: DataFrame, time_col: str) -> Column:
    """Convert a UTC date or timestamp column to days since the Unix epoch."""
    if isinstance(df.schema[time_col].dataType, DateType):
        return F.unix_date(time_col).cast("long")
    return step_number(F.col(time_col), DAY)


@dataclass(frozen=True)
class DayPartitioning:
    """Numbered partitions of whole UTC days. Use fewer days for higher daily row counts."""

    days: int

    def of(self, epoch_day: Column) -> Column:
        """Return the partition ID for a day computed by ``to_epoch_day``."""
        return floor_divide(epoch_day, self.days)

    def extended(self, partitions: Collection[int], duration: timedelta) -> set[int]:
        """Extend ``partitions`` forward by ``duration``, or backward if it is negative."""
        n_partitions = duration / (self.days * DAY)
        offsets = range(
            min(math.floor(n_partitions), 0), max(math.ceil(n_partitions), 0) + 1
        )
        return {partition + offset for partition in partitions for offset in offsets}


@dataclass(frozen=True)
class UpsertTable:
    """A table deduplicated per key by ``resolve``. Rows with the same key must share a ``time``.

    ``resolve`` must select the same row regardless of repetition or batching, so that upserts are
    idempotent. Compacted layers are kept for ``retention`` to let in-flight reads finish.
    """

    stored: StoredTable
    periods: DayPartitioning
    time: str
    resolve: Callable[[DataFrame], DataFrame]
    retention: timedelta = HOUR

    def upsert(self, df: DataFrame) -> set[int]:
        """Deduplicate and upsert ``df``, and return the affected partition IDs."""
        return self.upsert_winners(self.resolve(df))

    def upsert_winners(self, deduped_df: DataFrame) -> set[int]:
        """Upsert rows whose keys are already unique, avoiding the deduplication shuffle."""
        affected_partitions = self._add_layer(deduped_df, replacing=[])
        layers = self.stored.layers()
        to_compact = [
            name
            for partition in affected_partitions
            for name in self._due_for_compaction(layers[partition])
        ]
        if to_compact:
            self._add_layer(
                self.resolve(self.stored.read(to_compact)), replacing=to_compact
            )
        self.stored.expire(self.retention)
        return affected_partitions

    def read(
        self,
        partitions: Collection[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows in ``partitions`` (default: all) whose keys pass ``key_filter``.

        Each layer is already deduplicated, so single-layer partitions skip ``resolve``.
        """
        layers = self.stored.layers()
        selected = set(layers) if partitions is None else set(layers) & set(partitions)
        single_layer = {
            partition for partition in selected if len(layers[partition]) == 1
        }
        resolved_df = self.resolve(key_filter(self.versions(selected - single_layer)))
        return (
            resolved_df.unionByName(key_filter(self.versions(single_layer)))
            if single_layer
            else resolved_df
        )

    def versions(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read every stored row version in ``partitions`` (default: all) without deduplicating."""
        layers = self.stored.layers()
        selected = layers if partitions is None else partitions
        return self.stored.read(
            name for partition in selected for name in layers.get(partition, [])
        )

    def _add_layer(self, df: DataFrame, replacing: Sequence[str]) -> set[int]:
        partition_expr = self.periods.of(to_epoch_day(df, self.time))
        return self.stored.add_layer(df, partition_expr, replacing)

    def _due_for_compaction(self, layers: Sequence[str]) -> Sequence[str]:
        if len(layers) >= MIN_LAYERS_TO_COMPACT:
            sizes = self.stored.sizes(layers)
            for start in range(len(layers) - MIN_LAYERS_TO_COMPACT + 1):
                if sizes[start] <= sum(sizes[start + 1 :]):
                    return layers[start:]
        return []
