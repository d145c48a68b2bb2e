"""Hash sharding of graph nodes, and cogrouping of each shard's nodes with its work items."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Shards:
    """Hash-partitions nodes into shards, so clusters of similar vectors do not cause skew."""

    count: int

    @property
    def of_node(self) -> Column:
        """The shard id of a row's ``node``."""
        return F.pmod(F.xxhash64("node"), F.lit(self.count))

    @property
    def each(self) -> Column:
        """An expression that explodes a row into one row per shard id."""
        return _explode_range(self.count)

    def meet(
        self,
        nodes: DataFrame,
        work_items: DataFrame,
        key: str,
        process_shard: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        min_splits: int = 1,
    ) -> DataFrame:
        """Apply ``process_shard`` to each shard's sorted nodes and the work items for that ``shard``.

        A shard's work items are hashed by ``key`` into enough splits to use every core. Each
        vector is shuffled once per split, regardless of how many work items reference it.
        """
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        n_splits = max(min_splits, math.ceil(parallelism / self.count))
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def partition_by_split(
            df: DataFrame, shard: Column, split: Column
        ) -> DataFrame:
            partition_id = (shard * n_splits + F.col("_lane")).cast("int")
            keyed = (
                df.toDF(*df.columns)
                .withColumn("_lane", split)
                .withColumn("_lane", partition_id)
            )
            return keyed.repartitionById(self.count * n_splits, "_lane")

        def process_split(shard_nodes: pa.Table, items: pa.Table) -> pa.Table:
            return (
                process_shard(shard_nodes.sort_by("node"), items)
                if len(shard_nodes) and len(items)
                else empty_result
            )

        node_groups = partition_by_split(
            nodes, self.of_node, _explode_range(n_splits)
        ).groupBy("_lane")
        work_groups = partition_by_split(
            work_items, F.col("shard"), F.pmod(F.hash(key), F.lit(n_splits))
        ).groupBy("_lane")
        return node_groups.cogroup(work_groups).applyInArrow(process_split, schema)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
