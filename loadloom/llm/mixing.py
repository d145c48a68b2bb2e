"""Curriculum-based data mixing, where each source's weight changes during training.

A schedule lists a source's weights at evenly spaced times from 0 to 1, linearly interpolated in
between. Its integral determines the source's share of the token budget, and its running integral
is the cumulative demand for the source's tokens. Each source's documents are shuffled with a seed,
and that order repeats every epoch. A document's position is the time at which cumulative demand
reaches its midpoint, and sorting by position gives the training order. Tokens are words here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.arrays import array_literal
from loadloom.llm.documents import (
    Columns,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
    split_words,
)
from loadloom.llm.shuffles import shuffle_partitions, materialize_and_free_shuffles
from loadloom.operators.ordering import with_running_sums, with_position

# Maps the distinct ``source`` values to ``(source, schedule)`` rows, at most one per source.
ScheduleAssigner = Callable[[DataFrame], DataFrame]


def round_robin_schedules(schedules: Sequence[Sequence[float]]) -> ScheduleAssigner:
    """Return an assigner that cycles schedules over sources in code point order, nulls last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        ranked = with_position(flagged, [], ["is_null", "source"], "turn")
        choices = F.lit(
            [[float(weight) for weight in schedule] for schedule in schedules]
        )
        return ranked.select(
            "source", choices[F.col("turn") % len(schedules)].alias("schedule")
        )

    return assign_schedules


@dataclass(frozen=True)
class Mixture:
    """All input ``documents`` and the training ``stream``, which has one row per sample.

    ``step`` is the zero-based index of a stream row in training order. ``row_key`` is the join key
    between the two tables and distinguishes duplicate input rows.
    """

    documents: DataFrame
    stream: DataFrame


@dataclass(frozen=True)
class Curriculum:
    """Samples ``budget`` times the corpus size, capping each source at ``max_epochs`` epochs.

    A capped source's shortfall is redistributed to the others by weight. Documents are never
    split, so a source misses its target by at most half a document. Null is treated as a regular
    source, and duplicate rows as separate documents. Sources with no schedule or all-zero weights
    are not sampled, nor are texts that are null or have no words. Empty input gives empty output.
    """

    schedules: ScheduleAssigner
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs a budget that is not negative and at least one epoch"
            )

    def plan(self, docs: DataFrame, keep_cols: Columns = ("*",)) -> DataFrame:
        """Return every row with its ``size``, ``source_size``, ``target`` and ``positions``.

        ``positions`` holds one value between 0 and 1 for each time the document is sampled.
        """
        return unpack_passthrough(
            self._place(docs, keep_cols), "size", "source_size", "target", "positions"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with ``epoch`` and ``position``, globally sorted by position."""
        return unpack_passthrough(
            _sort_for_training(self._place(docs, ["*"])), "epoch", "position"
        )

    def build(self, docs: DataFrame, keep_cols: Columns = ("*",)) -> Mixture:
        """Materialize the ``plan`` and the resulting ``mix``, and add a step index to the mix."""
        keyed = self._place(docs, keep_cols).withColumn(
            "row_key", F.monotonically_increasing_id()
        )
        plan_df = materialize_and_free_shuffles(keyed, "plan")
        stream = _with_step_index(_sort_for_training(plan_df))
        return Mixture(
            unpack_passthrough(plan_df, "row_key", "size", "source_size", "target"),
            unpack_passthrough(stream, "row_key", "size", "epoch", "position", "step"),
        )

    def _place(self, docs: DataFrame, keep_cols: Columns) -> DataFrame:
        """Compute ``positions``, bucketing by hash prefix so no task has to hold an entire source."""
        bucket_bits = math.ceil(math.log2(2 * shuffle_partitions(docs)))
        bucketed = docs.select(
            pack_passthrough(keep_cols),
            F.struct("source").alias("queue"),
            F.size(split_words(text_or_empty())).cast("long").alias("size"),
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("ticket"),
        ).withColumn("leg", F.shiftright("ticket", 64 - bucket_bits))

        buckets = materialize_and_free_shuffles(
            bucketed.groupBy("queue", "leg").agg(F.sum("size").alias("size")), "legs"
        )
        sources = materialize_and_free_shuffles(
            buckets.groupBy("queue").agg(F.sum("size").alias("source_size")), "sources"
        )
        bucket_start = _exclusive_cumsum(Window.partitionBy("queue").orderBy("leg"))
        buckets = buckets.select("queue", "leg", bucket_start.alias("leg_start"))
        buckets = buckets.join(self._targets(sources), "queue")

        offset_in_bucket = _exclusive_cumsum(
            Window.partitionBy("queue", "leg").orderBy("ticket")
        )
        with_offsets = bucketed.withColumn("in_leg", offset_in_bucket).join(
            buckets, ["queue", "leg"]
        )
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(self.max_epochs - 1)),
            lambda epoch: epoch * F.col("source_size")
            + F.expr("leg_start + in_leg + size / 2"),
        )
        sampled = F.filter(
            midpoints,
            lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0),
        )
        positions = F.transform(
            sampled,
            lambda midpoint: _invert_cumulative_demand(midpoint / F.col("target")),
        )
        return with_offsets.withColumn("positions", positions)

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate token targets by water-filling: equal tokens per unit weight, up to each cap.

        Sources saturate in order of cap / weight. Each source gives a candidate level by capping
        the sources before it and dividing the remaining budget by the remaining weight. No
        candidate exceeds the true level and one equals it, so the maximum is used.
        """
        scheduled = self.schedules(sources.select("queue.source"))
        weighted = sources.join(
            _with_cumulative_demand(scheduled), "queue", "left"
        ).withColumns(
            {
                "cap": F.col("source_size") * self.max_epochs,
                "weight": F.coalesce(F.element_at("demand", -1), F.lit(0.0)),
            }
        )
        weighted = materialize_and_free_shuffles(weighted, "weighted-sources")
        token_budget = self.budget * (
            weighted.agg(F.sum("source_size")).first()[0] or 0
        )

        active_sources = weighted.where("weight > 0").withColumn(
            "full_at", F.expr("cap / weight")
        )
        sum_exprs = {"cap": F.col("cap"), "weight": F.col("weight")}
        running_totals = with_running_sums(
            active_sources, [], ["full_at", "queue"], sum_exprs
        )
        remaining_budget = token_budget - F.expr("running_cap - cap")
        candidate_levels = remaining_budget / F.expr(
            "total_weight - running_weight + weight"
        )
        level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
        target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
        return weighted.select(
            "queue", "source_size", "schedule", "demand", target.alias("target")
        )


def _sort_for_training(plan_df: DataFrame) -> DataFrame:
    """Explode to one row per position and sort globally, which interleaves the sources."""
    exploded_positions = F.posexplode("positions").alias("epoch", "position")
    return plan_df.select("*", exploded_positions).orderBy(
        "position", "ticket", "queue"
    )


def _with_step_index(sorted_df: DataFrame) -> DataFrame:
    """Materialize sorted rows and add a consecutive ``step``, collecting only per-partition stats."""
    id_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    materialized = materialize_and_free_shuffles(sorted_df.withColumns(id_cols), "mix")
    partition_stats = sorted(
        materialized.groupBy("range").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_preceding = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    offset = array_literal(offsets, "bigint")[F.col("range")]
    return materialized.withColumn("step", F.col("serial") + offset)


def _exclusive_cumsum(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - F.col("size")


def _with_cumulative_demand(scheduled: DataFrame) -> DataFrame:
    """Add ``demand``, the cumulative trapezoidal integral of the schedule at each time point."""
    raw_schedule = F.col("schedule").cast("array<double>")
    is_valid = F.forall(
        raw_schedule, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    schedule = (
        F.when(is_valid & (F.size(raw_schedule) > 1), raw_schedule)
        .when(
            is_valid & (F.size(raw_schedule) == 1), F.concat(raw_schedule, raw_schedule)
        )
        .otherwise(
            F.raise_error("A schedule needs weights that are finite and not negative")
        )
    )
    validated = scheduled.select(
        F.struct("source").alias("queue"), schedule.alias("schedule")
    )
    weights = F.col("schedule")
    n_segments = F.size("schedule") - 1

    def accumulate_demand(demand: Column, segment: Column) -> Column:
        area = (weights[segment] + weights[segment + 1]) / (2 * n_segments)
        return F.array_append(demand, demand[segment] + area)

    segments = F.sequence(F.lit(0), n_segments - 1)
    return validated.withColumn(
        "demand", F.aggregate(segments, F.array(F.lit(0.0)), accumulate_demand)
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Solve a segment's quadratic for the time demand reaches a positive ``fraction`` of its total."""
    weights = F.col("schedule")
    demand = F.col("demand")
    n_segments = F.size("schedule") - 1
    target_demand = fraction * F.element_at(demand, -1)
    segment = (
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    )
    area = (target_demand - demand[segment]) * n_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    weight_at_target = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * area, F.lit(0.0))
    )
    return (segment + 2 * area / (start_weight + weight_at_target)) / n_segments
